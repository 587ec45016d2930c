"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must contain all ``required`` words, in any order."""

    license: str
    category: str
    text: str
    required: str = ""


PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED, RESERVED = "restricted", "reserved"

# Common formats for one-line license notices.
_NOTICE_PHRASES = (
    "Licensed under the {}",
    "This work is released under the terms of the {}",
)

# SPDX identifier, category, and a mapping from each common name to its required words.
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, {"MIT License": "mit"}),
    ("ISC", PERMISSIVE, {"ISC License": "isc"}),
    ("BSD-2-Clause", PERMISSIVE, {"BSD 2-Clause License": "bsd 2"}),
    ("BSD-3-Clause", PERMISSIVE, {"BSD 3-Clause License": "bsd 3"}),
    ("Apache-2.0", PERMISSIVE, {"Apache License, Version 2.0": "apache 2"}),
    ("MPL-2.0", COPYLEFT, {"Mozilla Public License, Version 2.0": "mozilla 2"}),
    ("GPL-2.0", COPYLEFT, {"GNU General Public License, version 2": "gnu general 2"}),
    ("GPL-3.0", COPYLEFT, {"GNU General Public License, version 3": "gnu general 3"}),
    (
        "LGPL-2.1",
        COPYLEFT,
        {"GNU Lesser General Public License, version 2.1": "lesser 2"},
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        {"GNU Lesser General Public License, version 3": "lesser 3"},
    ),
    ("AGPL-3.0", COPYLEFT, {"GNU Affero General Public License, version 3": "affero"}),
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
        {"CC0 1.0 Universal Public Domain Dedication": "cc 0 universal"},
    ),
    (
        "CC-BY-4.0",
        PERMISSIVE,
        {
            "CC BY 4.0": "cc by 4",
            "Creative Commons Attribution 4.0 License": "attribution 4",
        },
    ),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        {
            "CC BY-SA 4.0": "cc sa",
            "Creative Commons Attribution-ShareAlike 4.0": "sharealike",
        },
    ),
    (
        "CC-BY-NC-4.0",
        RESTRICTED,
        {
            "CC BY-NC 4.0": "cc nc",
            "Creative Commons Attribution-NonCommercial 4.0": "noncommercial",
        },
    ),
    (
        "CC-BY-ND-4.0",
        RESTRICTED,
        {
            "CC BY-ND 4.0": "cc nd",
            "Creative Commons Attribution-NoDerivatives 4.0": "noderivatives",
        },
    ),
    ("CC-BY-NC-SA-4.0", RESTRICTED, {"CC BY-NC-SA 4.0": "cc nc sa"}),
    ("CC-BY-NC-ND-4.0", RESTRICTED, {"CC BY-NC-ND 4.0": "cc nc nd"}),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed."
)

# Grant clauses and standard file headers, quoted from the licenses.
NOTICES = (
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "sublicense",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        "fee",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        PERMISSIVE,
        f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
        "retain reproduce",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        "retain endorse",
    ),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "apache 2004",
    ),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "apache",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        "mozilla",
    ),
    LicenseTemplate(
        "GPL-2.0", COPYLEFT, _GNU_NOTICE.format("General", 2), "gnu general 2"
    ),
    LicenseTemplate(
        "GPL-3.0", COPYLEFT, _GNU_NOTICE.format("General", 3), "gnu general 3"
    ),
    LicenseTemplate(
        "LGPL-2.1", COPYLEFT, _GNU_NOTICE.format("Lesser General", 2.1), "lesser 2"
    ),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, _GNU_NOTICE.format("Lesser General", 3), "lesser 3"
    ),
    LicenseTemplate(
        "LGPL-3.0",
        COPYLEFT,
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
        "lesser incorporates",
    ),
    LicenseTemplate(
        "CC0-1.0", PUBLIC_DOMAIN, "Creative Commons CC0 1.0 Universal", "cc 0 universal"
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, _GNU_NOTICE.format("Affero General", 3), "affero"
    ),
    LicenseTemplate(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate(
        "all-rights-reserved",
        RESERVED,
        "Copyright (c). All rights reserved.",
        "reserved",
    ),
)

TEMPLATES = (
    *NOTICES,
    *(
        LicenseTemplate(
            identifier, category, f"SPDX-License-Identifier: {identifier}", identifier
        )
        for identifier, category, _ in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(identifier, category, phrase.format(name), required)
        for identifier, category, names in _LICENSE_NAMES
        for name, required in names.items()
        for phrase in _NOTICE_PHRASES
    ),
)
