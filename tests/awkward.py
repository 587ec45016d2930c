"""Generate test tables rich in edge cases. All rows, including malformed ones, are synthetic.

Gaps between requests are sampled from both sides of every threshold, one hot IP address sends a
third of the lines, and many lines have the same timestamp.
"""

import datetime
import random
from collections.abc import Iterator

from tests.logs import BASE_TIME, at, line

UNIX_EPOCH_OFFSET = -int(BASE_TIME.timestamp())
GATEWAY_IP = "172.20.8.1"
IPS = [
    *(f"10.{block}.{block * 7}.{host}" for block in range(4) for host in (1, 2, 130)),
    *("010.0.0.1", "10.0.0.256", "0.0.0.0", "255.255.255.255", "1.2.3", "::1"),
    *(
        "Host.example",
        "host.example",
        "hôte",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
    ),
]
SHORT_PAUSES = [0, 0, 0, 0, 1, 1, 2, 9, 10, 59, 60, 61, 299, 300, 301]
LONG_PAUSES = [899, 900, 901, 1799, 1800, 1801, 3600, 86399, 86400, 604800, 604801]
CODES = [200] * 8 + [
    304,
    404,
    404,
    500,
    500,
    0,
    201,
    299,
    301,
    401,
    403,
    503,
    599,
    600,
    999,
]
SIZES = [0, 1, 10, 10, 16383, 16384, 5_000_000_000, "-", "007", "9" * 20]
PAGES = "/ / /basket /checkout /guide/1 /guide/2 /a/12/34 /a/1b/ ?x=1 7".split()
PRODUCTS = [
    f"/shop/{category}/{item}"
    for category in ("velo", "thé")
    for item in (1, "01", 2, 9, 10, 77)
]
OTHER_URLS = (
    "/static/a.css /api/stock/4 /static /shop//5 /shop/a/b/5 /shop/a/5x *".split()
)
CAMPAIGNS = ["", "", "?campaign=a", "?campaign=b"]
REFERRERS = [
    "",
    "-",
    "HTTP://WWW.Éx.org:80/a",
    "https://x.org?a",
    "http:///",
    "ftp://x",
]
BUILDS = ["1.0", "1.1", "2", None]
VERDICTS = [True, False, None]
QUERIES = [
    *(
        "q=Red+Bike",
        "q=red%20%20bike+",
        "q=%C3%89t%C3%A9",
        "q=Été",
        "q=%2541",
        "q=a%2Bb",
        "q=%09",
    ),
    *("q=%", "q=%4", "q=%+1", "q=%zz", "q=%FF", "q=%EF%BF%BD"),
    *("q=", "q=+", "q=&q=b", "xq=a&q=b?q=c"),
    *(
        "campaign=fall",
        "x=1&campaign=Fall&campaign=z",
        "campaign=",
        "xcampaign=y",
        "a=?campaign=n",
    ),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory."""
    rng = random.Random(seed)
    return {
        "access_log": _generate_access_log(rng),
        "log_feed": _generate_log_feed(rng),
        "stored_errors": [
            (at(start), at(start + 10), code, 99)
            for start in (-900_000, 0, 10, 86_390, 86_400)
            for code in ("404", "500")
        ],
        "code_labels": [
            (200, " ok "),
            (404, None),
            (500, ""),
            (0, " ok "),
            (2**32 + 301, "huge"),
        ],
        "networks": _generate_networks(),
        "releases": [
            (
                release_id,
                rng.choice(["web1", "web2", "web9"]),
                released_at,
                rng.choice(BUILDS),
            )
            for release_id, released_at in enumerate(
                [None, *map(at, [0, 0, 0, 0.5, 60, 86400, 700_000] * 2)]
            )
        ],
        "ip_verdicts": [
            (
                verdict_id,
                ip,
                rng.choice(VERDICTS),
                datetime.date(2025, 11, rng.randint(15, 18)),
            )
            for verdict_id, ip in enumerate([*IPS, *IPS, "unseen"])
        ],
    }


def _generate_access_log(rng: random.Random) -> list[tuple]:
    log_lines = []
    for _ in range(130):
        start = rng.choice(
            [
                0,
                0,
                3570,
                86_340,
                86_400,
                604_790,
                500_000,
                -90_000,
                UNIX_EPOCH_OFFSET - 30,
            ]
        )
        log_lines.extend(
            _generate_client_activity(rng, start, SHORT_PAUSES * 2 + LONG_PAUSES)
        )
    log_lines += [line(60, 500, GATEWAY_IP, "/checkout")] * 200 + [line(0, size=2**62)]
    base_ids = rng.sample(range(-(2**17), 2**17), len(log_lines))
    return [
        (
            base_id * rng.choice([1, 2**19 + 1, 2**41 + 1]),
            rng.choice(["a.log", "a.log", "b.log", "odd name%.log"]),
            rng.choice(["web1", "web1", "web2", "web3"]),
            BASE_TIME.date() + datetime.timedelta(days=rng.choice([0, 1, 7, 8])),
            _corrupt_line(rng, log_line),
        )
        for base_id, log_line in zip(base_ids, log_lines)
    ] + [(2**62, "junk.log", "web4", BASE_TIME.date(), None)]


def _generate_log_feed(rng: random.Random) -> list[tuple]:
    batch_starts = {-1: 0, 0: 60, 2: 300, 3: None, 4: 400, 9: 2000, 10: 2010}
    rows = [
        (-1, -1, at(0), "web1", line(UNIX_EPOCH_OFFSET - 15, 404)),
        (-2, 3, at(1), None, line(99_000)),
    ]
    for batch_no, start in batch_starts.items():
        for _ in range(0 if start is None else 9):
            event_second = 86_100 + start - rng.choice([0, 0, 0, 60, 70, 300, 1800])
            for log_line in _generate_client_activity(
                rng, event_second, [0, 0, 0, 1, 1, 2, 9, 10], IPS + ["new1", "NEW1"]
            ):
                received_at = at(86_100 + start + rng.choice([0, 0.5, 30, 61]))
                server = rng.choice(["web1", "web2", None])
                rows.append(
                    (
                        len(rows) // 2,
                        batch_no,
                        received_at,
                        server,
                        _corrupt_line(rng, log_line),
                    )
                )
    for index, retry_delay in enumerate([0, 1, 300, 301]):
        failure_line, success_line = (
            line(86_399 + offset, code, f"payer{retry_delay}", "/checkout/pay", "POST")
            for offset, code in ((0, 503), (retry_delay, 200))
        )
        rows += [
            (-10 - index, 9, at(2), "web1", failure_line),
            (-20 - index, 4, at(3), "web1", success_line),
        ]
    rows = list({row[:3]: row for row in rows}.values())
    redeliveries = [
        (row[0], 10, at(90_000 + i), *row[3:])
        for i, row in enumerate(rng.sample(rows, 80))
    ]
    return rows + redeliveries + rng.sample(rows, 40)


def _generate_client_activity(
    rng: random.Random, event_second: int, pauses: list[int], ips: list[str] = IPS
) -> Iterator[str]:
    """Yield one client's log lines: browsing, shopping, login brute force, scanning or errors."""
    ip = GATEWAY_IP if rng.random() < 1 / 3 else rng.choice(ips)
    user = rng.choice(["-", f"user{rng.randrange(70)}"])
    scenario = rng.choice(["browse", "browse", "shop", "shop", "guess", "scan", "fail"])
    if scenario in ("scan", "fail"):
        pauses = [0, 0, 1, 1, 2, 9]
    for step in range(rng.choice([1, 3, 12, 25, 45])):
        method, code = "GET", rng.choice(CODES)
        if scenario == "browse":
            url = rng.choice(
                PAGES + PRODUCTS + OTHER_URLS + [f"/search?{q}" for q in QUERIES]
            )
        elif scenario == "shop":
            method, url = rng.choice(
                [
                    ("GET", rng.choice(PRODUCTS) + rng.choice(CAMPAIGNS)),
                    ("POST", "/basket/add?id=1"),
                    ("GET", "/checkout"),
                    (
                        "POST",
                        rng.choice(
                            ["/checkout/pay"] * 5 + ["/checkout/pay?campaign=last"]
                        ),
                    ),
                ]
            )
        elif scenario == "guess":
            method = "POST"
            url = "/account/signin"
            code = rng.choice([401] * 9 + [200, 500])
        elif scenario == "scan":
            url = f"/probe{step % 14}.php"
            code = rng.choice([404, 404, 403, 200])
        else:
            url = "/checkout"
            code = rng.choice([500, 500, 500, 503, 200])
        utc_offset_minutes = rng.choice([0, 0, 60, -300, 330, 1080])
        yield line(
            event_second,
            code,
            ip,
            url,
            method,
            user,
            rng.choice(SIZES),
            utc_offset_minutes,
        )
        event_second += rng.choice(pauses)


def _corrupt_line(rng: random.Random, text: str) -> str | None:
    if rng.random() > 0.12:
        return text
    referrer = rng.choice(REFERRERS)
    return rng.choice(
        [
            *(None, "", " \t ", "junk", text[: rng.randrange(len(text))]),
            *(f" {text}", f"{text} ", f"{text}\t", text + text, f"[x] {text}"),
            *(
                text + line(5, 404),
                f"{text} {line(5, 500)}",
                text.replace(" HTTP", " x HTTP"),
            ),
            *(
                text.replace("GET", "get"),
                text.replace('" 404', '" 4040'),
                text.upper(),
            ),
            text.replace("Oct", "Okt"),
            text.replace("/Oct/", "/Feb/"),
            text.replace("2025", "25"),
            text.replace("+1800", "+1801"),
            text.replace(":00:", ":25:", 1),
            text.replace(" +", ""),
            *(
                f'{text} "{referrer}" "{user_agent}"'
                for user_agent in ("", "bot 1.0", "é", 'a"b')
            ),
        ]
    )


def _generate_networks() -> list[tuple]:
    cidr_blocks = [
        *("10.0.0.0/8", "10.1.0.0/16", "10.1.9.9/16", "10.1.7.128/25", "10.2.14.1/32"),
        *(
            "128.0.0.0/01",
            "010.3.0.0/16",
            "10.0.0.0/33",
            "10.0.0.0/008",
            "10.0.0.256/24",
        ),
        *("10.0.0.1", "", None, "::/0"),
    ]
    return [
        (50 - index, cidr, None if index % 3 else f"owner {index}")
        for index, cidr in enumerate(cidr_blocks)
    ]
