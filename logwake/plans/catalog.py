"""Registry of all plans by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logwake.plans import (
    clients,
    counts,
    estimates,
    models,
    parsing,
    quality,
    reliability,
    reports,
    shop,
    streams,
    tables,
    traffic,
    visits,
)

_TOPIC_MODULES = (
    reports,
    parsing,
    counts,
    tables,
    streams,
    quality,
    traffic,
    reliability,
    clients,
    visits,
    shop,
    estimates,
    models,
)


class Plan(NamedTuple):
    """A named query with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_plans() -> dict[str, Plan]:
    """Return a plan for every public function defined in the topic modules, keyed by name."""
    return {
        name: Plan(
            member,
            member.__doc__.splitlines()[0],
            vars(module).get(f"{name.upper()}_SQL"),
        )
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
