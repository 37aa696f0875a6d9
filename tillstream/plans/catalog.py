"""Finding the queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans import (
    analytics,
    audits,
    keyed_tables,
    landing,
    matching,
    predictions,
    running_totals,
    windowing,
)
from tillstream.plans.run import Run

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        landing,
        running_totals,
        matching,
        keyed_tables,
        windowing,
        audits,
        analytics,
        predictions,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_settings(query: Callable[..., object]) -> list[str]:
    """What a query takes besides the session and the folder. Its ``**settings`` are those of ``Run``."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    named = [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.VAR_KEYWORD
    ]
    return named if len(named) == len(parameters) else named + get_query_settings(Run)
