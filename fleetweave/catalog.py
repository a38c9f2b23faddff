"""Registry of named queries that run on a directory of fleet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetweave.estimates import queries as estimates
from fleetweave.learning import queries as learning
from fleetweave.operators import queries as operators
from fleetweave.plans import queries as plans
from fleetweave.reports import queries as reports
from fleetweave.topology import queries as topology

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (operators, plans, reports, topology, estimates, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def accepts_option(name: str, option: str) -> bool:
    """Return whether a query accepts an option, such as an ``output`` path for its own files."""
    return option in inspect.signature(QUERIES[name]).parameters
