"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickermood.plans import (
    audience,
    leaderboards,
    listings,
    models,
    monitoring,
    network,
    posts,
    store,
    streams,
    trends,
    wording,
)

MODULES = (
    streams,
    leaderboards,
    store,
    listings,
    posts,
    monitoring,
    trends,
    wording,
    audience,
    network,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
