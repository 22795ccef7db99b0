"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from passnet.queries import (
    facts,
    graph,
    ingestion,
    matches,
    models,
    players,
    quality,
    sketches,
    structure,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingestion,
            facts,
            matches,
            graph,
            structure,
            teams,
            players,
            quality,
            sketches,
            models,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
