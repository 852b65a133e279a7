"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from catchment.baskets import queries as baskets
from catchment.gold import queries as gold
from catchment.migration import queries as migration
from catchment.models import queries as models
from catchment.quality import queries as quality
from catchment.reports import queries as reports
from catchment.silver import queries as silver
from catchment.sites import queries as sites
from catchment.sources import queries as sources
from catchment.study import queries as study

_MODULES = (
    sources,
    silver,
    gold,
    quality,
    study,
    reports,
    sites,
    baskets,
    models,
    migration,
)

# Each query takes a SparkSession and a folder path, and returns a DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
