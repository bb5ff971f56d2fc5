"""Expose every job and operator as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains `flights.parquet`, `snapshots.parquet`, `flight_changes.parquet`,
`flight_docs.parquet` and `relay_flights.parquet`, each a file or a folder. It is read-only: jobs
that write run against a new store in the scratch folder, and their results are read from there.

Where a result can be expressed in SQL, a constant named after the function holds the equivalent
DuckDB query, over views named after those files. The tests compare each function with its
reference query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's public modules, keyed by name."""
    module_names = [module.name for module in pkgutil.iter_modules(__path__)]
    modules = [
        importlib.import_module(f"{__name__}.{name}")
        for name in module_names
        if name[0] != "_"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and name[0] != "_"
    }
