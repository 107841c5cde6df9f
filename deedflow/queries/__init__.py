"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

They run the operators and jobs on the tables of :mod:`deedflow.sources.tables` with the settings in
:mod:`deedflow.queries.presets`, and write only to scratch space. Where a result can be expressed in SQL, a constant
next to the query holds the DuckDB reference SQL, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__annotations__ == _QUERY_SIGNATURE
    }
