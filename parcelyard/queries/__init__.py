"""Jobs and reports exposed as ``query(spark, tables)`` functions over a folder of warehouse tables.

A query that runs a job writes to a new folder under ``spark.checkpoint.dir`` and returns the stored
output. To choose the folder, the days or the merchants, call the job in ``parcelyard.plans``.

Where an exact result can be specified, the query is followed by a constant with the equivalent
DuckDB SQL, over views named after the tables. The tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the query functions in this package's modules and return them keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "tables"]
    }
