"""Query entry points. Each takes a Spark session and a data directory and returns a DataFrame.

Entry points that write tables take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a DuckDB statement named ``<QUERY>_SQL``
next to the function, and the tests assert that both return the same rows.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points by name: the public functions in this package's modules that take a ``data_dir``."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    functions = [
        member
        for module in modules
        for member in vars(module).values()
        if inspect.isfunction(member)
    ]
    return {
        function.__name__: function
        for function in functions
        if not function.__name__.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
