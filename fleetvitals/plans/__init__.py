"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the directory containing the input tables. Jobs that write tables also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL have an equivalent DuckDB query in this package, named
``<job>.sql``. The tests compare the results of the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(job_name: str) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    sql_file = resources.files(__name__).joinpath(f"{job_name}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
