"""Built-in jobs that run against a directory of Parquet tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data also
take ``output``, the directory for their tables, topics and checkpoints, which defaults to a new
directory under ``spark.checkpoint.dir``. Streaming jobs process all available data and then stop.

If a job can be expressed in SQL, a DuckDB query of the same name is stored next to its module.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_AREAS = ("ingest", "feed", "topic", "table", "catalog")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    jobs = {}
    for area in _AREAS:
        package = importlib.import_module(f"{__name__}.{area}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update(
                {name: job for name, job in members if _is_job(job, module.name)}
            )
    return jobs


def get_equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query for each job that has one, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _is_job(function: Callable, module_name: str) -> bool:
    is_public = function.__module__ == module_name and not function.__name__.startswith(
        "_"
    )
    return is_public and list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
