"""Registry of the queries that run directly on an archive, and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = ("landing", "learning", "music", "plans", "retail", "streaming")


def discover_archive_queries() -> dict[str, Query]:
    """Map names to public functions that require only ``(spark, archive)``, excluding readers."""
    queries = {}
    for package in QUERY_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"tunetill.{package}").__path__
        ):
            module = importlib.import_module(f"tunetill.{package}.{module_info.name}")
            queries |= dict(inspect.getmembers(module, _is_query))
    return dict(sorted(queries.items()))


def load_sql_spec(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none (models and estimates).

    The file is in the ``sql`` folder of the query's package and is named after the function. The
    SQL targets DuckDB over the archive tables and favors simplicity over scalability. The tests
    validate the Spark query against it.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "archive"]
