"""Query discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tillsight.jobs import (
    document_suite,
    layout,
    load,
    monthly_trend,
    order_upsert,
    price_history,
    publish,
    report_suite,
)
from tillsight.models import queries as models
from tillsight.operators import queries as reports
from tillsight.streaming import pageviews, sales, sessions

Query = Callable[..., DataFrame]

_JOB_MODULES = (
    report_suite,
    document_suite,
    load,
    layout,
    order_upsert,
    monthly_trend,
    price_history,
    publish,
)
_STREAMING_MODULES = (pageviews, sessions, sales)


def all_queries() -> dict[str, Query]:
    """Return all reports, models and jobs that take a SparkSession and a data directory, keyed by name."""
    return discover_queries(reports, models, *_JOB_MODULES, *_STREAMING_MODULES)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return functions defined in ``modules`` whose signatures start with ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_tables(query: Query) -> bool:
    """Return whether the query is a job that writes its own tables to an output directory."""
    return "output_dir" in inspect.signature(query).parameters


def get_reference_sql(query: Query) -> str | None:
    """Return the query's unoptimized DuckDB reference SQL, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
