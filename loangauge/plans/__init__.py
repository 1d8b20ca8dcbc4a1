"""Named queries: each takes a session and a folder of Parquet tables, and returns a DataFrame.

They call the operators, models and jobs with the default settings. Queries that persist data write to a
new folder inside ``spark.checkpoint.dir``. Most have an independent reference query in ``sql/``, written
in DuckDB's dialect, which the tests compare their results with. For an estimate, the query in ``sql/``
computes the reference values that it is validated against.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from loangauge.plans import (
    forecasts,
    preparation,
    profitability,
    quality,
    receivables,
    reporting,
    risk,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_named_plans() -> dict[str, Plan]:
    """Return all named queries, keyed by name."""
    return {
        name: plan
        for module in (
            reporting,
            preparation,
            risk,
            receivables,
            profitability,
            quality,
            upkeep,
            forecasts,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statement(name: str) -> str | None:
    """Return the contents of ``sql/<name>.sql``, or None if the file does not exist."""
    file = resources.files(__name__) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
