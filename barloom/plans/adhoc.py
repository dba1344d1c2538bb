"""Ad hoc SQL over a data directory's base tables, indicator views and derived tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.indicators import views
from barloom.indicators.materialized import IndicatorTable
from barloom.sources.store import Store
from barloom.sources.table import Table
from barloom.streaming import bars, monitors

# Tables that jobs maintain alongside the store's four base tables. Each reads as empty until first written.
DERIVED_TABLES: dict[str, Callable[[Store], Table | IndicatorTable]] = {
    IndicatorTable.NAME: IndicatorTable,
    "latest_indicators": bars.latest_indicators_table,
    "sessions": bars.sessions_table,
    "range_alerts": monitors.alerts_table,
    "feed_health": monitors.health_table,
}


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the tables and views referenced by ``statement``, then run it."""
    for name in views.named_in(statement, DERIVED_TABLES):
        DERIVED_TABLES[name](Store(spark, data_dir)).read().createOrReplaceTempView(
            name
        )
    return views.run_sql(spark, data_dir, statement)
