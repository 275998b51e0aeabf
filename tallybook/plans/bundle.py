"""The daily analytics bundle over the workbook export.

The export is loaded and cleaned once and written as a table, so the five
analyses start from stored rows rather than re-reading and re-parsing the
text, and a lost executor re-reads files instead of replaying the parse.
Each analysis is written as its own named table; results with no rows are
removed again and not listed.  The analyses run side by side, so one that waits
for its last tasks leaves no executor idle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.operators import anomalies, brands, forecast, inventory, ranking
from tallybook.sources.storage import remove_own_folder
from tallybook.sources.workbook import load_workbook, workbook_as_ledger

# Result table names of the bundle, in run order.
FORECAST_TABLE = "07_Sales_Forecast"
ANOMALIES_TABLE = "08_Anomalies"
SCORING_TABLE = "09_Brand_Scoring"
RANKING_TABLE = "15_Store_Ranking"
INVENTORY_TABLE = "16_Inventory_Forecast"

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("result_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def run_bundle(
    spark: SparkSession,
    sheet: DataFrame,
    out: str,
    *,
    with_forecast: bool = True,
    with_anomalies: bool = True,
    with_scoring: bool = True,
    forecast_days: int = 30,
) -> DataFrame:
    """Load ``sheet`` once, write each non-empty analysis under ``out`` and
    return one ``(result_name, row_count)`` row per table written."""
    loaded_path = f"{out}/_loaded"
    workbook_as_ledger(load_workbook(sheet)).write.mode("errorifexists").parquet(loaded_path)
    ledger = spark.read.parquet(loaded_path)

    steps: list[tuple[str, Callable[[], DataFrame]]] = []
    if with_forecast:
        steps.append((FORECAST_TABLE, lambda: forecast.sales_forecast(ledger, forecast_days)))
    if with_anomalies:
        steps.append((ANOMALIES_TABLE, lambda: anomalies.revenue_anomalies(ledger)))
    if with_scoring:
        steps.append((SCORING_TABLE, lambda: brands.brand_scoring(ledger)))
    steps.append((RANKING_TABLE, lambda: ranking.store_ranking(ledger)))
    steps.append((INVENTORY_TABLE, lambda: inventory.inventory_depletion(ledger)))

    def write(step: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        """Write one analysis and count its rows on the way."""
        name, make = step
        path, seen = f"{out}/{name}", Observation()
        make().observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = seen.get["rows"]
        if not rows:
            remove_own_folder(spark, path)
        return name, rows

    with ThreadPoolExecutor(len(steps)) as pool:
        counts = list(pool.map(inheritable_thread_target(spark)(write), steps))
    return spark.createDataFrame([c for c in counts if c[1]], SUMMARY_SCHEMA)
