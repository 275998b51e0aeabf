"""Sale intake as a stream.

:func:`record_stream` records each micro-batch of submissions or logged
requests in a ledger store.  The store already decides a batch together with
what it holds, so it is the stream's only state: late rows change just the
sales they touch, and a micro-batch replayed after a stop finds its rows
recorded and adds nothing.

:func:`dedup_stream` gives the three-minute rule alone, for feeds that keep no
ledger, with the state described in :mod:`tallybook.streaming.slices`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.operators import ingest, recording
from tallybook.sources.ledger_store import LedgerStore
from tallybook.sources.tables import SUBMISSION_SCHEMA
from tallybook.streaming import runs, slices

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DECISION_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("is_duplicate", T.BooleanType())])


def record_stream(
    spark: SparkSession,
    source_path: str,
    source_schema: T.StructType,
    store: LedgerStore,
    checkpoint: str,
    *,
    as_submissions: Callable[[DataFrame], DataFrame] | None = None,
    ledger: DataFrame | None = None,
    max_files: int | None = None,
) -> None:
    """Bring the store up to date with the source and stop.

    ``as_submissions`` turns source rows into submissions (for logged
    requests); ``ledger`` is a stored ledger whose sales also count as earlier
    ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        subs = as_submissions(batch) if as_submissions else batch
        recording.record(LedgerStore(batch.sparkSession, store.folder, store.base), ingest.coerce_fields(subs), ledger)

    source = runs.table_stream(spark, source_path, source_schema, max_files)
    runs.run_until_caught_up(source.writeStream.foreachBatch(write), checkpoint)


def dedup_stream(spark: SparkSession, source_path: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Bring the decisions under ``folder`` up to date with the submissions
    and return them: ``seq, is_duplicate`` for every valid one."""
    subs = runs.table_stream(spark, source_path, SUBMISSION_SCHEMA, max_files)
    valid = ingest.validated(subs).filter("message is null").select("seq", F.unix_millis("received_at").alias("t_ms"), "store_code", "mrp", "qty")
    # The processor starts in a Python process that may not find this package.
    cloudpickle.register_pickle_by_value(slices)
    fold = slices.RepeatedSales(ingest.DUPLICATE_WINDOW_MS)
    decisions = valid.groupBy("store_code", "mrp", "qty").transformWithStateInPandas(fold, DECISION_SCHEMA, "append", "None")
    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        runs.run_until_caught_up(decisions.writeStream.outputMode("append").foreachBatch(runs.versioned_writer(f"{folder}/decisions")), f"{folder}/checkpoint")
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    return runs.latest(runs.read_versions(spark, f"{folder}/decisions", DECISION_SCHEMA), ["seq"], ["is_duplicate"])
