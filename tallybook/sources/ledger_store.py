"""The stored ledger: a base table and everything recorded since.

A store is a folder.  Each change writes its rows under a new version number,
``<table>/version=<number>``, and then publishes them all at once by adding
one file to ``ledger_log``, which names the versions that count.  Files are never
changed afterwards: what a stopped run left behind is in no log entry, so
nobody reads it, and a rerun starts afresh.

Tables:

* ``decisions`` - every submission with its outcome, by month of arrival;
* ``sales`` - ledger rows of accepted sales, by fiscal year;
* ``price_alerts`` - accepted sales above the alert price;
* ``superseded`` - submissions whose rows of earlier versions no longer hold;
* ``snapshots`` - the whole ledger as a clean-up rewrote it;
* ``day_totals`` - revenue, units and bills by day, retailer and store.

Several readers and one writer may use a store at a time; of two writers, the
second to publish fails and can be run again.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.sources import storage
from tallybook.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA

VERSION = T.StructField("version", T.LongType())
SALES_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), *LEDGER_SCHEMA.fields, VERSION])
SUPERSEDED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()), VERSION])


class LedgerStore:
    """The ledger stored in ``folder``, on top of the table at ``base``."""

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None):
        self.spark, self.folder, self.base = spark, folder.rstrip("/"), base

    def exists(self) -> bool:
        return storage.path_exists(self.spark, f"{self.folder}/ledger_log")

    def state(self) -> dict:
        """The newest complete log entry: its ``number``, the ``versions`` that
        count, the ``base`` table and the ``snapshot`` that stands for it."""
        for name in reversed(storage.file_names(self.spark, f"{self.folder}/ledger_log")):
            text = storage.read_text(self.spark, f"{self.folder}/ledger_log/{name}")
            if text.endswith("}\n"):
                return json.loads(text)
        return {"number": 0, "versions": [], "base": self.base, "snapshot": None}

    def publish(self, state: dict, **changes: object) -> None:
        """Make ``changes`` to ``state`` the current one."""
        taken = storage.file_names(self.spark, f"{self.folder}/ledger_log")
        newest = self.state()["number"]
        if newest != state["number"]:
            raise RuntimeError(f"{self.folder} was changed by another run; run this one again")
        number = max([newest, *(int(name.split(".")[0]) for name in taken)]) + 1
        entry = json.dumps(state | changes | {"number": number}) + "\n"
        storage.write_new_text(self.spark, f"{self.folder}/ledger_log/{number:012d}.json", entry)

    def new_version(self, state: dict) -> int:
        return max([time.time_ns(), *(v + 1 for v in state["versions"])])

    def write(self, table: str, version: int, rows: DataFrame, *partitions: str) -> None:
        """Write rows under a version that isn't published yet."""
        rows.write.mode("errorifexists").partitionBy(*partitions).parquet(f"{self.folder}/{table}/version={version}")

    def stored(self, table: str, schema: T.StructType, versions: list[int]) -> DataFrame:
        """The rows that the given versions wrote, whether or not they hold now."""
        path = f"{self.folder}/{table}"
        if not versions or not storage.path_exists(self.spark, path):
            # Known to be empty when a query is planned, so that joins with it are left out.
            return self.spark.range(1).filter(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        return self.spark.read.schema(schema).parquet(path).filter(F.col("version").isin(versions)).select(*schema.names)

    def read(self, table: str, schema: T.StructType, state: dict | None = None) -> DataFrame:
        """The rows of a table that hold now, with ``version``."""
        versions = (state or self.state())["versions"]
        rows = self.stored(table, schema, versions)
        if len(versions) < 2:
            return rows
        # A recorded sale's ts is the arrival of its submission.
        arrival = "received_at" if "received_at" in schema.names else "ts"
        gone = self.stored("superseded", SUPERSEDED_SCHEMA, versions).groupBy("seq", F.col("received_at").alias(arrival)).agg(F.max("version").alias("gone"))
        return rows.join(gone, ["seq", arrival], "left").filter("gone is null or version >= gone").select(*schema.names)

    def numbered_ledger(self, state: dict | None = None) -> DataFrame:
        """The ledger with ``seq``, null for sales that this store didn't record."""
        state = state or self.state()
        columns = ["seq", *LEDGER_COLUMNS]
        sales = self.read("sales", SALES_SCHEMA, state)
        if state["snapshot"]:
            # The snapshot holds the sales up to it, less those superseded since.
            since = [v for v in state["versions"] if v > state["snapshot"]]
            gone = self.stored("superseded", SUPERSEDED_SCHEMA, since).select("seq", F.col("received_at").alias("ts"))
            rows = self.stored("snapshots", SALES_SCHEMA, [state["snapshot"]]).join(gone, ["seq", "ts"], "left_anti")
            sales = sales.filter(F.col("version") > state["snapshot"])
        elif state["base"]:
            rows = self.spark.read.parquet(state["base"]).withColumn("seq", F.lit(None).cast("long"))
        else:
            return sales.select(*columns)
        return rows.select(*columns).unionByName(sales.select(*columns))

    def ledger(self, state: dict | None = None) -> DataFrame:
        """Every sale of the stored ledger, in ledger column order."""
        return self.numbered_ledger(state).select(*LEDGER_COLUMNS)

    def rewrite(self, rows: DataFrame) -> None:
        """Make ``rows`` (ledger columns, and ``seq`` where recorded here) the
        ledger from now on.  They may be read from this store: its files stay."""
        state = self.state()
        snapshot = self.new_version(state)
        if "seq" not in rows.columns:
            rows = rows.withColumn("seq", F.lit(None).cast("long"))
        self.write("snapshots", snapshot, rows.select("seq", *LEDGER_COLUMNS))
        self.publish(state, snapshot=snapshot)
