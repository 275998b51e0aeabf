"""Delimited-text export of the ledger for download and hand-off.

Each task writes its own file with a header line, so the export is as
parallel as the ledger's splits.  Text is quoted the RFC 4180 way (quotes
doubled), white space is kept as it is, instants keep their microseconds
and a reader that parses quoted line breaks gets every value back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA

# Settings shared by the writer and the reader of the export.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_ledger_csv(ledger: DataFrame, folder: str) -> None:
    """Write the ledger's 23 columns as text files with a header line."""
    ledger.select(*LEDGER_COLUMNS).write.options(**CSV_OPTIONS).mode("errorifexists").csv(folder)


def read_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export folder back with the ledger's column types."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
    return spark.read.options(**opts).option("multiLine", "true").option("mode", "FAILFAST").schema(
        LEDGER_SCHEMA
    ).csv(folder)
