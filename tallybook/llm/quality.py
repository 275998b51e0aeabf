"""Quality rules: text statistics and compression bands.

Ordinary prose shrinks by a typical factor under zstandard. Text far below
that band repeats itself; text far above it is noise, such as encoded data.
Short texts compress less well than long ones, so the limits depend on length.
A long text can hide a bad part, so fixed chunks are measured as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallybook.llm.text import NOT_SPACE, SPACES, Words, blocks, sums_between, texts_of, windows
from tallybook.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 20
REPEAT_WIDTH = 8
MAX_REPEAT_PERCENT = 30

CHUNK_BYTES = 4096
MAX_BAD_CHUNK_PERCENT = 50

# Compressed size over size: (texts of fewer bytes, least, most).
BANDS = (
    (256, 0.58, 1.05),
    (1024, 0.47, 0.85),
    (4096, 0.43, 0.70),
    (16384, 0.395, 0.62),
    (65536, 0.37, 0.60),
    (float("inf"), 0.30, 0.60),
)

REPORT = T.StructType(
    [T.StructField("doc_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    + [T.StructField(c, T.DoubleType()) for c in ("compression_ratio", "bad_chunk_share")]
)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def _outside_band(size: int, packed: int) -> bool:
    _, least, most = next(b for b in BANDS if size < b[0])
    return not least * size <= packed <= most * size


def _compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, verdict."""
    if not text:
        return 0.0, 0.0, False
    whole = len(packer.compress(text))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = sum(_outside_band(len(c), len(packer.compress(c))) for c in chunks) if len(chunks) > 1 else 0
    fine = not _outside_band(len(text), whole) and 100 * bad <= MAX_BAD_CHUNK_PERCENT * len(chunks)
    return whole / len(text), bad / len(chunks), fine


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The columns of the report, without the id, for some texts."""
    parts: list[dict[str, np.ndarray]] = []
    packer = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
    for low, high in blocks(texts):
        w = Words(texts[low:high], lower=False)
        letters = NOT_SPACE[w.data] & (w.data & 0xC0 != 0x80)
        keys, at = windows(w.hashes(), w.bounds, REPEAT_WIDTH)
        of = w.text_of
        if len(keys):
            order = np.lexsort((keys, of[at]))
            same = (keys[order[1:]] == keys[order[:-1]]) & (of[at][order[1:]] == of[at][order[:-1]])
            twice = np.zeros(len(keys), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            at = at[twice]
        cover = np.zeros(len(w.start) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + REPEAT_WIDTH, -1)
        packed = [_compression(t, packer) for t in texts[low:high]]
        m = {
            "n_words": w.counts,
            "word_chars": sums_between(letters, w.first),
            "n_symbols": sums_between(SYMBOLS[w.data], w.first),
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts[low:high]], np.int64),
            "n_repeat_words": sums_between(np.cumsum(cover)[:-1] > 0, w.bounds),
            "compression_ratio": np.array([x[0] for x in packed]),
            "bad_chunk_share": np.array([x[1] for x in packed]),
        }
        m["base_failed"] = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        m["kept"] = ~m["base_failed"] & np.array([x[2] for x in packed], bool)
        parts.append(m)
    return {f.name: np.concatenate([m[f.name] for m in parts]) if parts else np.zeros(0) for f in REPORT[1:]}


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its statistics and whether it passes.

    Null and empty texts have no words and fail. Repeated rows are each
    reported; columns other than ``doc_id`` and ``text`` are not read.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measure(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(m[f.name], _ARROW[f.dataType.typeName()]) for f in REPORT[1:])], names=REPORT.names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(report, REPORT)


_ARROW = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measure(texts_of(batch))["kept"], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the documents table."""
    return quality_report(read_table(spark, root, "documents"))
