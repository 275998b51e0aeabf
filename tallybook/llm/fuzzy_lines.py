"""Lines that repeat across a corpus, exactly or with small edits.

A line is its set of character shingles (windows of eight UTF-8 bytes). Lines
whose MinHash signatures agree on all three coordinates of one of twelve bands
are candidates, which finds 99.98% of the pairs that are 80% alike. Candidates
are confirmed on their full sets and joined into components, and each component
keeps its first line. Short lines, such as headings and single sentences,
repeat by chance and are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.similar import distinct, leader_pairs, linked_groups
from tallybook.llm.text import BREAK, Words, blocks, mix, texts_of
from tallybook.sources.storage import materialize
from tallybook.sources.tables import read_table

SHINGLE_BYTES = 8
BANDS = 12
BAND_ROWS = 3
PERCENT = 80
MIN_LINE_BYTES = 30

_IN_LINE = np.ones(256, bool)
_IN_LINE[BREAK[0]] = False
_SEEDS = np.random.default_rng(11).integers(1, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer."""
    if len(data) < SHINGLE_BYTES:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - SHINGLE_BYTES + 1, "<u8", np.ascontiguousarray(data).data, strides=(1,)).astype(np.uint64)


def shingle_sets(lines: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each line."""
    return [distinct(_shingles(np.frombuffer(x, np.uint8))) for x in lines]


def _lines(texts: list[bytes]) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Per block of texts: the first text's number, all lines as ``Words``, the
    places of the long ones among them, and their hashes."""
    for low, high in blocks(texts):
        w = Words(texts[low:high], _IN_LINE, lower=False)
        long = np.flatnonzero(w.end - w.start >= MIN_LINE_BYTES)
        yield low, w, long, w.hashes()[long].view(np.int64)


def _first_of_each(item: np.ndarray) -> np.ndarray:
    return np.sort(np.unique(item, return_index=True)[1])


def _band_keys(w: Words, lines: np.ndarray) -> np.ndarray:
    """A row of band keys for each of the given lines, which are in order."""
    if not len(lines):
        return np.zeros((0, BANDS), np.int64)
    short = (mix(_shingles(w.data)) >> np.uint64(32)).astype(np.uint32)
    short = np.append(short, np.full(SHINGLE_BYTES, np.iinfo(np.uint32).max, np.uint32))
    edges = np.column_stack((w.start[lines], w.end[lines] - SHINGLE_BYTES + 1)).ravel()
    least = [np.minimum.reduceat(short * seed, edges)[::2].astype(np.uint64) for seed in _SEEDS]
    keys = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        a, b, c = least[band * BAND_ROWS : (band + 1) * BAND_ROWS]
        keys[:, band] = mix(mix(a << np.uint64(32) | b) + c * np.uint64(64) + np.uint64(band))
    return keys.view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"), "text")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each long line stands."""
    for batch in batches:
        ids, rows = batch.column("doc_id"), batch.column("row")
        for low, w, long, item in _lines(texts_of(batch)):
            of = w.text_of[long]
            take = pa.array(low + of)
            yield pa.RecordBatch.from_arrays(
                [ids.take(take), rows.take(take), pa.array(w.start[long] - w.first[of]), pa.array(w.end[long] - w.start[long]), pa.array(item)],
                names=["doc_id", "row", "at", "size", "item"],
            )


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, w, long, item in _lines(texts_of(batch)):
            once = _first_of_each(item)
            keys = _band_keys(w, long[once])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(item[once], BANDS))], names=["key", "item"])


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, w, long, item in _lines(texts_of(batch)):
            once = _first_of_each(item)
            data = w.data.tobytes()
            texts = [data[a:b] for a, b in zip(w.start[long[once]].tolist(), w.end[long[once]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(item[once], pa.int64()), pa.array(texts, pa.binary())], names=["item", "text"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: row (a key of the document's id and text), at and
    size (bytes in the UTF-8 text). Each component keeps its line of the
    smallest doc_id, and the first of those."""
    job = "fuzzy_lines"
    places = materialize(_keyed(docs).mapInArrow(_places, "doc_id long, row long, at long, size long, item long"), job)
    postings = docs.select("text").mapInArrow(_postings, "key long, item long")
    pairs = materialize(leader_pairs(postings), job)
    in_play = pairs.select(F.explode(F.array("leader", "item")).alias("item")).distinct()
    texts = docs.select("text").mapInArrow(_line_texts, "item long, text binary").join(in_play, "item").dropDuplicates(["item"])
    groups = linked_groups(pairs, places.select("item", "size").distinct(), materialize(texts, job), shingle_sets, PERCENT, job)
    named = places.join(groups, "item", "left").withColumn("component", F.coalesce("component", "item"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "at")
    first = named.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return named.join(first, "component").filter(place != F.col("first")).select("row", "at", "size")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with one line kept of each group of similar lines.

    All columns stay, ``text`` is what is left, and n_removed_lines is added
    (replacing a column of that name). Null texts stay null. Rows equal in
    doc_id and text count as one document and stay alike. A document made of
    repeated lines only is left with an empty text.
    """
    cuts = repeated_lines(docs).groupBy("row").agg(F.collect_set(F.struct("at", "size")).alias("cuts")).withColumnRenamed("row", "cut_row")
    names = [c for c in docs.columns if c != "n_removed_lines"]
    plain = docs.select(*names)
    joined = plain.join(cuts, F.xxhash64(plain["doc_id"].cast("long"), plain["text"]) == cuts["cut_row"], "left")
    inputs = joined.select(*(plain[c].alias(f"c{i}") for i, c in enumerate(names)), cuts["cuts"])
    at = names.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            texts, cut = columns[at].cast(pa.large_binary()).to_pylist(), batch.column("cuts").to_pylist()
            texts = [without(t, [(c["at"], c["size"]) for c in x]) if x else t for t, x in zip(texts, cut, strict=True)]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(x or ()) for x in cut], pa.int64())], names=[*(f"c{i}" for i in range(len(names))), "n"])

    schema = inputs.drop("cuts").schema.add("n", "long")
    return inputs.mapInArrow(rebuild, schema).toDF(*names, "n_removed_lines")


def without(text: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """The text without the lines at the given places and their line ends."""
    kept, at = [], 0
    for start, size in sorted(cuts):
        kept.append(text[at:start])
        at = start + size + 1
    kept.append(text[at:])
    left = b"".join(kept)
    return left[:-1] if at > len(text) and left.endswith(BREAK) else left


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents table with repeated lines removed."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
