"""Benchmark passages inside training documents.

Each shard of documents gets an FM-index over its words. Every window of 13
benchmark words is searched backwards through wavelet-tree ranks, all windows
at once. Sampled suffix positions locate the occurrences, and overlapping ones
merge into spans.

Words are numbered by the benchmark's vocabulary, and a word outside it ends a
segment. A segment shorter than the shortest window can't hold one, so it stays
out of the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.text import ALPHANUMERIC, Words, blocks, texts_of
from tallybook.sources.tables import read_table

WINDOW_WORDS = 13
MIN_HIT_SHARE = 20  # a document is contaminated from one hit word in so many
SHARD_BYTES = 7 << 19
#: Benchmark text that is broadcast at once; a larger benchmark takes several passes.
PHRASE_BYTES = 16 << 20
SAMPLE_EVERY = 8


class FmIndex:
    """Search in a sequence of integers up to ``largest``, where 0 ends a segment.

    The sequence must end with 0. Zeros count as different from each other, so
    no match runs over one.
    """

    def __init__(self, sequence: np.ndarray, largest: int):
        n = len(sequence)
        order = self._suffixes(sequence)
        last = sequence[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=largest + 1))))
        self.levels: list[tuple[int, int, np.ndarray]] = []
        rest = last
        for bit in reversed(range(largest.bit_length())):
            ones = (rest >> bit & 1).astype(bool)
            counts = np.zeros(n + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, n - int(counts[-1]), counts))
            rest = np.concatenate((rest[~ones], rest[ones]))
        self.last = last
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled, self.sample_at, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    @staticmethod
    def _suffixes(sequence: np.ndarray) -> np.ndarray:
        """Start positions in the order of what follows them."""
        n, ends = len(sequence), sequence == 0
        rank = np.where(ends, np.cumsum(ends) - 1, sequence.astype(np.int64) + int(ends.sum()))
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            key = np.where(ends, rank, rank * (int(rank.max()) + 2) + after + n)
            order = np.argsort(key, kind="stable")
            key = key[order]
            new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            step *= 2

    def _step(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """Rows of the suffixes that start with ``symbol`` before these rows."""
        at = [np.zeros_like(symbol), *rows]
        for bit, zeros, ones in self.levels:
            up = symbol >> bit & 1 == 1
            at = [np.where(up, zeros + ones[x], x - ones[x]) for x in at]
        return [self.before[symbol] + x - at[0] for x in at[1:]]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one row of each phrase; a phrase is the last
        ``lengths[i]`` numbers of its row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            low[on], high[on] = self._step(phrases[on, -back], low[on], high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the given rows, walking back to a sampled one."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            rows[on] = self._step(self.last[rows[on]], rows[on])[0]
            walked[on] += 1
        return self.samples[self.sample_at[rows]] + walked


class Phrases:
    """The distinct windows of benchmark items, as numbers of a vocabulary."""

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW_WORDS):
        w = Words([text for _, text in items], ALPHANUMERIC)
        self.words, numbers = np.unique(w.hashes(), return_inverse=True)
        of: dict[bytes, set[str]] = {}
        for (item, _), start, end in zip(items, w.bounds[:-1], w.bounds[1:], strict=True):
            for at in range(start, max(end - width, start) + 1) if end > start else ():
                window = numbers[at : min(at + width, end)] + 1
                of.setdefault(np.concatenate((np.zeros(width - len(window), np.int64), window)).tobytes(), set()).add(item)
        self.items = [sorted(x) for x in of.values()]
        self.windows = np.frombuffer(b"".join(of), np.int64).reshape(-1, width)
        self.lengths = (self.windows > 0).sum(1)


def find_phrases(w: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each occurrence, and the window that occurs there."""
    none = np.zeros(0, np.int64)
    hashes = w.hashes()
    if not len(phrases.windows) or not len(hashes):
        return none, none
    number = np.searchsorted(phrases.words, hashes)
    number[number == len(phrases.words)] = 0
    number = np.where(phrases.words[number] == hashes, number + 1, 0)
    # Segments: runs of known words inside one text.
    opens = np.zeros(len(number) + 1, bool)
    opens[w.bounds] = opens[0] = True
    known = np.concatenate((number > 0, [False]))
    edge = opens | (known != np.concatenate(([False], known[:-1])))
    start = np.flatnonzero(edge)
    size = np.diff(np.append(start, len(known)))
    good = known[start] & (size >= phrases.lengths.min())
    start, size = start[good], size[good]
    if not len(start):
        return none, none
    # Each segment with the place after it, which holds the 0 that ends it.
    origin = np.repeat(start - np.concatenate(([0], np.cumsum(size + 1)[:-1])), size + 1) + np.arange(int((size + 1).sum()))
    sequence = np.append(number, 0)[origin]
    sequence[np.cumsum(size + 1) - 1] = 0
    index = FmIndex(sequence, len(phrases.words))
    low, high = index.search(phrases.windows, phrases.lengths)
    count = np.maximum(high - low, 0)
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(int(count.sum()))
    return origin[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def _spans_of_shard(w: Words, phrases: Phrases) -> tuple[list[list[dict]], list[list[str]]]:
    """Merged spans and items of each text; positions count characters."""
    at, window = find_phrases(w, phrases)
    cover = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[window], -1)
    hit = np.cumsum(cover)[:-1] > 0
    text_of = w.text_of
    before = np.concatenate(([False], hit[:-1] & (text_of[1:] == text_of[:-1]))) if len(hit) else hit
    after = np.concatenate((hit[1:] & (text_of[1:] == text_of[:-1]), [False])) if len(hit) else hit
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    letters = np.concatenate(([0], np.cumsum(w.data & 0xC0 != 0x80)))
    spans: list[list[dict]] = [[] for _ in w.counts]
    items: list[set[str]] = [set() for _ in w.counts]
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        t = int(text_of[a])
        base = letters[w.first[t]]
        spans[t].append({"word": a - int(w.bounds[t]), "words": b - a + 1, "start": int(letters[w.start[a]] - base), "end": int(letters[w.end[b]] - base)})
    for t, i in set(zip(text_of[at].tolist(), window.tolist(), strict=True)):
        items[t].update(phrases.items[i])
    return spans, [sorted(x) for x in items]


FOUND = "doc_id long, row long, n_words long, spans array<struct<word:long,words:long,start:long,end:long>>, items array<string>"


def _occurrences(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Phrases([(r[0], r[1].encode()) for r in benchmark.collect()]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("word", "words", "start", "end")]))
        for batch in batches:
            texts = texts_of(batch)
            for low, high in blocks(texts, SHARD_BYTES):
                w = Words(texts[low:high], ALPHANUMERIC)
                spans, items = _spans_of_shard(w, shared.value)
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(w.counts, pa.int64()), pa.array(spans, spans_type), pa.array(items, pa.list_(pa.string()))],
                    names=["doc_id", "row", "n_words", "spans", "items"],
                )

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"), "text")
    return keyed.mapInArrow(search, FOUND)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside benchmark
    windows), n_items, items_sha256 (of the comma-joined item ids), contaminated
    (at least one hit word in twenty), and the items and spans themselves.

    Null texts have no words. Benchmark rows without an id or a text are
    ignored. Items that repeat an id count once.
    """
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PHRASE_BYTES))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = _occurrences(docs, items.filter(part == 0))
    for i in range(1, passes):
        more = _occurrences(docs, items.filter(part == i)).filter("size(items) > 0").dropDuplicates(["row"])
        more = more.select("row", F.col("spans").alias("more_spans"), F.col("items").alias("more_items"))
        none = F.expr("array()")
        found = found.join(more, "row", "left").select(
            "doc_id", "row", "n_words",
            F.concat("spans", F.coalesce("more_spans", none)).alias("spans"), F.concat("items", F.coalesce("more_items", none)).alias("items"),
        )
    covered = """aggregate(array_sort(spans), struct(0L as end, 0L as n), (a, s) -> struct(
        greatest(a.end, s.word + s.words) as end, a.n + greatest(0L, s.word + s.words - greatest(a.end, s.word)) as n)).n"""
    found = found.withColumn("items", F.array_sort(F.array_distinct("items"))).withColumn("n_hit", F.expr(covered))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr(f"n_hit > 0 and {MIN_HIT_SHARE} * n_hit >= n_words").alias("contaminated"), "items", "spans", "row",
    )


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    dirty = benchmark_overlap(docs, benchmark).filter("contaminated").select(F.col("row").alias("dirty_row")).distinct()
    return docs.join(dirty, F.xxhash64(docs["doc_id"].cast("long"), docs["text"]) == dirty["dirty_row"], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the documents table with the benchmark table."""
    return benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("row")
