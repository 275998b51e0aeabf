"""Which tokens of two vocabularies cover the same bytes of a text.

Both token lists of a text spell the same bytes. Each list gives a dictionary
from the byte where a token ends to its place in the list. The keys they share
are the places where both vocabularies cut; in order, they slice both lists
into groups. Inside a group, tokens are linked when their bytes overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallybook.llm.text import blocks, texts_of
from tallybook.llm.tokens import TOKENIZER_FILE, Codec
from tallybook.sources.storage import materialize
from tallybook.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
#: The commonest links, whose counts every task holds; the others are joined.
FREQUENT_LINKS = 1_000_000
#: A link is one long: the first vocabulary's id above, the second's below.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1


def shared_ends(first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list end up to every place where both lists have
    a token's end, in order."""
    first_at, second_at = dict(zip(first, count(1))), dict(zip(second, count(1)))
    shared = sorted(first_at.keys() & second_at.keys())
    return list(map(first_at.__getitem__, shared)), list(map(second_at.__getitem__, shared))


def joined(strings: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The strings of some ids in a row, and the places where each begins and
    the last ends."""
    found = strings.take(pa.array(ids))
    _, offsets, data = found.buffers()
    at = np.frombuffer(offsets, np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
    return (data.to_pybytes()[: at[-1]] if data else b""), at


class Aligner:
    """Aligns a byte-level vocabulary (first) with one of sentence pieces
    (second), which puts a space before each text."""

    def __init__(self, definition: str, pieces: bytes):
        self.codec = Codec(definition)
        # Names of special tokens inside a text are ordinary text.
        self.codec.special = None
        self.codec.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        names = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        second = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.bytes = [pa.array(self.codec.token_bytes, pa.binary()), pa.array(second, pa.binary())]
        self.sizes = [np.array(list(map(len, t))) for t in (self.codec.token_bytes, second)]
        # Every id as it is written inside a group and at the end of both halves.
        self.written = pa.array([f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;"], pa.string())

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of texts that start with a space; none for a text that one
        of the vocabularies doesn't spell."""
        first = self.codec.encode(texts)
        second = [np.array(ids, np.int32) for ids in self.pieces.encode([t[1:].decode() for t in texts], num_threads=1)]
        for i, text in enumerate(texts):
            if any(joined(strings, ids[i])[0] != text for strings, ids in zip(self.bytes, (first, second))):
                first[i] = second[i] = np.zeros(0, np.int32)
        return first, second

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For the texts: one row each of both token counts and the number of
        groups, the groups as text, and the links."""
        lists = self.encode([b" " + t if t else b"" for t in texts])
        bounds = [np.concatenate(([0], np.cumsum(list(map(len, ids))))) for ids in lists]
        first, second = map(np.concatenate, lists)
        first_ends, second_ends = np.cumsum(self.sizes[0][first]), np.cumsum(self.sizes[1][second])
        text_ends = np.concatenate(([0], first_ends))[bounds[0]]
        found = [shared_ends(first_ends[i:j].tolist(), second_ends[k:m].tolist()) for i, j, k, m in zip(*(x for b in bounds for x in (b[:-1].tolist(), b[1:].tolist())))]
        groups = np.array([len(x) for x, _ in found])
        before_first, before_second = (np.fromiter(chain.from_iterable(x), np.int64, groups.sum()) + np.repeat(b[:-1], groups) for x, b in zip(zip(*found), bounds))
        # Tokens of a group overlap wherever nothing ends between them: one link for each stretch from end to end.
        cuts = np.sort(np.concatenate((first_ends, second_ends)), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=0) > 0]
        links = first[np.searchsorted(first_ends, cuts)].astype(np.int64) << ID_BITS | second[np.searchsorted(second_ends, cuts)]
        linked = np.split(links, np.searchsorted(cuts, text_ends[1:-1], side="right"))
        # Write the first ids of a group, then its second ones.
        first_sizes, second_sizes = np.diff(before_first, prepend=0), np.diff(before_second, prepend=0)
        order = np.zeros(len(first) + len(second), np.int64)
        own = np.arange(len(first)) + np.repeat(before_second - second_sizes, first_sizes)
        order[own] = first * 3
        order[own[before_first - 1]] += 1
        own = np.arange(len(second)) + np.repeat(before_first, second_sizes)
        order[own] = second * 3
        order[own[before_second - 1]] += 2
        text, at = joined(self.written, order)
        at = at[bounds[0] + bounds[1]]
        return (
            np.stack([np.diff(bounds[0]), np.diff(bounds[1]), groups]),
            [text[low : max(low, high - 1)].decode() for low, high in zip(at[:-1], at[1:])],
            linked,
        )


_aligners: dict[tuple[str, bytes], Aligner] = {}


def _aligner(*files: str | bytes) -> Aligner:
    """One aligner for a Python worker, which keeps its word pieces between batches."""
    if files not in _aligners:
        _aligners.clear()
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_a and n_b (tokens in the byte-level and the piece vocabulary),
    n_groups, ``groups`` (``a1,a2|b1;a3|b2,b3`` in text order), and the
    distinct ``links`` (see :data:`ID_BITS`) with how many ``times`` each occurs.

    Every row gives one row. Null and empty texts, and texts that one of the
    vocabularies can't spell, have no tokens, groups or links. ``folder`` holds
    the tokenizer files and defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as f:
        pieces = f.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, pieces)
        for batch in batches:
            texts = texts_of(batch)
            for low, high in blocks(texts):
                rows, groups, linked = aligner.align(texts[low:high])
                links, times = zip(*(np.unique(x, return_counts=True) for x in linked), strict=True)
                ends = pa.array(np.concatenate(([0], np.cumsum(list(map(len, links))))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low), *map(pa.array, rows), pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links))),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int64))),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"],
                )

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """link, n (how often it occurs in all documents) and is_best: no other
    link of the same second id occurs more often."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, at = np.unique(batch.column("links").flatten().to_numpy(), return_inverse=True)
            n = np.bincount(at, batch.column("times").flatten().to_numpy(), len(links)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(n)], names=["link", "n"])

    counts = materialize(aligned.select("links", "times").mapInArrow(add_up, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")), "link_counts")
    second = F.col("link").bitwiseAND(ID_MASK).alias("second")
    highest = counts.groupBy(second).agg(F.max("n").alias("highest"))
    return counts.select("link", "n", second).join(highest, "second").select("link", "n", (F.col("n") == F.col("highest")).alias("is_best"))


def alignment_strength(aligned: DataFrame) -> DataFrame:
    """The aligned documents with n_links, n_best (links that are the commonest
    of their second id) and count_sum (the sum of the links' counts in all
    documents), without the links themselves.

    The commonest links are looked up in each task, a fixed number of them; a
    join finds the others.
    """
    job = "alignment_strength"
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), job)
    counts = materialize(link_counts(aligned), job)
    frequent = counts.orderBy(F.desc("n"), "link").limit(FREQUENT_LINKS).orderBy("link").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([frequent.column(c).to_numpy() for c in ("link", "n", "is_best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = shared.value
        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
            sizes = batch.column("links").value_lengths().to_numpy()
            of = np.repeat(np.arange(len(sizes)), sizes)
            at = np.searchsorted(keys, links)
            at[at == len(keys)] = 0
            known = keys[at] == links if len(keys) else np.zeros(len(links), bool)
            at, of_known, n = at[known], of[known], times[known]
            sums = [np.zeros(len(sizes), np.int64) for _ in range(3)]
            np.add.at(sums[0], of, times)
            np.add.at(sums[1], of_known, n * best[at])
            np.add.at(sums[2], of_known, n * counts[at])
            ends = pa.array(np.concatenate(([0], np.cumsum(np.bincount(of[~known], minlength=len(sizes))))), pa.int32())
            rest = [pa.ListArray.from_arrays(ends, pa.array(x[~known])) for x in (links, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *rest], names=["row", "n_links", "best", "total", "links", "times"])

    found = materialize(aligned.select("row", "links", "times").mapInArrow(look_up, "row long, n_links long, best long, total long, links array<long>, times array<long>"), job)
    rare = found.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), "l.times")
    more = rare.join(counts, "link").groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    totals = found.select("row", "n_links", "best", "total").join(more, "row", "left").select(
        "row", "n_links",
        (F.col("best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("total") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )
    return aligned.drop("links", "times").join(totals, "row").drop("row")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of both vocabularies line up in the documents table."""
    aligned = align_documents(read_table(spark, root, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    slim = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "times")
    return alignment_strength(slim).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
