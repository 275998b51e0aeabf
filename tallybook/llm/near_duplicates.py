"""Near-duplicate documents by MinHash signatures.

A document is its set of distinct runs of words, five by default. Two documents
that are 80% alike agree on 19 of the 24 coordinates of their MinHash signatures
on average and on fewer than 10 about once in 60,000 pairs, so agreement on 10
is the match threshold for a candidate.

The coordinates are dealt into nine groups. Of ten that agree, two are in one
group, so a document is posted under each pair of values inside a group: 21
keys, of which every match shares one. The documents under a key fall into
clusters, connected by agreement on 10 coordinates. So strangers part, and two
documents that match are in one cluster whatever else shares their keys. All
pairs in a cluster are candidates, confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.similar import distinct, linked_groups
from tallybook.llm.text import Words, blocks, mix, texts_of
from tallybook.sources.storage import materialize
from tallybook.sources.tables import read_table

COORDINATES = 24
MATCHES = 10
PERCENT = 80
SHINGLE_WORDS = 5
#: Documents under one key up to which they are parted into clusters.
HELD_ITEMS = 20_000

#: The pairs of coordinates inside the groups, of which there is one fewer than MATCHES.
_FIRST, _SECOND = np.array([(a, b) for b in range(COORDINATES) for a in range(b % (MATCHES - 1), b, MATCHES - 1)]).T
_SEEDS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words. A text
    with fewer words is one shingle; one without words has none."""
    place = np.full(width, 0x9E3779B97F4A7C15, np.uint64)
    place[0] = 1
    place = np.multiply.accumulate(place)
    sets = []
    for low, high in blocks(texts):
        w = Words(texts[low:high])
        h = w.hashes()
        runs = np.zeros(max(0, len(h) - width + 1), np.uint64)
        for i in range(width):
            runs += h[i : i + len(runs)] * place[i]
        runs = mix(runs)
        for start, end in zip(w.bounds[:-1], w.bounds[1:], strict=True):
            if end - start >= width:
                sets.append(distinct(runs[start : end - width + 1]))
            else:
                whole = h[start:end] * place[: end - start]
                sets.append(mix(whole.sum(keepdims=True)) if len(whole) else whole)
    return sets


def candidate_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two rows for each set, none of which is empty: for each pair of
    coordinates in one group, their least hashes mixed with the pair's number;
    and the last byte of each coordinate."""
    if not sets:
        return np.zeros((0, len(_FIRST)), np.int64), np.zeros((0, COORDINATES), np.uint8)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = np.concatenate(sets)
    least = np.column_stack([np.minimum.reduceat(shingles * seed >> np.uint64(24), starts) for seed in _SEEDS])
    keys = mix(mix(least[:, _FIRST]) + least[:, _SECOND] * np.uint64(32) + np.arange(len(_FIRST), dtype=np.uint64))
    return keys.view(np.int64), least.astype(np.uint8)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, item (a key of the row), n_shingles, a digest of the set, and
    the keys it is posted under, and a sketch: a byte of each coordinate."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(texts_of(batch), shingle_words)
            filled = [s for s in sets if len(s)]
            made = [candidate_keys(filled[i : i + 500]) for i in range(0, len(filled), 500)]
            posted, sketches = [keys.ravel() for keys, _ in made], iter([row.tobytes() for _, rows in made for row in rows])
            ends = np.cumsum([0] + [len(_FIRST) * bool(len(s)) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("item"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(posted) if posted else [], pa.int64())),
                    pa.array([next(sketches) if len(s) else None for s in sets], pa.binary()),
                ],
                names=["doc_id", "item", "n_shingles", "digest", "posted", "sketch"],
            )

    return _keyed(docs).mapInArrow(rows, "doc_id long, item long, n_shingles long, digest binary, posted array<long>, sketch binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("item"), "text")


def _postings(sets: DataFrame) -> DataFrame:
    """Postings under the keys that several documents hold. Rank is how common
    a document's keys are: the least edited copy of a group leads it."""
    postings = sets.select("item", F.explode("posted").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = postings.join(shared, "key").groupBy("item").agg(F.collect_list("key").alias("keys"), F.sum("n").alias("rank"))
    return ranked.join(sets.select("item", "sketch"), "item").select(F.explode("keys").alias("key"), "item", "rank", "sketch")


def _agreeing(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows agree on enough coordinates. Equal values have equal bytes,
    so no match is missed."""
    return np.count_nonzero(sketches == others, axis=1) >= MATCHES


def first_of_cluster(sketches: np.ndarray) -> np.ndarray:
    """For each row the first row it is connected to by agreement."""
    first = np.where(_agreeing(sketches, sketches[0]), 0, np.arange(len(sketches)))
    for i in np.flatnonzero(first):
        joined = np.unique(first[_agreeing(sketches, sketches[i])])
        if len(joined) > 1:
            first[np.isin(first, joined)] = joined[0]
    return first


def cluster_pairs(postings: DataFrame) -> DataFrame:
    """Pairs (leader, item) for each cluster under a key; its item of the
    highest rank leads it. Keys are read as a sorted stream. One with more than
    HELD_ITEMS is left whole: all its items follow one leader."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_leader = None, None
        key, item, sketches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.uint8)
        for batch in chain(batches, [None]):
            if batch is not None:
                key = np.concatenate((key, batch.column("key").to_numpy()))
                item = np.concatenate((item, batch.column("item").to_numpy()))
                more = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8)
                sketches = np.concatenate((sketches, more.reshape(-1, COORDINATES)))
            if not len(key):
                continue
            starts = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
            sizes = np.diff(starts)
            head = np.repeat(starts[:-1], sizes)
            # The last key may go on in the next batch and waits for it.
            too_many = sizes[-1] > HELD_ITEMS
            end = len(key) if batch is None or too_many else starts[-2]
            apart = ~_agreeing(sketches, sketches[head])
            apart[end:] = False
            if too_many:
                apart[starts[-2] :] = False
            if key[0] == last_key:
                apart[: starts[1]] = False
            leader = np.where(apart, item, item[head])
            for group in np.unique(np.repeat(np.arange(len(sizes)), sizes)[apart]):
                if sizes[group] > 2:
                    own = slice(starts[group], starts[group + 1])
                    leader[own] = item[own][first_of_cluster(sketches[own])]
            if key[0] == last_key:
                leader[: starts[1]] = last_leader
                end = max(end, starts[1])
            if end:
                last_key, last_leader = key[end - 1], leader[end - 1]
            led = np.flatnonzero(leader[:end] != item[:end])
            yield pa.RecordBatch.from_arrays([pa.array(leader[led]), pa.array(item[led])], names=["leader", "item"])
            key, item, sketches = key[end:], item[end:], sketches[end:]

    ordered = postings.repartition("key").sortWithinPartitions("key", F.desc("rank"), "item").select("key", "item", "sketch")
    return ordered.mapInArrow(pairs, "leader long, item long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links, the document's
    own included; kept marks the document that stands for its group. Equal sets
    are one item from the start, so copies are never compared. Null and empty
    texts have no shingles and link with nothing. Rows that repeat a doc_id are
    each judged on their own text. A row without a doc_id can't stand for
    others: its component_id is null and it is kept. Other columns aren't read.
    """
    job = "near_duplicates"
    rows = materialize(signatures(docs, shingle_words), job)
    same = rows.filter("doc_id is not null and digest is not null").groupBy("digest")
    sets = materialize(same.agg(F.min(F.struct("doc_id", "item", "n_shingles", "posted", "sketch")).alias("one")).select("digest", "one.*"), job)
    groups = linked_groups(
        cluster_pairs(_postings(sets)), sets.select("item", F.col("n_shingles").alias("size")), _keyed(docs).select("item", "text"), partial(shingle_sets, width=shingle_words), PERCENT, job
    )
    named = materialize(sets.join(groups, "item", "left").select("digest", "doc_id", F.coalesce("component", "item").alias("component")), job)
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named.join(smallest, "component").select("digest", "component_id"), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that stand for their group, with all their columns. Of
    rows that repeat a doc_id one stays; rows without a doc_id all stay."""
    kept = near_duplicates(docs).filter("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.join(kept, docs["doc_id"] == kept["kept_id"]).drop(kept["kept_id"]).dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table, by pairs of words."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)
