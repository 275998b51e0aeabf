"""Groups of similar items from shared keys, without listing all pairs.

Items that share a key are compared through a leader of that key, so a key
held by a third of all items costs one pair per item. Each leader's cluster is
then searched in full, in blocks of bounded size, for links between items that
are still apart. The links therefore connect exactly the items that a
comparison of every pair inside the clusters would connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.sources.storage import materialize

#: Set elements in one block of a cluster; about 30 MB in a task.
BLOCK_ELEMENTS = 1 << 20

SetMaker = Callable[[list[bytes]], list[np.ndarray]]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; several times faster than np.unique on short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def leader_pairs(postings: DataFrame) -> DataFrame:
    """Pairs (leader, item) for each key that several items share.

    ``postings`` has key (long), item (long) and, if some items make better
    leaders, rank (long). A key's leader is its item of the highest rank, the
    smallest item of those. Keys are read as a sorted stream, so a task holds
    one batch however many items share a key.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_leader = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, item = batch.column("key").to_numpy(), batch.column("item").to_numpy()
            opens = np.ones(len(key), bool)
            opens[1:] = key[1:] != key[:-1]
            leader = item[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
            if key[0] == last_key:
                leader[: np.argmax(opens[1:]) + 1 if opens[1:].any() else len(key)] = last_leader
            last_key, last_leader = key[-1], leader[-1]
            apart = leader != item
            yield pa.RecordBatch.from_arrays([pa.array(leader[apart]), pa.array(item[apart])], names=["leader", "item"])

    order = [F.desc("rank")] if "rank" in postings.columns else []
    ordered = postings.repartition("key").sortWithinPartitions("key", *order, "item").select("key", "item")
    return ordered.mapInArrow(pairs, "leader long, item long").distinct()


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets are linked. Sets of too different sizes can't be."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (small + large - shared)


def _links_in(group: list[int], labels: np.ndarray, sets: list[np.ndarray], probes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A forest of links between members under different labels. Only members
    marked as probes are compared with all others. Most members are alike to
    the first, so it goes ahead, and the others follow if any are still apart."""
    labels, probes, found = labels.copy(), probes.copy(), []
    for i in range(1, len(group)):
        if labels[i] != labels[0] and _alike(sets[0], sets[i], percent):
            found.append((group[0], group[i]))
            labels[labels == labels[i]] = labels[0]
    probes[0] = False
    if len(group) == 2 or not probes.any() or (labels == labels[0]).all():
        return found
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(elements.max(initial=0) + 1, np.int64)
    filled = sizes > 0
    for i in np.flatnonzero(probes & filled):
        if not (labels != labels[i]).any():
            continue
        mine = elements[starts[i] : starts[i + 1]]
        mark[mine] = 1
        shared = np.zeros(len(sets), np.int64)
        shared[filled] = np.add.reduceat(mark[elements], starts[:-1][filled])
        mark[mine] = 0
        close = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (labels != labels[i]) & filled
        for other in np.unique(labels[close]):
            found.append((group[i], group[int(np.flatnonzero(close & (labels == other))[0])]))
        labels[np.isin(labels, labels[close])] = labels[i]
    return found


def _search(clusters: DataFrame, make_sets: SetMaker, percent: int) -> DataFrame:
    """Links (a, b) inside each (leader, block) of rows item, label, probe,
    first and text. Most clusters are pairs, so a task streams over many of
    them and makes the sets of a whole batch at once."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = None, []
        found: list[tuple[int, int]] = []

        def close() -> None:
            if len(held) > 1:
                items, labels, probes, sets = zip(*held, strict=True)
                found.extend(_links_in(list(items), np.array(labels), list(sets), np.array(probes), percent))
            held.clear()

        for batch in batches:
            sets = make_sets(batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist())
            keys = zip(batch.column("leader").to_pylist(), batch.column("block").to_pylist(), strict=True)
            for key, *row in zip(keys, *(batch.column(c).to_pylist() for c in ("item", "label", "probe")), sets, strict=True):
                if key != held_key:
                    close()
                    held_key = key
                held.append(row)
            yield _link_batch(found)
            found.clear()
        close()
        yield _link_batch(found)

    ordered = clusters.repartition("leader", "block").sortWithinPartitions("leader", "block", F.desc("first"), "item")
    return ordered.mapInArrow(links, "a long, b long")


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def linked_groups(pairs: DataFrame, sizes: DataFrame, texts: DataFrame, make_sets: SetMaker, percent: int, job: str) -> DataFrame:
    """Each linked item with the smallest item it is connected to.

    ``pairs`` comes from ``leader_pairs``; ``sizes`` has item and size (elements
    of its set), ``texts`` has item and text. Two items are linked when 100 *
    intersection >= percent * union of their sets. Returns (item, component)
    for items with a link.
    """
    pairs = materialize(pairs, job)
    members = pairs.unionByName(pairs.select("leader", F.col("leader").alias("item")).distinct())
    sized = members.join(sizes, "item")
    blocks = sized.groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    dealt = members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("item"), F.greatest("blocks", F.lit(1))).cast("int"))
    # The leader goes to every block of its cluster.
    dealt = dealt.withColumn(
        "block",
        F.explode(F.when(F.col("item") == F.col("leader"), F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)).otherwise(F.array("block"))),
    )
    rows = dealt.join(texts, "item").select(
        "leader", "block", "item", F.col("item").alias("label"), F.lit(True).alias("probe"), (F.col("item") == F.col("leader")).alias("first"), "text"
    )
    links = materialize(_search(rows, make_sets, percent), job)
    groups = components(links, job)

    split = dealt.filter("blocks > 1")
    if split.isEmpty():
        return groups
    return components(links.unionByName(_links_across(split, groups, sizes, texts, make_sets, percent)), job)


def _links_across(split: DataFrame, groups: DataFrame, sizes: DataFrame, texts: DataFrame, make_sets: SetMaker, percent: int) -> DataFrame:
    """Links between the blocks of large clusters: the members still apart from
    the leader, themselves in blocks, are compared with every block."""
    named = split.join(groups, "item", "left").withColumn("label", F.coalesce("component", "item")).drop("component")
    of_leader = named.filter("item = leader").select("leader", F.col("label").alias("main")).distinct()
    named = named.join(of_leader, "leader")
    apart = named.filter("label <> main")
    parts = apart.join(sizes, "item").groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("item", F.lit(1)), F.greatest("parts", F.lit(1))).cast("int")
    probes = apart.join(parts, "leader").select(
        "leader", "item", "label", F.lit(True).alias("probe"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    others = named.filter("item <> leader").join(parts, "leader").select(
        "leader", "item", "label", F.lit(False).alias("probe"), F.explode(F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)).alias("part"), "block"
    )
    rows = probes.unionByName(others).join(texts, "item")
    return _search(rows.withColumn("block", F.xxhash64("block", "part")).withColumn("first", F.lit(False)), make_sets, percent)


def components(links: DataFrame, job: str) -> DataFrame:
    """The smallest item connected to each item of ``links`` (a, b).

    Alternates two steps until nothing changes: every item hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The graph
    shrinks to stars in a number of rounds that grows with the logarithm of
    its width; each round is a stored table.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(edges, job)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("item"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("item"), F.col("v").alias("component")).unionByName(roots)
