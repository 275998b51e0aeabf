"""Exact search for the rows whose vectors have the highest inner products
with those of some queries.

Rows are sorted by vector length and searched in buckets of similar length. A
row can only reach a query's present tenth score if its cosine with the query
reaches a local threshold: that score over the product of both lengths, taken
with the longest vector of the bucket. Above 1, the whole bucket is passed
over. Near 1, few directions are left, so the coordinates in which the query
is largest bound the candidates. Otherwise lengths alone do: only the rows up
to some place in the bucket are long enough. The products of all candidates
are then computed exactly.

Queries are searched in blocks, each against all rows, so what a task holds
doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.sources.storage import materialize, run_folder
from tallybook.sources.tables import read_table

SCALE = 1024
BUCKET_ROWS = 2_048
TASK_ROWS = 8 * BUCKET_ROWS
QUERY_BLOCK = 8_192
#: Queries multiplied with a bucket at once.
QUERY_STEP = 256
#: Local cosine threshold from which coordinates bound the candidates.
NARROW = 0.9
#: The query's largest coordinates that are looked at.
FOCUS = 3
#: What rounding may add to a bound, so that no row is lost to it.
SLACK = 1e-9


def whole_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """id and vector, each component x as floor(1024 * x). Rows without an id,
    without a vector or with a missing or non-finite component are left out."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.filter(F.col(id_column).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector")
    )


class Vectors:
    """Ids and whole-number vectors as arrays; short vectors end in zeros."""

    def __init__(self, table: pa.Table | pa.RecordBatch, width: int):
        self.ids = np.asarray(table.column("id"), np.int64)
        vectors = table.column("vector")
        vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        sizes = np.asarray(vectors.value_lengths(), np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.whole = np.zeros((len(sizes), width), np.int64)
        self.whole[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = np.asarray(vectors.flatten(), np.int64)
        self.real = self.whole.astype(float)
        self.lengths = np.sqrt((self.real**2).sum(1))

    def take(self, rows: np.ndarray) -> Vectors:
        part = object.__new__(Vectors)
        part.ids, part.whole, part.real, part.lengths = self.ids[rows], self.whole[rows], self.real[rows], self.lengths[rows]
        return part

    def products(self, other: Vectors) -> np.ndarray:
        """Inner products of all rows with all rows of ``other``, exact: sums
        too large for floating point are computed in whole numbers."""
        if len(self.ids) and len(other.ids) and self.lengths.max() * other.lengths.max() >= 2**52:
            return self.whole @ other.whole.T
        return (self.real @ other.real.T).astype(np.int64)

    def without_spare_copies(self, k: int) -> Vectors:
        """At most ``k`` + 1 rows of each vector, those with the smallest ids:
        copies score alike, so the others are in no query's first ``k``."""
        frame = pd.DataFrame({"vector": pd.factorize(np.array([r.tobytes() for r in self.whole], object))[0], "id": self.ids})
        frame = frame.drop_duplicates().sort_values("id").groupby("vector").head(k + 1)
        return self.take(np.sort(frame.index.to_numpy()))


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's ``k`` highest scores, ties to smaller ids. An
    id that occurs more than once counts by its highest score."""
    order = np.lexsort((-scores, ids, query))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[first]
    order = order[np.lexsort((ids[order], -scores[order], query[order]))]
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


class Search:
    """The running best scores of a block of queries."""

    def __init__(self, queries: Vectors, least: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.least = least.astype(float)
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, bucket: Vectors) -> None:
        """Search one bucket, whose rows are sorted from long to short."""
        bucket = bucket.without_spare_copies(self.k)
        lengths = self.queries.lengths
        reach = lengths * bucket.lengths[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, self.least / reach, np.where(self.least > 0, np.inf, -np.inf))
        narrow = (cosine >= NARROW) & (cosine <= 1 + SLACK)
        wide = np.flatnonzero(cosine < NARROW)
        found = [self._by_coordinate(q, cosine[q], bucket) for q in np.flatnonzero(narrow)] if narrow.any() else []
        for low in range(0, len(wide), QUERY_STEP):
            found.append(self._by_length(wide[low : low + QUERY_STEP], bucket))
        self._keep(found)

    def _by_length(self, some: np.ndarray, bucket: Vectors) -> tuple[np.ndarray, ...]:
        """Rows long enough for any of some queries."""
        queries = self.queries.take(some)
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(self.least[some] > 0, self.least[some] / queries.lengths, 0).min() * (1 - SLACK)
        near = bucket.take(np.arange(np.searchsorted(-bucket.lengths, -shortest, side="right")))
        scores = queries.products(near)
        other = queries.ids[:, None] != near.ids
        least = self.least[some]
        if len(np.unique(near.ids)) == len(near.ids) > self.k:
            # The bucket's own k-th score.
            least = np.maximum(least, np.partition(np.where(other, scores, np.iinfo(np.int64).min), -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(other & (scores >= least[:, None]))
        return some[row], near.ids[column], scores[row, column]

    def _by_coordinate(self, q: int, cosine: float, bucket: Vectors) -> tuple[np.ndarray, ...]:
        """Rows whose direction is near the query's in its largest coordinates."""
        own = self.queries.real[q] / self.queries.lengths[q]
        angle = np.arccos(min(cosine, 1.0)) + SLACK
        inside = bucket.ids != self.queries.ids[q]
        for c in np.argsort(-np.abs(own))[:FOCUS]:
            # A row within this angle of the query is as near to the query's own angle to the axis.
            axis = np.arccos(np.clip(own[c], -1, 1))
            low, high = np.cos(min(axis + angle, np.pi)), np.cos(max(axis - angle, 0.0))
            inside &= (bucket.real[:, c] >= (low - SLACK) * bucket.lengths) & (bucket.real[:, c] <= (high + SLACK) * bucket.lengths)
        near = bucket.take(np.flatnonzero(inside))
        scores = self.queries.take(np.array([q])).products(near)[0]
        kept = scores >= self.least[q]
        return np.full(kept.sum(), q), near.ids[kept], scores[kept]

    def _keep(self, found: list[tuple[np.ndarray, ...]]) -> None:
        query, ids, scores = (np.concatenate(x) for x in zip((self.query, self.ids, self.scores), *found, strict=True))
        kept = best(query, ids, scores, self.k)
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.least)) == self.k)
        last = np.searchsorted(self.query, full, side="right") - 1
        self.least[full] = np.maximum(self.least[full], self.scores[last])


def highest_products(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` highest
    inner products, ties to the smaller vec_id.

    Both tables have ``id`` and ``vector``, an array of whole numbers; a vector
    shorter than others is taken to end in zeros. A query is not matched with
    rows of its own id. Repeated rows count once, and an id with several
    vectors counts by its highest product. A query with fewer than ``k`` other
    rows gets them all; empty tables give no rows.
    """
    job = "highest_products"
    spark = rows.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    # Rows of equal length are dealt out by id, so no range of lengths is too long for a task.
    tasks = rows.count() // TASK_ROWS + 1
    buckets = materialize(
        rows.withColumn("length", length).repartitionByRange(tasks, F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length"), "id"), job
    )
    queries = materialize(queries.select("id", "vector").distinct(), job)
    n, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, buckets.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    out, blocks = run_folder(spark, job), -(-n // QUERY_BLOCK)
    longest = buckets.orderBy(F.desc("length"), "id").limit(BUCKET_ROWS)

    def search(shared, rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, least = shared.value
            running = Search(block, least, k)
            for batch in batches:
                for low in range(0, batch.num_rows, BUCKET_ROWS):
                    bucket = Vectors(batch.slice(low, BUCKET_ROWS), width)
                    running.add(bucket.take(np.argsort(-bucket.lengths, kind="stable")))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (running.query, block.ids[running.query], running.ids, running.scores))), names=["query", "query_id", "vec_id", "score"])

        return rows.select("id", "vector").mapInArrow(run, "query long, query_id long, vec_id long, score long")

    for b in range(blocks):
        block = Vectors(queries.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == b).toArrow(), width)
        least = np.full(len(block.ids), -np.inf)
        # The longest rows give each query a first score to beat.
        first = spark.sparkContext.broadcast((block, least))
        start = search(first, longest).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") == k).toArrow()
        least[start.column("query").to_numpy()] = start.column("least").to_numpy()
        shared = spark.sparkContext.broadcast((block, least))
        search(shared, buckets).drop("query").write.mode("errorifexists").parquet(f"{out}/block={b}")
        first.unpersist()
        shared.unpersist()
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = spark.read.parquet(out).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", place, "vec_id", "score").filter(F.col("rank") <= k)


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return highest_products(vectors.filter("id % 100 = 0"), vectors)
