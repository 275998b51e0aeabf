"""Toxicity from the nearest labelled examples.

Examples and documents are TF-IDF vectors over terms that set toxic examples
apart: words and their beginnings, which catch inflected forms. An inverted
index holds the examples in blocks with each term's largest weight per block,
so blocks that can't hold one of the nearest examples are skipped and the
nearest ones are still exact. Their votes count by closeness.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.text import ALPHANUMERIC, Words, blocks, mix, texts_of
from tallybook.sources.tables import read_table

#: Labelled examples taken of each class, those of the smallest id hashes.
MAX_EXAMPLES = 4000
PREFIX_BYTES = (4, 5, 6)
#: A telling term occurs in so many toxic examples, and in this share of them.
MIN_TOXIC_EXAMPLES = 5
MIN_TOXIC_SHARE = 0.03
MIN_ODDS = 20.0
NEAREST = 15
INDEX_BLOCK = 64
#: Votes at no similarity, so that one weak neighbour doesn't decide.
PRIOR_VOTES = 0.5
THRESHOLD = 0.3
HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 4) = 2"


def terms_of(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The term hashes of each text: every word and its beginnings."""
    for low, high in blocks(texts):
        w = Words(texts[low:high], ALPHANUMERIC)
        terms = np.column_stack([w.hashes(), *(mix(w.hashes(n) + np.uint64(n)) for n in PREFIX_BYTES)])
        for start, end in zip(w.bounds[:-1], w.bounds[1:], strict=True):
            yield terms[start:end].ravel()


def telling_terms(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Sorted terms whose odds are much higher in toxic examples."""
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for label, terms in zip(toxic.tolist(), terms_of(texts), strict=True):
        seen[bool(label)].update(set(terms.tolist()))
    bad, good = int(toxic.sum()), int((~toxic).sum())

    def odds(n: int, of: int) -> float:
        return (n + 0.5) / (of + 1)

    chosen = [t for t, n in seen[True].items() if n >= max(MIN_TOXIC_EXAMPLES, MIN_TOXIC_SHARE * bad) and odds(n, bad) >= MIN_ODDS * odds(seen[False][t], good)]
    return np.sort(np.array(chosen, np.uint64))


def term_counts(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary's terms in a text, by number, and how often each occurs."""
    if not len(vocabulary) or not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return np.unique(at[vocabulary[at] == terms], return_counts=True)


class ExampleIndex:
    """Labelled examples by term, in blocks, with their weights' maxima."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray):
        self.vocabulary, self.idf = vocabulary, idf
        vectors = [self.vector(t) for t in terms_of(texts)]
        empty = np.array([not len(t) for t, _ in vectors], bool)

        def share(on: np.ndarray) -> float:
            return float((toxic * weight)[on].sum() / max(weight[on].sum(), 1e-9))

        self.prior = share(np.ones(len(toxic), bool)) if len(toxic) else 0.0
        self.without_terms = share(empty) if empty.any() else 0.0
        used = np.flatnonzero(~empty)
        self.example, self.toxic, self.weight = used, toxic[used].astype(float), weight[used]
        self.blocks = -(-len(used) // INDEX_BLOCK)
        rows = np.repeat(np.arange(len(used)), [len(vectors[i][0]) for i in used])
        terms = np.concatenate([vectors[i][0] for i in used]) if len(used) else np.zeros(0, np.int64)
        values = np.concatenate([vectors[i][1] for i in used]) if len(used) else np.zeros(0)
        order = np.lexsort((rows, terms))
        self.rows, self.values = rows[order], values[order]
        cell = terms[order] * self.blocks + self.rows // INDEX_BLOCK
        self.cells = np.searchsorted(cell, np.arange(len(vocabulary) * self.blocks + 1)).reshape(-1)
        self.most = np.zeros(len(vocabulary) * self.blocks)
        np.maximum.at(self.most, cell, self.values)
        self.most = self.most.reshape(len(vocabulary), self.blocks)

    def vector(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, n = term_counts(terms, self.vocabulary)
        values = (1 + np.log(np.maximum(n, 1))) * self.idf[at]
        return at, values / max(float(np.sqrt((values**2).sum())), 1e-12)

    def nearest(self, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of the highest cosine, exactly, and these cosines."""
        bound = values @ self.most[at]
        found, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= least + 1e-12:
                break
            own = np.zeros(INDEX_BLOCK)
            for term, value in zip(at.tolist(), values.tolist(), strict=True):
                cell = term * self.blocks + int(block)
                low, high = self.cells[cell], self.cells[cell + 1]
                own[self.rows[low:high] % INDEX_BLOCK] += value * self.values[low:high]
            on = np.flatnonzero(own > least)
            found, scores = np.append(found, block * INDEX_BLOCK + on), np.append(scores, own[on])
            if len(found) > NEAREST:
                top = np.lexsort((found, -scores))[:NEAREST]
                found, scores = found[top], scores[top]
            if len(found) == NEAREST:
                least = float(scores.min())
        return found, scores

    def score(self, terms: np.ndarray) -> tuple[float, list[int], int]:
        """Toxicity, the nearest examples, and how many telling words occur."""
        at, values = self.vector(terms)
        if not len(at) or not self.blocks:
            return self.without_terms, [], 0
        found, cosine = self.nearest(at, values)
        votes = self.weight[found] * cosine / (1.05 - np.minimum(cosine, 1.0))
        prior = PRIOR_VOTES * float(self.weight.min())
        return float((votes @ self.toxic[found] + prior * self.prior) / (votes.sum() + prior)), self.example[found].tolist(), len(at)


def _examples(docs: DataFrame, labels: DataFrame) -> tuple[list[int], list[bytes], np.ndarray, np.ndarray]:
    """A bounded sample of labelled documents: ids, texts, labels, and how many
    labelled documents each stands for."""
    known = labels.filter(f"doc_id is not null and toxic is not null and not ({HELD_OUT})").groupBy(F.col("doc_id").cast("long").alias("example")).agg(F.max("toxic").alias("toxic"))
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("example"), "example").limit(MAX_EXAMPLES) for t in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select(F.col("doc_id").cast("long").alias("example"), "text").join(few, "example").dropDuplicates(["example"]).orderBy("example").collect()
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    weight = np.array([sizes[r["toxic"]] / min(MAX_EXAMPLES, sizes[r["toxic"]]) for r in rows])
    return [r["example"] for r in rows], [(r["text"] or "").encode() for r in rows], toxic, weight


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out (its label was never used), score
    (0 to 1), predicted (1 from a score of 0.3 on), evidence (the ids of the
    nearest examples) and n_terms (telling terms found).

    Null and empty texts, and texts without a telling term, get the share of
    toxic documents among such examples. Without any labels all scores are 0.
    """
    ids, texts, toxic, weight = _examples(docs, labels)
    vocabulary = telling_terms(texts, toxic)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.zeros(len(vocabulary), np.int64), 0
            for terms in terms_of(texts_of(batch)):
                found[term_counts(terms, vocabulary)[0]] += 1
                n += 1
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], n))], names=["term", "n"])

    # Document frequencies over the whole corpus, one row per term of the examples.
    counts = {r[0]: r[1] for r in docs.select("text").mapInArrow(occurrences, "term long, n long").groupBy("term").agg(F.sum("n")).collect()}
    total = counts.pop(-1, 0)
    frequency = np.array([counts.get(i, 0) for i in range(len(vocabulary))], float)
    idf = np.log((total + 1) / (frequency + 1)) + 1
    shared = docs.sparkSession.sparkContext.broadcast((ExampleIndex(texts, toxic, weight, vocabulary, idf), ids))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids = shared.value
        for batch in batches:
            rows = [index.score(terms) for terms in terms_of(texts_of(batch))]
            scores = np.array([r[0] for r in rows], float)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)),
                    pa.array([[ids[i] for i in r[1]] for r in rows], pa.list_(pa.int64())), pa.array([r[2] for r in rows], pa.int64()),
                ],
                names=["doc_id", "held_out", "score", "predicted", "evidence", "n_terms"],
            )

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr(HELD_OUT).alias("held_out"), "text")
    return plain.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>, n_terms long")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents table, learnt from the labels table."""
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
