"""Language-model scores from a probabilistic suffix tree.

The tree predicts the next symbol of a text from the longest context it holds.
A context is held if it is frequent enough and its next-symbol distribution
diverges from that of the shorter context, so contexts are long only where
length helps. Distributions are smoothed towards the shorter context's.

Symbols are the most frequent bytes of the corpus; the other bytes share one
symbol and are told apart by their own frequencies. Each word ends with a
space, each text with an end symbol.

Word counts serve the unigram baseline. The most frequent words are broadcast,
a fixed number of them; all others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.text import Words, blocks, texts_of
from tallybook.sources.storage import materialize
from tallybook.sources.tables import read_table

DEPTH = 5
NEAR = 3
BITS = 6
SYMBOLS = 1 << BITS
END, SPACE, RARE = 0, 1, 2
#: Least share of all contexts for one to be held, which bounds the tree.
MIN_SHARE = 1e-6
#: Least gain in log-likelihood (nats) over the shorter context.
MIN_GAIN = 20.0
SMOOTHING = 5.0
FREQUENT_WORDS = 200_000
HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 7) = 2"


def symbol_table(byte_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each byte, and the log10 share of each byte among those
    of its symbol."""
    counts = byte_counts.astype(float)
    counts[:33] = 0
    frequent = np.argsort(-counts, kind="stable")[: SYMBOLS - 3]
    symbol = np.full(256, RARE)
    symbol[frequent] = np.arange(3, SYMBOLS)
    symbol[0], symbol[32] = END, SPACE
    rare = symbol == RARE
    share = np.zeros(256)
    share[rare] = np.log10((counts[rare] + 1) / (counts[rare] + 1).sum())
    return symbol, share


def symbols_of(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts as words that end with a space each and a 0 byte at the end of
    each text, and the bounds of the texts."""
    size = w.end - w.start
    last = np.zeros(len(w.start) + len(w.counts), np.int64)
    ends = w.bounds[1:] + np.arange(len(w.counts))
    is_word = np.ones(len(last), bool)
    is_word[ends] = False
    last[is_word] = size
    stop = np.cumsum(last + 1)
    data = np.zeros(int(stop[-1]) if len(stop) else 0, np.uint8)
    data[stop[is_word] - 1] = 32
    inside = np.ones(len(data), bool)
    inside[stop - 1] = False
    word_bytes = np.zeros(len(w.data) + 1, np.int8)
    np.add.at(word_bytes, w.start, 1)
    np.add.at(word_bytes, w.end, -1)
    data[inside] = w.data[np.cumsum(word_bytes)[:-1] > 0]
    return data, np.concatenate(([0], stop[ends]))


def grams(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each position its symbol in the lowest bits and the ones before it
    above; what lies before a text counts as end symbols."""
    padded = np.zeros(len(symbols) + DEPTH * (len(bounds) - 1), np.int64)
    own = np.arange(len(symbols)) + DEPTH * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded[own] = symbols
    out = padded.copy()
    for back in range(1, DEPTH + 1):
        out[back:] |= padded[:-back] << BITS * back
    return out[own]


class SuffixTree:
    """States by context, and the log10 probabilities of the next symbol."""

    def __init__(self, depth: np.ndarray, context: np.ndarray, following: np.ndarray, count: np.ndarray):
        self.logp: list[np.ndarray] = []
        self.states: list[tuple[np.ndarray, np.ndarray]] = []
        above_contexts, above = np.zeros(1, np.int64), np.full((1, SYMBOLS), 1 / SYMBOLS)
        total_states = 0
        for d in range(DEPTH + 1):
            on = depth == d
            # The root is there even without any training text.
            contexts, row = np.unique(context[on], return_inverse=True) if d else (np.zeros(1, np.int64), np.zeros(on.sum(), np.int64))
            table = np.zeros((len(contexts), SYMBOLS))
            np.add.at(table, (row, following[on]), count[on])
            total = table.sum(1, keepdims=True)
            # The parent is the context without its oldest symbol.
            parent = above[np.searchsorted(above_contexts, contexts & ((1 << BITS * max(d - 1, 0)) - 1))] if d else above[:1]
            smooth = (table + SMOOTHING * parent) / (total + SMOOTHING)
            gain = (table * np.log(np.maximum(smooth, 1e-300) / parent)).sum(1)
            held = gain >= MIN_GAIN if d else np.ones(len(contexts), bool)
            smooth[~held] = parent[~held] if d else smooth[~held]
            self.states.append((contexts[held], np.arange(held.sum()) + total_states))
            self.logp.append(np.log10(smooth[held]))
            total_states += int(held.sum())
            above_contexts, above = contexts, smooth
        self.table = np.concatenate(self.logp).astype(np.float32)
        # State and node for every context of NEAR symbols; a deeper context is
        # reached from its node, one older symbol at a time.
        every = np.arange(1 << BITS * NEAR)
        self.near = np.zeros(len(every), np.int32)
        for d in range(NEAR + 1):
            contexts, numbers = self.states[d]
            if len(contexts):
                short = every & ((1 << BITS * d) - 1)
                at = np.minimum(np.searchsorted(contexts, short), len(contexts) - 1)
                self.near = np.where(contexts[at] == short, numbers[at], self.near).astype(np.int32)
        self.root, nodes = np.zeros(len(every), np.int32), every
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []
        for d in range(NEAR, DEPTH + 1):
            deeper = [c & ((1 << BITS * d) - 1) for c, _ in self.states[d:]]
            found = np.unique(np.concatenate(deeper))
            if d == NEAR:
                self.root[found] = np.arange(1, len(found) + 1)
            else:
                child = np.zeros((len(nodes) + 1, SYMBOLS), np.int32)
                child[np.searchsorted(nodes, found & ((1 << BITS * (d - 1)) - 1)) + 1, found >> BITS * (d - 1)] = np.arange(1, len(found) + 1)
                state = np.full(len(found) + 1, -1, np.int32)
                contexts, numbers = self.states[d]
                state[np.searchsorted(found, contexts) + 1] = numbers
                self.steps.append((child, state))
            nodes = found

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of each position's symbol in its longest context."""
        near = keys >> BITS & (1 << BITS * NEAR) - 1
        states, node = self.near[near], self.root[near]
        for d, (child, state) in enumerate(self.steps, NEAR + 1):
            node = child[node, keys >> BITS * d & SYMBOLS - 1]
            held = state[node]
            states = np.where(held >= 0, held, states)
        return self.table[states, keys & SYMBOLS - 1]


def _totals(kind: str, *symbol: np.ndarray):
    """Counts over the texts of each batch: bytes, words or symbol runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = texts_of(batch), []
            for low, high in blocks(texts):
                w = Words(texts[low:high])
                if kind == "bytes":
                    found.append((np.arange(256), np.bincount(symbols_of(w)[0], minlength=256)))
                elif kind == "words":
                    found.append(np.unique(w.hashes().view(np.int64), return_counts=True))
                else:
                    data, bounds = symbols_of(w)
                    found.append(np.unique(grams(symbol[0][data], bounds), return_counts=True))
            if found:
                keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n)], names=["key", "n"])

    return count


def train_tree(texts: DataFrame, job: str) -> tuple[SuffixTree, np.ndarray, np.ndarray]:
    """The tree of a column of texts, with its symbol table."""

    def sums(kind: str, *symbol: np.ndarray) -> DataFrame:
        return texts.mapInArrow(_totals(kind, *symbol), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))

    by_byte = np.zeros(256)
    for key, n in sums("bytes").collect():
        by_byte[key] = n
    symbol, share = symbol_table(by_byte)
    runs = materialize(sums("runs", symbol), job)
    least = MIN_SHARE * float(by_byte.sum())
    levels = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    context = F.expr(f"shiftright(key, {BITS}) & (shiftleft(1L, {BITS} * depth) - 1)").alias("context")
    nodes = runs.select("key", "n", levels).groupBy("depth", context, F.expr(f"key & {SYMBOLS - 1}").alias("following")).agg(F.sum("n").alias("n"))
    frequent = nodes.groupBy("depth", "context").agg(F.sum("n").alias("all")).filter(F.col("all") >= least)
    held = nodes.join(frequent, ["depth", "context"]).select("depth", "context", "following", "n").toArrow()
    return SuffixTree(*(held.column(c).to_numpy() for c in ("depth", "context", "following", "n"))), symbol, share


def language_scores(docs: DataFrame, held_out: str = HELD_OUT) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens (words and one end),
    n_known, train_tokens, base_score (add-one unigram) and score (the tree's),
    both as log10 probability of the whole text.

    Counts come from all documents that aren't held out. Null and empty texts
    consist of the end only. Repeated rows are scored each, and counted each.
    """
    job = "language_scores"
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("held_out", F.expr(held_out))
    training = docs.filter("not held_out")
    tree, symbol, share = train_tree(training.select("text"), job)
    words = materialize(training.select("text").mapInArrow(_totals("words"), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), job)
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).orderBy("key").toArrow()
    shared = spark.sparkContext.broadcast((tree, symbol, share, frequent.column("key").to_numpy(), frequent.column("n").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, symbol, share, keys, counts = shared.value
        counts, log_counts = np.append(counts, 0), np.log10(np.append(counts, 0) + 1.0)
        for batch in batches:
            texts = texts_of(batch)
            for low, high in blocks(texts):
                w = Words(texts[low:high])
                data, bounds = symbols_of(w)
                logs = tree.log10(grams(symbol[data], bounds)).astype(float) + share[data]
                h = w.hashes().view(np.int64)
                at = np.searchsorted(keys, h)
                at[at == len(keys)] = 0
                known = keys[at] == h if len(keys) else np.zeros(len(h), bool)
                at = np.where(known, at, len(keys))
                of, n = w.text_of, len(w.counts)
                rare = h[~known]
                rare_ends = np.concatenate(([0], np.cumsum(np.bincount(of[~known], minlength=n))))
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("held_out"), part.column("row"),
                        pa.array(w.counts + 1), pa.array(np.bincount(of, known, n).astype(np.int64)), pa.array(np.bincount(of, log_counts[at], n).astype(float)),
                        pa.array(np.add.reduceat(logs, bounds[:-1])), pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(rare)),
                    ],
                    names=["doc_id", "held_out", "row", "n_tokens", "known", "logs", "score", "rare"],
                )

    schema = "doc_id long, held_out boolean, row long, n_tokens long, known long, logs double, score double, rare array<long>"
    scored = materialize(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), job)
    rest = scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the documents table."""
    return language_scores(read_table(spark, root, "documents"))
