"""Groups the spellings of a word found in a corpus.

Every word is marked at its end and rotated to each of its places. Words that
differ in one character have rotations that agree up to it: without their last
character, the rotations are equal when it was replaced, and one is the whole
rotation of the other when it was inserted or deleted. So all near words meet
in the group of one such beginning, which holds one word for each character
that can follow, and the best near word of every member is one of the group's
two commonest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.text import texts_of
from tallybook.sources.storage import materialize
from tallybook.sources.tables import read_table

#: Letters of Latin-1 in UTF-8: A-Z are lower-cased, U+00C0 to U+00FF stay.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
END = "$"
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 400_000
#: One in so many words of a document gets a typing error.
ERROR_RATE = 97
MIN_LENGTH = 5
MIN_COUNT = 3
#: A word is a variant of one at least this many times as frequent.
DOMINANCE = 2
#: Beginnings longer than this are compared by two 64-bit fingerprints.
PLAIN_LENGTH = 64
HELD_STEMS = 200_000
#: Letters of the words that one task rotates. Each gives two stems.
ROTATED_LETTERS = 400_000
HASH_BASE = 0x9E3779B97F4A7C15


def with_error(word: bytes, h: int) -> bytes:
    """The word without one of its characters, which ``h`` picks."""
    letters = word.decode()
    at = h % len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def word_counts(docs: DataFrame, error_rate: int | None = None) -> DataFrame:
    """word and n, its occurrences in all texts.

    Words are runs of Latin letters with A-Z in lower case. With an
    ``error_rate``, every word whose checksum with the document's id it divides
    loses a character, as if it were mistyped there. Null and empty texts have
    no words; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in total], pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                found = Counter(WORD.findall(text.lower()))
                if error_rate:
                    key = crc32(f"{'' if doc is None else doc}:".encode())
                    for word in [w for w in found if crc32(w, key) % error_rate == 0]:
                        total[with_error(word, crc32(word, key))] += found.pop(word)
                for word, n in found.items():
                    total[word] += n
                if len(total) > HELD_WORDS:
                    yield hand_on()
                    total.clear()
        yield hand_on()

    plain = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return plain.mapInArrow(count, "word string, n long").filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def in_order(words: DataFrame) -> DataFrame:
    """The words with ``place``, a number that grows from the commonest word on,
    in code-point order among equally common ones."""
    order = [F.desc("n"), F.asc("word")]
    return materialize(words.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "words_in_order")


def fingerprints(marked: str) -> list[str]:
    """The stems of a long word (see :func:`rotations`) as two rolling hashes each."""
    size = len(marked)
    letters = np.tile(np.array([*map(ord, marked)]), 2)
    base = np.random.default_rng(20240401)
    codes = base.integers(1, 2**63, (2, 512), dtype=np.uint64)[:, letters % 512]
    power, inverse = (np.full(2 * size, b & (2**64 - 1), np.uint64) for b in (HASH_BASE, pow(HASH_BASE, -1, 2**64)))
    power[0] = inverse[0] = 1
    power, inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
    sums = np.concatenate((np.zeros((2, 1), np.uint64), np.cumsum(codes * power, axis=1)), axis=1)
    start = np.concatenate((np.arange(size), np.arange(1, size)))
    end = start + np.repeat([size, size - 1], [size, size - 1])
    high, low = (sums[:, end] - sums[:, start]) * inverse[start]
    return [f"{length}:{x:016x}{y:016x}" for length, x, y in zip((end - start).tolist(), high.tolist(), low.tolist())]


def rotations(words: DataFrame) -> DataFrame:
    """place and, for each rotation of the marked word, its ``stem``: once
    whole, and once without its last character. ``is_first`` tells whether that
    character is the first of its run: of a run, any character's removal gives
    the same word.

    The stems take far more room than the words, so the words are dealt out to as
    many tasks as their letters need."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "stem", "is_whole", "is_first"]

        def hand_on() -> pa.RecordBatch:
            repeated = np.repeat(np.array(places, np.int64), np.array(sizes, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(repeated), pa.array(stems, pa.string()), pa.array(whole, pa.bool_()), pa.array(first, pa.bool_())], names=names)

        for batch in batches:
            places, sizes, stems, whole, first = [], [], [], [], []
            for word, place in zip(*(batch.column(c).to_pylist() for c in ("word", "place")), strict=True):
                marked, size = word + END, len(word) + 1
                twice = marked + marked
                stems += (
                    [twice[i : i + size] for i in range(size)] + [twice[i : i + size - 1] for i in range(1, size)]
                    if size <= PLAIN_LENGTH else fingerprints(marked)
                )
                # The rotation that starts at i ends with the character before i.
                whole += [True] * size + [False] * (size - 1)
                first += [True] * size + [i == 0 or word[i - 1] != word[i] for i in range(size - 1)]
                places.append(place)
                sizes.append(2 * size - 1)
                if len(stems) > HELD_STEMS:
                    yield hand_on()
                    places, sizes, stems, whole, first = [], [], [], [], []
            yield hand_on()

    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    # Out of a single task, Spark would group all stems in that task too.
    tasks = max(2, letters // ROTATED_LETTERS + 1)
    return words.select("word", "place").repartition(tasks, "place").mapInArrow(rotate, "place long, stem string, is_whole boolean, is_first boolean")


def near_words(words: DataFrame) -> DataFrame:
    """place, n_near (words that differ from it in one inserted, deleted or
    replaced character) and ``best``, the place of the commonest of them; words
    without any are left out.

    ``words`` has distinct ``word`` with ``place``, which orders them from the
    commonest on. A stem is held by one whole word at most and by one longer word
    for each character, so its group is no larger than the alphabet.
    """
    group = Window.partitionBy("stem").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    longer = F.when(~F.col("is_whole"), F.col("place"))
    shortened = F.when(F.col("is_first"), longer)
    members = rotations(words).select(
        "place",
        "is_whole",
        F.count(longer).over(group).alias("n_longer"),
        F.min(longer).over(group).alias("longer"),
        F.nth_value(longer, 2, ignoreNulls=True).over(group).alias("next_longer"),
        F.count(shortened).over(group).alias("n_shortened"),
        F.min(shortened).over(group).alias("shortened"),
        F.when(F.col("is_first"), F.min(F.when(F.col("is_whole"), F.col("place"))).over(group)).alias("whole"),
    )
    replaced = F.when(F.col("longer") == F.col("place"), F.col("next_longer")).otherwise(F.col("longer"))
    return (
        members.select(
            "place",
            F.when(F.col("is_whole"), F.col("n_shortened")).otherwise(F.col("n_longer") - 1 + F.col("whole").isNotNull().cast("long")).alias("near"),
            F.when(F.col("is_whole"), F.col("shortened")).otherwise(F.least(replaced, "whole")).alias("best"),
        )
        .filter("near > 0")
        .groupBy("place")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """place and ``root`` of words with a ``form``: the last word reached by
    following forms. Each round doubles the steps taken; counts at least double
    with every step, so a few rounds reach every end."""
    ahead = forms.select("place", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        ahead = materialize(ahead, "last_forms")
        if ahead.filter("moved").isEmpty():
            return ahead.drop("moved")
        step = ahead.select(F.col("place").alias("root"), F.col("root").alias("next"))
        ahead = ahead.drop("moved").join(step, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """word, form, root, n, n_near and form_n for the words of ``counts``
    (distinct ``word`` with ``n``) that are long and frequent enough.

    A word's form is its commonest near word (ties: first in code-point order)
    if that is ``dominance`` times as frequent, else null. The root is the last
    word reached by following forms, the word itself without a form.
    """
    words = in_order(counts.filter((F.char_length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"))
    best = words.select(F.col("place").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    is_form = F.col("best_n") >= F.col("n") * dominance
    near = materialize(
        words.join(near_words(words), "place").join(best, "best").select(
            "place",
            "n_near",
            F.when(is_form, F.col("best")).alias("form"),
            F.when(is_form, F.col("best_word")).alias("form_word"),
            F.when(is_form, F.col("best_n")).alias("form_n"),
        ),
        "near_words",
    )
    roots = last_forms(near.filter("form is not null").select("place", "form"))
    ends = words.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    found = near.join(roots.join(ends, "root"), "place", "left")
    return words.join(found, "place", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants in the documents table, with typing errors added."""
    return spelling_variants(word_counts(read_table(spark, root, "documents"), ERROR_RATE))
