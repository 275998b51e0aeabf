"""Spelling variants against a version that tries every edit of every word."""

import re
import zlib
from collections import Counter

import pytest

from tallybook.llm import spelling_variants

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_counts(docs, rate):
    counts = Counter()
    for i, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{i}:{word}".encode())
            if rate and h % rate == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    del counts[""]
    return counts


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def is_near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]

    near = {w: [v for v in words if is_near(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


@pytest.fixture
def docs():
    # Made up: chains of ever commoner spellings, doubled letters, ties, accents and very long words.
    long = "ab" * 3000
    words = {
        "colour": 40, "colours": 12, "coloured": 3, "color": 90, "colr": 9, "colon": 9, "collor": 4, "aaaaa": 8, "aaaaaa": 3, "aaaaaaa": 20, "ÀÉtoile": 5,
        "Àétoile": 3, "étoiles": 3, "étoile": 30, "étoil÷": 4, "stone": 6, "store": 6, "stove": 3, "Stones": 3, long: 7, long + "c": 3, "x" + long[1:]: 3,
    }
    text = " ".join(f"{w}," * n for w, n in words.items()).replace(",", ", ")
    return [(1, text), (2, None), (3, ""), (4, "12 345 --"), (None, "étoile colour"), (5, text[:300]), (5, text[:300])]


@pytest.mark.parametrize("rate", [None, 3])
def test_variants_match_a_plain_version(spark, docs, rate):
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n int")
    counts = spelling_variants.word_counts(table, rate)
    expected = plain_counts([("" if i is None else i, t) for i, t in docs], rate)
    assert {r.word: r.n for r in counts.collect()} == expected
    assert sorted(map(tuple, spelling_variants.spelling_variants(counts).collect())) == plain_variants(expected)


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(none)).collect() == []


def test_counts_without_a_word_or_number_are_left_out(spark):
    counts = spark.createDataFrame([("store", 9), (None, 9), ("stone", None)], "word string, n long")
    assert [*map(tuple, spelling_variants.spelling_variants(counts).collect())] == [("store", None, "store", 9, 0, None)]


def test_stems_are_handed_on_without_being_gathered(spark):
    """A task that rotates words would otherwise hold all their stems to sort them."""
    words = spark.createDataFrame([("store", 0, 9), ("stone", 1, 6)], "word string, place long, n long")
    plan = spelling_variants.near_words(words)._jdf.queryExecution().executedPlan().toString()
    below = plan.partition("hashpartitioning(stem")[2].partition("MapInArrow")
    assert below[1]
    assert "Aggregate" not in below[0] and "Sort" not in below[0]


def test_more_words_are_rotated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "ROTATED_LETTERS", 20)
    words = spark.createDataFrame([(f"store{chr(97 + i)}", i) for i in range(20)], "word string, place long").coalesce(1)
    rotated = spelling_variants.rotations(words)
    assert rotated.rdd.getNumPartitions() == 7
    assert rotated.count() == 20 * 13
