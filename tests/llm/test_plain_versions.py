"""Corpus reports against plain Python versions, over random small documents
that share passages, with nulls, empty texts and repeated rows."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tallybook.llm import contamination, near_duplicates, quality, suffix_tree_lm, warc

RANDOM = random.Random(17)
WORDS = ["the", "The", "of", "é", "x#", "a|b", "12", "naïve", "word", "Word,", "日本", "end.", "$5", "<b>", "a-b"] + [f"w{i}" for i in range(60)]
PASSAGES = [" ".join(RANDOM.choices(WORDS, k=n)) for n in (3, 8, 13, 20, 40)]
SPACE = "[^ \t-\r]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def random_text() -> str:
    parts = [RANDOM.choice(PASSAGES) if RANDOM.random() < 0.5 else " ".join(RANDOM.choices(WORDS, k=RANDOM.randint(1, 15))) for _ in range(RANDOM.randint(1, 7))]
    return "".join(p + RANDOM.choice([" ", "\n", "\t", " \n\n"]) for p in parts)


TEXTS = [random_text() for _ in range(150)]
TEXTS += [t + " more" for t in TEXTS[:30]] + [t.upper() for t in TEXTS[30:40]] + [None, "", " ", "one", "ONE", "one"]
ROWS = list(enumerate(TEXTS)) + [(3, TEXTS[3])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


def test_near_duplicates(docs):
    sets = {}
    for i, text in ROWS:
        words = re.findall(SPACE, lower(text or ""))
        sets[i] = {tuple(words[j : j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), component[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_contamination(spark, docs):
    items = [(10, PASSAGES[0]), (9, PASSAGES[3].upper()), (100, f"{PASSAGES[2]} and other words"), (7, PASSAGES[1]), (5, None), (6, "")]
    item_words = {i: re.findall("[0-9a-z\u0080-\U0010ffff]+", lower(t or "")) for i, t in items}
    got = {r.doc_id: r for r in contamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in ROWS:
        words = re.findall("[0-9a-z\u0080-\U0010ffff]+", lower(text or ""))
        hit, found = set(), set()
        for item, sought in item_words.items():
            size = min(13, len(sought))
            windows = {tuple(sought[j : j + size]) for j in range(len(sought) - size + 1)} if sought else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, text in ROWS:
        text = text or ""
        words = re.findall(SPACE, text)
        windows = defaultdict(list)
        for j in range(len(words) - 7):
            windows[tuple(words[j : j + 8])].append(j)
        repeated = {k for at in windows.values() if len(at) > 1 for j in at for k in range(j, j + 8)}
        lines = Counter(x for x in text.split("\n") if re.search(SPACE, x))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_word_count_scores(docs):
    tokens = [(i, [*re.findall(SPACE, lower(text or "")), None]) for i, text in ROWS]
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in ROWS}
    counts = Counter(t for i, words in tokens if not held_out[i] for t in words)
    total = sum(counts.values())
    got = defaultdict(list)
    for r in suffix_tree_lm.language_scores(docs).collect():
        got[r.doc_id].append(r)
    for i, words in tokens:
        score = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words)
        for r in got[i]:
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(words), sum(t in counts for t in words), total)
            assert r.base_score == pytest.approx(score)


def test_archives(spark):
    rows = [(i, "u", t) for i, t in enumerate(RANDOM.choices(TEXTS, k=120))]
    first: dict[str, int] = {}
    for i, _, t in rows:
        first.setdefault(t or "", i)
    expected = set()
    for i, _, t in rows:
        payload, response = (t or "").encode(), first[t or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add((i, len(payload), digest, "response" if response == i else "revisit", None if response == i else response))
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) and {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected


def test_inflating_members_in_parts():
    parts = [RANDOM.randbytes(3 << 20), b"", b"a" * (5 << 20), b"end"]
    members = b""
    for p in parts:
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        members += pack.compress(p) + pack.flush()
    got = list(warc.inflate(io.BytesIO(members)))
    assert b"".join(got) == b"".join(parts) and max(map(len, got)) <= warc.READ_BYTES
