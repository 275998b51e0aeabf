"""Corpus operators against plain versions, on small made-up rows with nulls,
empty texts, repeated rows and columns of clashing names."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import zlib
from urllib.parse import quote

import pytest
from tokenizers import Tokenizer

from tallybook.llm import contamination, fuzzy_lines, main_text, near_duplicates, quality, secret_scan, suffix_tree_lm, tokens, toxicity, warc

PROSE = random.Random(5)
VOCABULARY = ["".join(PROSE.choices("abcdefghijklmnopqrstuvwxyzé", k=PROSE.randint(2, 9))) for _ in range(3000)]
DOCS = "doc_id long, text string, kept boolean, row string"


def prose(n: int) -> str:
    return " ".join(PROSE.choices(VOCABULARY, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, False, "x") for i, t in texts], DOCS)


LONG = prose(400)
PASSAGE = prose(60)
ODD = [(0, None), (1, ""), (2, " \n\t"), (3, "word"), (4, LONG), (4, LONG), (5, LONG.encode().upper().decode()), (6, LONG + " more"), (7, prose(400)), (8, f"{prose(80)}\n{PASSAGE}"), (9, f"{PASSAGE} end\n{prose(90)}"), (None, prose(50))]


def test_near_duplicates(spark):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(table(spark, ODD)).collect()}
    alone = {(i, i, True) for i in (0, 1, 2, 3, 7, 8, 9)}
    assert got == alone | {(4, 4, True), (5, 4, False), (6, 4, False), (None, None, True)}
    left = near_duplicates.keep_one_of_each_group(table(spark, ODD))
    assert left.columns == ["doc_id", "text", "kept", "row"]
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 7, 8, 9]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_among_strangers_that_share_each_value(spark):
    # Each pair of words of the two copies also stands in a document of a large group.
    words = [f"w{i}" for i in range(1500)]
    strangers = [(10 + i, f"{a} {b} one two three four five six") for i, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    copies = [(1, " ".join(words)), (2, " ".join([*words[:700], "other", *words[701:]]))]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, copies + strangers), shingle_words=2).collect()}
    assert got[1] == got[2] == 1 and got[10] != 1


def test_repeated_lines(spark):
    left = {r.doc_id: r for r in fuzzy_lines.remove_repeated_lines(table(spark, ODD)).collect()}
    texts = dict(ODD)
    assert {i for i, r in left.items() if r.text != texts[i]} == {6, 9}
    assert left[9].text == texts[9].split("\n")[1] and left[9].n_removed_lines == 1
    assert fuzzy_lines.without(b"a\nbb\nc", [(2, 2)]) == b"a\nc" and fuzzy_lines.without(b"a\nbb", [(2, 2)]) == b"a"


def test_contamination(spark):
    item = prose(20)
    words = item.split()
    docs = [*ODD, (20, f"{prose(30)} {item.encode().upper().decode()}, {prose(9)}"), (21, " ".join(words[3:15])), (22, " ".join(words[3:16]) + " " + prose(400)), (23, "odd Short item!")]
    bench = spark.createDataFrame([(7, item), (7, item), (11, "odd short item"), (12, None), (None, "word"), (13, "")], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.benchmark_overlap(table(spark, docs), bench).collect()}
    assert {i: (r.n_hit, r.items, r.contaminated) for i, r in got.items() if r.n_hit} == {20: (20, ["7"], True), 22: (13, ["7"], False), 23: (3, ["11"], True)}
    (span,) = got[20].spans
    assert docs[-4][1][span.start : span.end] == item.encode().upper().decode()
    assert {20, 23}.isdisjoint(r.doc_id for r in contamination.keep_clean_documents(table(spark, docs), bench).collect())


def test_quality(spark):
    noise = base64.b64encode(random.Random(1).randbytes(3000)).decode()
    docs = [*ODD, (30, prose(12) + "\n" + "one two three four five six seven eight nine\n" * 9), (31, " ".join(re.findall(".{9}", noise)))]
    got = {r.doc_id: r for r in quality.quality_report(table(spark, docs)).collect()}
    assert {i for i, r in got.items() if r.kept and i is not None} == {4, 5, 6, 7, 8, 9}
    assert got[31].base_failed is False and got[30].n_dup_lines == 8 and got[30].n_repeat_words == 81 and got[4].word_chars == len(LONG.replace(" ", ""))


def test_tokens_match_the_tokenizer(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    bits = ["a", "'s", "''", " ", "  ", "\n", "\t", " ", "　", "é", "日本", "🙂", "<|endoftext|>", "12", "$", "ſ", "don't", "http://"]
    texts = [(i, "".join(PROSE.choices(bits, k=12))) for i in range(200)] + [(900, None), (901, LONG)]
    encoded = tokens.encode_documents(table(spark, texts))
    for r in encoded.collect():
        assert r.tokens == library.encode(r.text or "", add_special_tokens=False).ids and r.n_tokens == len(r.tokens)
    assert {r.doc_id: r.text for r in tokens.decode_documents(encoded).collect()} == {i: t or "" for i, t in texts}


@pytest.mark.parametrize("wrap", ["<div class='cookie-notice'>{}</div>", "<section id=comments><p>{}</p></section>", "<form><label>{}</label></form>", "<aside>{}</aside>", "<script>{}</script>"])
def test_main_text(wrap):
    other = wrap.format("Something else " * 12)
    page = f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav>{other}<article><h1>Head&amp;line</h1><p>One <b>bo</b>ld\n line.<p>Two.</article><footer>c</footer>"
    assert main_text.main_text(page) == "Head&line One bold line. Two."


@pytest.mark.parametrize("page", ["<body class='has-sidebar'><article>{}</article>", "<article class='social-science'>{}</article>", "<div class='reader'><article>{}</article></div>", "<main style='overflow:hidden'>{}</main>", "<body id=search>{}"])
def test_names_around_an_article(page):
    assert main_text.main_text(page.format("<p>One.<p>Two.")) == "One. Two."


def test_the_cut_keeps_a_link_between_paragraphs():
    long = f"<p>{prose(40)}</p>"
    link = "<p><a href=x>The report</a></p>"
    assert "The report" in main_text.main_text(f"<div>{long}{link}{long}</div>")
    assert main_text.main_text(f"<div>{link}{link}{link}</div>") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    for _ in range(300):
        n = PROSE.randint(1, 7)
        gains = [PROSE.randint(-6, 6) + 0.5 for _ in range(n)]
        edges = [(a, b, float(PROSE.randint(1, 4))) for a in range(n) for b in range(a) if PROSE.random() < 0.4]

        def cost(labels):
            return sum(abs(g) for g, x in zip(gains, labels, strict=True) if x != (g > 0)) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(main_text.minimum_cut(gains, edges)) == pytest.approx(min(map(cost, itertools.product((False, True), repeat=n))))


def test_pages(spark):
    html = "<article><p>Text</p></article>"
    pages = spark.createDataFrame([(3, "u", html), (1, None, html), (2, "u v", None), (4, "u", "é\r\n\r\nx")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).filter("page_id < 4").collect()} == {1: ("Text", 4), 2: ("", 0), 3: ("Text", 4)}
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect()}
    assert got == {1: (30, "response", None), 3: (30, "revisit", 1), 2: (0, "response", None), 4: (7, "response", None)}


def test_toxicity(spark):
    # Made-up insults: "zorg" and its inflected forms.
    texts = [(i, prose(60) + (f" zorg{VOCABULARY[i]} {prose(5)}" if i % 3 == 0 else "")) for i in range(240)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(240)], "doc_id long, quality int, toxic int")
    got = toxicity.toxicity_scores(table(spark, [*texts, (900, None)]), labels).collect()
    held = [r for r in got if r.held_out]
    assert len(held) > 30 and sum(r.predicted == (r.doc_id % 3 == 0 and r.doc_id != 900) for r in held) >= 0.95 * len(held)


def test_language_scores(spark):
    texts = [(i, prose(200)) for i in range(60)] + [(900, None), (901, " ".join("".join(PROSE.sample("qxzwkjvy", 6)) for _ in range(200)))]
    got = {r.doc_id: r for r in suffix_tree_lm.language_scores(table(spark, texts)).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id < 60]
    assert got[900].n_tokens == 1 and held
    assert got[901].score < min(r.score for r in held)
    assert all(r.score < 0 and r.base_score < 0 for r in got.values())


# Made-up credentials behind encodings.
HIDDEN = "password=hunter22hunter"


def in_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


@pytest.mark.parametrize(
    "text",
    [
        in_base64(HIDDEN.encode()),
        in_base64(b"token=abcdefgh"),
        in_base64(base64.b64encode(gzip.compress(HIDDEN.encode()))),
        in_base64(gzip.compress(gzip.compress(HIDDEN.encode()))),
        base64.encodebytes(zlib.compress((prose(90) + HIDDEN).encode())).decode(),
        HIDDEN.replace("=", "%3D"),
        HIDDEN.replace("=", "%2525253D"),
        quote(quote(in_base64(HIDDEN.encode()), safe=""), safe=""),
        "".join(f"\\u{ord(c):04x}" for c in HIDDEN),
    ],
)
def test_hidden_secrets(text):
    base, every = secret_scan.secrets_in(f"see {text} here")
    assert not base and [(a, kind) for a, _, kind in every] == [(4, "assign")]


def test_hidden_secret_after_other_text():
    folders = "https://x.example/a/bc/"
    _, every = secret_scan.secrets_in(f"{folders}{in_base64(HIDDEN.encode())}/edit")
    assert [a for a, _, _ in every] == [len(folders)]
    # Unreadable bytes stand in front of the secret.
    assert len(secret_scan.secrets_in(in_base64(b"\xff\x00\x01 " + HIDDEN.encode()))[1]) == 1


def test_long_chains_of_escapes_end():
    assert secret_scan.secrets_in("%" + "25g" * 100_000 + "\\" + "u005c" * 100_000) == ([], [])


def test_open_secrets_match_a_plain_scan(spark):
    # Made-up fragments of credentials.
    bits = ["password", "API_KEY", "apikey", '"', "'", " ", "=", ":", "abcdefgh", "x1", "AKIA", "ABCDEFGH2345", "deadbeef", "0123456789abcdef", "é", "ſecret", "\n"]
    texts = [(i, "".join(PROSE.choices(bits, k=25))) for i in range(300)] + [(900, None), (901, "")]
    kinds = {
        "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    least = {"assign": 8, "access": 16, "hex": 32}
    for r in secret_scan.secret_spans(table(spark, texts)).collect():
        text = dict(texts)[r.doc_id] or ""
        found = [(m.start(), i, m.end(), k) for i, k in enumerate(kinds) for m in re.finditer(kinds[k], text) if len(m[1]) >= least[k]]
        joined = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x[3] == k for x in found) for k in kinds]
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_every_place_of_a_hidden_secret():
    code = base64.b64encode(HIDDEN.encode()).decode()
    _, every = secret_scan.secrets_in(f"{code} and {code} or {code}")
    assert [a for a, _, _ in every] == [0, len(code) + 5, 2 * len(code) + 9]
