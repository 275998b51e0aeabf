"""Token alignment against a plain version that looks at every byte."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallybook.llm import token_alignment
from tallybook.llm.tokens import byte_alphabet

# Made-up texts: names of special tokens, byte tokens, a piece's own space mark, emoji and runs of spaces.
TEXTS = [
    None, "", " ", "word", "The quick brown foxes, unbelievably, jumped.", "The quick brown foxes, unbelievably, jumped.", "a▁b", "<|endoftext|> <s> <0x0A>",
    "naïve café\n\n\tÜbergrößen 東京都 🙂🙂  two  spaces ", "x" * 5000, "word " * 3000,
]


def spelled_out(text, first, second):
    """The plain alignment of one text: both id lists, groups and links."""
    if not text:
        return [], [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    byte = byte_alphabet()
    a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    a_at, b_at = ([i for i, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes))
    links = sorted(set(zip(a_at, b_at)))
    groups, own = [], ([], [])
    for place, (i, j) in enumerate(zip(a_at, b_at)):
        last = place + 1 == len(a_at)
        if last or a_at[place + 1] != i:
            own[0].append(a[i])
        if last or b_at[place + 1] != j:
            own[1].append(b[j])
        if last or (a_at[place + 1] != i and b_at[place + 1] != j):
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            own = ([], [])
    return a, b, groups, [(a[i], b[j]) for i, j in links]


@pytest.fixture
def tables(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, False, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, links boolean, row int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_alignment_matches_a_plain_version(spark, tables, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    plain = [spelled_out(t, first, second) for t in TEXTS]
    counts = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    expected = [
        (
            i, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, (a, b, groups, links) in enumerate(plain)
    ]
    assert [e[1] for e in expected[:3]] == [0, 0, 2] and expected[6][1] == 0
    for frequent in (token_alignment.FREQUENT_LINKS, 3):
        # With few links held by each task, the join finds the others.
        monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
        assert sorted(map(tuple, token_alignment.document_alignment(spark, tables).collect())) == expected


def test_alignment_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_strength(token_alignment.align_documents(none)).collect() == []
