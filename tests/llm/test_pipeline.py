"""The corpus pipeline on made-up documents, each planted for one stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tallybook.llm.tokens import decode_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
MADE = random.Random(8)
WORDS = ["".join(MADE.choices("abcdefghijklmnoprstuvw", k=MADE.randint(2, 9))) for _ in range(4000)]


def prose(lines: int) -> str:
    return "\n".join(" ".join(MADE.choices(WORDS, k=14)) + "." for _ in range(lines))


def store(spark, folder, docs, items):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    clean, notice, passage = [prose(12) for _ in range(4)], prose(1), prose(3).replace("\n", " ")
    docs = [(i, t) for i, t in enumerate(clean)]
    docs += [(10, clean[0]), (11, clean[1].replace(" ", "  ", 1))]
    docs += [(20, None), (21, ""), (22, "too short"), (23, "buy now " * 400)]
    docs += [(30, f"{prose(9)}\n{notice}"), (31, f"{prose(9)}\n{notice}"), (40, f"{prose(2)}\n{passage}")]
    store(spark, tmp_path, docs, [("q1", passage), ("q2", None)])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*COLUMNS.replace(" long", "").replace(" string", "").split(", "), "tokens", "n_tokens"]
    left = {r.doc_id: r.text for r in result.collect()}
    assert set(left) == {0, 1, 2, 3, 30, 31}
    assert {i: left[i] for i in range(4)} == dict(enumerate(clean))
    assert sum(notice in left[i] for i in (30, 31)) == 1
    assert {r.doc_id: r.text for r in decode_documents(result).collect()} == left
    assert all(r.n_chars == len(r.text) for r in result.collect())


def test_empty_tables(spark, tmp_path):
    store(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
