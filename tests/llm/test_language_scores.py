"""Language-model scores on rows that leave little to learn from."""

import math

from tallybook.llm import suffix_tree_lm


def test_long_text_before_empty_ones(spark):
    docs = spark.createDataFrame([(1, "some words " * 100_000), (2, None), (3, "")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in suffix_tree_lm.language_scores(docs, "doc_id = 3").collect()}
    assert got[2].n_tokens == got[3].n_tokens == 1 and got[1].n_tokens == 200_001
    assert math.isclose(got[2].base_score, math.log10(3 / (200_002 + 4))) and got[2].base_score == got[3].base_score


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = suffix_tree_lm.language_scores(docs, "true").collect()
    assert len(got) == 2 and all(r.train_tokens == 0 and r.n_known == 0 and r.score < 0 for r in got)
