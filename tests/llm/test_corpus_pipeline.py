"""Stages of the corpus pipeline on small invented tables."""

import random

import corpus_pipeline
from tests.llm.test_operators import DOC, edited, sentence


def test_near_duplicate_removal_judges_each_row(spark):
    rng = random.Random(8)
    first, second, third, fourth = (sentence(rng, 100) for _ in range(4))
    clean = [(None, second), (2, third), (None, None), (None, sentence(rng, 3)), (-5, fourth)]
    docs = [(1, first), (1, first), (None, edited(rng, first, 1)), (2, edited(rng, first, 1)), (None, fourth), *clean]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(docs, DOC), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), *clean], key=str)
