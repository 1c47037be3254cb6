"""Each stage of the document pipeline on made-up documents, and all of them together."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import packing
from ledgerline.llm.jobs import tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the cat and dog went home with a long story about old ships that sail in winter when nobody looks".split(),
         "de": "der hund und die katze gingen nach hause mit einer langen geschichte vom alten schiff das niemand sieht".split()}
TOKEN = "04dbebab91ab85687d33eeaaf9ac699e1188f962"  # a made-up access token


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", "n", "s", "en"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of documents, and the ids that should go and stay."""
    rng = random.Random(8)
    texts = {i: (prose(rng, "en" if i % 3 else "de", 120), "en" if i % 3 else "de") for i in range(90)}
    passage = prose(rng, "en", 40)
    texts[200] = (texts[1][0] + " again", "en")
    texts[201] = (f"{prose(rng, 'en', 50)} {passage} {prose(rng, 'en', 50)}", "en")
    texts[202] = (f'{prose(rng, "en", 80)} token = "{TOKEN}" {prose(rng, "en", 20)}', "en")
    texts[203] = ("12 34 56 !!", None)
    rows = [(i, text, lang, "made up", len(text)) for i, (text, lang) in texts.items()]
    # Without an id: one clean document, one near copy, one without text.
    rows += [(None, text, "en", None, 1) for text in (prose(rng, "en", 110), texts[2][0] + " once more")] + [(None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_nothing_else(spark, corpus):
    docs, gone = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, corpus).checkpoint()
        assert after.columns == docs.columns
        gone.append(sorted((r.doc_id or -1) for r in docs.select("doc_id").exceptAll(after.select("doc_id")).collect()))
        docs = after
    assert gone == [[-1, 203], [-1, 200], [201], []]
    assert docs.where(F.col("text").contains(TOKEN)).isEmpty()
    assert docs.where("doc_id = 202 AND text LIKE '%token = \"%'").count() == 1


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).orderBy("sequence_id", "offset").collect()
    coder = packing.WordTokens(tokenizer_definition())
    assert {r.doc_id for r in pieces} == {*range(90), 202, None}
    ids = np.concatenate([np.frombuffer(r.tokens, dtype=coder.kind) for r in pieces])
    assert len(ids) == sum(r.length for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)
    assert TOKEN not in coder.tokenizer.decode(ids.tolist()).replace(" ", "")
