"""Training-data operators on small invented tables, against brute force, round trips or known answers."""

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, licenses, near_duplicates, neighbours, packing, page_text
from ledgerline.llm import pseudonyms, toxicity, url_filter
from ledgerline.sources.tables import read_table

DOC = "doc_id long, text string"


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def edited(rng, text, changes):
    words = text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed" + str(rng.random())[2:6]
    return " ".join(words)


def near_expected(rows):
    """Components by comparing every two documents."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), lowest[group[i]]) for i in range(len(rows)))


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    passage = sentence(rng, 60)
    rows = [(i, sentence(rng, 80)) for i in range(20)] + [(100 + i, sentence(rng, 150) + " " + passage) for i in range(20)]
    base = sentence(rng, 200)
    rows += [(200 + i, edited(rng, base, rng.randrange(0, 9))) for i in range(60)]
    rows += [(300, None), (301, ""), (302, "two words"), (303, "Two  WORDS"), (304, base), (304, base)]
    # Small blocks, so that the large cluster is dealt into several.
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOC)).count() == 0


def test_url_rules(spark):
    rows = [("http://a.example.com/de/x", "example.com/de/", "block"), ("http://Example.NET/en/?q", "example.net/en/", "allow"),
            ("http://x.net/fr", "net/", "block"), ("http://x.net", None, "allow"), ("http://notexample.com/de/", None, "allow"),
            (None, None, "allow"), ("", None, "allow"), ("no scheme.net/", None, "allow")]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")],
                                  "rule string, verdict string")
    pages = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)], "page_id int, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: r[1:] for i, r in enumerate(rows)}


def test_cascade_is_exact_where_its_filters_err(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(keys.where("key % 7 = 0"), keys)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_license_sentences_and_order(spark):
    text = ("Notes.\nLicensed under the Apache License, Version 2.0. You may not use this file except in compliance with the "
            "License. You may obtain a copy of the License at example.\nReleased under the MIT License.")
    rows = [(1, text), (2, None), (3, ""), (4, "A licence to fish.")]
    got = licenses.license_statements(spark.createDataFrame(rows, DOC)).collect()
    assert [(r.doc_id, r.license, r.position) for r in sorted(got, key=lambda r: r.position)] == [
        (1, "Apache-2.0", 0), (1, "MIT", 3)]


def test_published_license_headers(spark):
    headers = {
        "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "GPL 2": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software""",
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.""",
        "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""}
    docs = spark.createDataFrame(list(enumerate(headers.values())), DOC)
    got = sorted((r.doc_id, r.license, len(r.sentences)) for r in licenses.license_statements(docs).collect())
    assert got == [(0, "GPL", 2), (1, "GPL", 2), (2, "Apache-2.0", 3), (3, "MIT", 3), (4, "BSD-3-Clause", 2)]


def test_page_text(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><script>var t='</p>';</script><article><h1>Fish &amp; <b>ch</b>ips</h1>"
            "<p>One\n  two<br>three<p>Four.</article><div class='comments'><p>Nice one.</p></div><footer>End</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a>x</a></nav>")], "page_id int, html string")
    got = {r.page_id: r.t for r in pages.select("page_id", page_text.main_text_of(pages).alias("t")).collect()}
    assert got == {1: "Fish & chips One two three Four.", 2: "", 3: "", 4: ""}


def test_marginals_match_enumeration():
    elements = [page_text.Element(t, (), "rest", p) for t, p in (("page", -1), ("div", 0), ("p", 1), ("p", 1), ("nav", 0))]
    model = {"odds": {"tag div": 0.4, "tag p": 1.1, "tag nav": -2.0}, "ties": [[0.8, 0.2], [0.3, 0.7]]}
    total, main = 0.0, np.zeros(5)
    for labels in itertools.product((0, 1), repeat=5):
        weight = 1.0
        for e, label in zip(elements, labels):
            odds = np.exp(sum(model["odds"].get(s, 0) for s in e.signs()))
            weight *= odds ** label * (model["ties"][labels[e.parent]][label] if e.parent >= 0 else 1)
        total, main = total + weight, main + weight * np.array(labels)
    assert np.allclose(page_text.main_marginals(elements, model), main / total)


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:760] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (0, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=10, shard_size=600).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        assert r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]), abs=1e-12)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, ranks in found.items():
        score = np.where(np.arange(1500) == q, -np.inf, x @ x[q])
        hits += len(set(np.lexsort((np.arange(1500), -score))[:10]) & set(ranks.values()))
    assert hits >= 0.95 * 10 * len(found)


def test_laying_documents_out_takes_one_python_process_for_each_task(spark):
    from ledgerline.llm.jobs import tokenizer_definition

    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], DOC)
    pieces = packing.pack_documents(docs, tokenizer_definition())
    plan = pieces._jdf.queryExecution().optimizedPlan().toString()
    # Once for the ranges' sizes and once for the documents.
    assert plan.count("ArrowEvalPython") == 2


def test_a_word_is_encoded_once_whatever_its_case_and_neighbours():
    from ledgerline.llm.jobs import tokenizer_definition

    coder = packing.WordTokens(tokenizer_definition())
    coder.encode(["Apple apple, APPLE! (apple)7 apple"], 2)
    assert len(coder.hashes) == len(["apple", ",", "!", "(", ")", "7"])
    # Case counts in added tokens, and for letters that exist with an accent in one case only.
    texts = ["<|endoftext|> <|ENDOFTEXT|>", "<|EndOfText|>", "j\u030c J\u030c", "J\u030c j\u030c", "we'll WE'LL .'s 'S x'.y"]
    for text, found in zip(texts, coder.encode(texts, 2)):
        assert np.frombuffer(found, dtype=coder.kind).tolist() == [*coder.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_packing_is_gapless_and_exact(spark):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    rng = random.Random(2)
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(50)]
    texts += [None, "", "It's a TEST, isn't it?!\nÉté <|endoftext|> 12.5", "\u0130. \u0130?! ends%%% 'S'' \u03a3\u03a3, x</w>"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), DOC), definition, length=64).collect()
    coder = packing.WordTokens(definition)
    line, docs = [], {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == len(line) and p.offset + p.length <= 64
        ids = np.frombuffer(p.tokens, dtype=coder.kind).tolist()
        line += ids
        docs.setdefault(p.doc_id, {})[p.start] = ids
    for i, text in enumerate(texts):
        ids = sum((part for _, part in sorted(docs[i].items())), [])
        assert ids == coder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_hilbert_neighbours_touch():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    path = grid[np.argsort(packing.hilbert_place(grid, bits=3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, 30)) for i in range(10)] + [(10, None), (11, "")]
    docs = [(i, sentence(rng, 200)) for i in range(30)]
    docs += [(100, f"{sentence(rng, 90)} {items[3][1].upper()} {sentence(rng, 50)}"),
             (101, f"{sentence(rng, 20)} {edited(rng, items[5][1], 3)} {sentence(rng, 50)}"), (102, None), (103, "")]
    docs = spark.createDataFrame(docs, DOC)
    leaks = decontamination.leak_columns(docs, spark.createDataFrame(items, "item_id long, text string"), passages_per_pass=7)
    got = docs.select("doc_id", F.explode(F.concat(*leaks)).alias("l")).collect()
    assert {(r.doc_id, r.l.item_id) for r in got} == {(100, 3), (101, 5)}


def test_leaks_are_proposed_by_latent_cosine(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, sentence(rng, 40)) for i in range(20)]
    texts = [(i, " ".join([sentence(rng, 90), edited(rng, text, 4), sentence(rng, 90)])) for i, text in items] + [(99, sentence(rng, 200)), (100, None)]
    none = np.zeros(0, dtype=np.int64)
    monkeypatch.setattr(decontamination, "_holding_key_words", lambda *_: (none, none))
    docs = spark.createDataFrame(texts, DOC)
    leaks = decontamination.leak_columns(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = docs.select("doc_id", F.explode(F.concat(*leaks)).alias("l")).collect()
    assert sorted((r.doc_id, r.l.item_id) for r in got) == [(i, i) for i, _ in items]


def test_leaks_of_widely_shared_passages(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, 30)) for i in range(10)]
    # A third of the documents hold passage 3, between rarer words of other passages.
    others = " ".join(t for i, t in items if i != 3).split()
    docs = [(i, " ".join([sentence(rng, 50), *rng.sample(others, 20), items[3][1] if i % 3 == 0 else "", *rng.sample(others, 20)]))
            for i in range(150)]
    docs = spark.createDataFrame(docs, DOC)
    leaks = decontamination.leak_columns(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = docs.select("doc_id", F.explode(F.concat(*leaks)).alias("l")).collect()
    assert sorted((r.doc_id, r.l.item_id) for r in got) == [(i, 3) for i in range(0, 150, 3)]
    assert all(r.l.cosine > 0 for r in got)


def test_leaks_of_long_passages_and_of_many(spark):
    rng = random.Random(7)
    vocabulary = sentence(rng, 2000).split()
    items = [(i, " ".join(rng.choices(vocabulary, k=15))) for i in range(3000)] + [(5000, sentence(rng, 700))]
    docs = [(i, " ".join([*rng.choices(vocabulary, k=40), items[i][1], *rng.choices(vocabulary, k=40)])) for i in range(40)]
    docs = spark.createDataFrame([*docs, (5000, f"{sentence(rng, 50)} {items[-1][1]} {sentence(rng, 50)}")], DOC)
    leaks = decontamination.leak_columns(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = docs.select("doc_id", F.explode(F.concat(*leaks)).alias("l")).collect()
    assert sorted((r.doc_id, r.l.item_id) for r in got) == [(i, i) for i in [*range(40), 5000]]
    assert next(r.l.cosine for r in got if r.doc_id == 5000) > 0.3


def test_common_subsequence():
    assert decontamination.common_length("abcbdab", "bdcaba") == 4
    assert decontamination.common_length("", "x") == 0


def test_toxicity_on_held_out_texts(spark):
    # The insults are made up for this test.
    rng = random.Random(4)
    rows = [(i, f"{sentence(rng, 40)} {rng.choice(['grobnik', 'Grobniks,', 'vlurp']) if i % 4 == 0 else ''} {sentence(rng, 9)}")
            for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, DOC)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 400")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 300)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_of(docs, model).alias("s")).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert got[400] == got[401] < 0.5


def test_language_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30, "abcdefg" if i % 2 else "tuvwxyz"), "xx" if i % 2 else "yy") for i in range(80)]
    docs = spark.createDataFrame(rows + [(80, None, "xx"), (81, "12 34", None)], DOC + ", lang string")
    model = language.fit_languages(docs, F.col("doc_id") < 40)
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.language_of(docs, model).alias("p")).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(80))
    assert got[80].lang_pred == got[81].lang_pred == "und" and got[80].rejected


def test_texts_in_unknown_languages_are_rejected(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("text IS NOT NULL AND length(text) > 60")
    model = language.fit_languages(docs, (F.col("lang") != "fr") & (F.col("doc_id") % 2 == 0))
    tested = docs.where("doc_id % 2 = 1").select("lang", language.language_of(docs, model)["rejected"].cast("int").alias("r"))
    share = {r["lang"]: r["share"] for r in tested.groupBy("lang").agg(F.avg("r").alias("share")).collect()}
    assert share.pop("fr") > 0.9
    assert len(share) == 3 and max(share.values()) < 0.01


def test_pseudonyms_keep_format_and_link(spark):
    # All personal data here is made up for this test.
    text = "Call (212) 555-0143 or +1 (988) 555-2485, card 4111 1111 1111 1111, from 42.144.35.254 on 2024-02-29; jo@mail.example.com"
    rows = [(1, text), (2, "Again: 42.144.35.254."), (3, None), (4, ""), (5, "Order 4111111111111112 of 2024-02-30, host 1.2.3.999")]
    docs = spark.createDataFrame(rows, DOC)
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise_documents(docs, "key").collect()}
    for value in re.findall(pseudonyms.ANY, text):
        assert value not in got[1]
    shape = re.compile(r"Call \(\d{3}\) \d{3}-\d{4} or \+1 \(\d{3}\) \d{3}-\d{4}, card 4\d{3} \d{4} \d{4} \d{4}, from ([\d.]+) on "
                       r"\d{4}-\d\d-\d\d; \w+@mail\.invalid")
    assert got[2] == f"Again: {shape.fullmatch(got[1])[1]}."
    assert (got[3], got[4], got[5]) == (None, "", rows[4][1])


def test_phone_numbers_with_any_area_code(spark):
    # All numbers here are made up for this test.
    numbers = ["(017) 555-7713", "(117) 055-7713", "+1 (017) 555-7713", "+1-212-155-7713", "017-555-7713", "(000) 000-0000"]
    docs = spark.createDataFrame([(i, f"Call {n}.") for i, n in enumerate(numbers)], DOC)
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise_documents(docs, "key").collect()}
    for i, number in enumerate(numbers):
        assert number not in got[i]
        assert re.sub(r"\d", "0", got[i]) == re.sub(r"\d", "0", f"Call {number}.")
    assert got[0][5:] == got[2][8:]


def test_feistel_is_a_permutation(spark):
    n = spark.range(27 * 11).select(pseudonyms.permuted(F.col("id"), 27, 11, "key", "t").alias("p"))
    assert sorted(r.p for r in n.collect()) == list(range(27 * 11))


def test_main_text_without_what_stands_inside_the_article():
    words = "The river rose in the night and the lower town woke to water in its cellars. People stood on the bridge. " * 3
    page = f"""<article><h1>High water</h1><p>{words}</p><p title=Bob's>First {words}</p><p>Bob's {words}</p><footer><p>FOOTER</p></footer>
        <aside class="sidebar"><p>SIDEBAR</p></aside><div class="notice"><p>NOTICE</p></div><form><p>FORM</p></form>
        <section class="comments"><p>COMMENT</p></section><p>Last {words}</p></article><!-- open > FOOTER"""
    text = page_text.main_text(page, page_text.fit_page_model())
    assert all(word in text for word in ("High water", "First", "Bob's", "Last"))
    assert not re.search("FOOTER|SIDEBAR|NOTICE|FORM|COMMENT|<", text)


def test_unclosed_tags_take_one_pass():
    model = page_text.fit_page_model()
    began = time.process_time()
    for page in ("<div " * 100_000, '<a b="' * 100_000, "<p>x " * 20_000 + "<" * 100_000):
        page_text.main_text(page, model)
    assert time.process_time() - began < 3


def test_secrets_get_keyed_digits(spark):
    token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"  # made up for this test
    docs = spark.createDataFrame([(1, f'token = "{token}"'), (2, f"see TOKEN={token}."), (3, f"commit {token}"), (4, None)], DOC)
    first, second, commit, none = [r.text for r in pseudonyms.pseudonymise_documents(docs, "key").orderBy("doc_id").collect()]
    assert re.fullmatch('token = "([0-9a-f]{40})"', first)[1] == re.fullmatch(r"see TOKEN=([0-9a-f]{40})\.", second)[1] != token
    assert (commit, none) == (f"commit {token}", None)


def test_signs_that_are_no_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog went home with a long story", "en") for i in range(30)]
                                 + [(100, "½ ² 12", None)], DOC + ", lang string")
    model = language.fit_languages(docs, F.lit(True))
    got = dict(docs.select("doc_id", language.language_of(docs, model)["lang_pred"]).collect())
    assert got[100] == "und" and got[1] == "en"
