"""Clusters, collocations and token counts on small invented tables, against direct computation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import centroids, packing, phrases, token_counts
from ledgerline.llm.jobs import COUNTING_TOKENIZER, tokenizer_definition

DOC = "doc_id long, text string"
VECTOR = "vec_id long, embedding array<float>, cluster string, distance int"


def clusters_expected(rows, clusters, rounds):
    kept = [(i, np.floor(1024 * np.array(v, dtype=float)).astype(int)) for i, v, *_ in rows
            if v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centres, points = np.array([v for _, v in order[:clusters]]), np.array([v for _, v in kept])
    for _ in range(rounds):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
    squares = ((points[:, None] - centres) ** 2).sum(2)
    nearest, distance = squares.argmin(1), squares.min(1)
    return sorted((i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for (i, _), c, d in zip(kept, nearest, distance))


@pytest.mark.parametrize("size", [1, 3000])
def test_clusters_equal_direct_computation(spark, size):
    # The larger vectors are too long for several centroids to share a number.
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-size, size) for _ in range(4)], "x", 1) for i in range(150)]
    rows += [rows[0], rows[0], (200, None, "x", 1), (201, [1.0, None, 1.0, 1.0], "x", 1), (202, [1.0, float("nan"), 1.0, 1.0], "x", 1),
             (203, [float("-inf"), 1.0, 1.0, 1.0], "x", 1), (204, [1.0], "x", 1), (205, [], "x", 1), (206, [0.0] * 4, "x", 1)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *more) for i, v, *more in rows]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, VECTOR), clusters=5, rounds=4, dimensions=4)
    assert sorted(map(tuple, got.collect())) == clusters_expected(rows, 5, 4)


def test_clusters_of_few_and_of_no_vectors(spark):
    def cluster(rows):
        return centroids.cluster_vectors(spark.createDataFrame(rows, VECTOR), dimensions=2).collect()

    assert cluster([]) == [] == cluster([(1, None, "x", 1)])
    assert sorted((r.vec_id, r.distance, r.inertia) for r in cluster([(1, [0.0, 1.0], "x", 1), (2, [5.0, 1.0], "x", 1)])) == [(1, 0, 0), (2, 0, 0)]


def collocations_expected(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            found[lang].update(tuple(own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    out = []
    for lang, counts in found.items():
        candidates, longer, scored = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}, Counter(), []
        for phrase, a in candidates.items():
            for inner in (phrase[:2], phrase[1:]) if len(phrase) == 3 else ():
                longer[inner] = max(longer[inner], a)
        for phrase, a in candidates.items():
            score, k = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            if 100 * longer[phrase] < 50 * a:
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_counting_everything(spark, monkeypatch):
    # A small table, so that most places are shared, and short slices, so that texts are cut.
    monkeypatch.setattr(phrases, "TABLE", 64)
    monkeypatch.setattr(phrases, "SLICE", 500)
    rng = random.Random(5)
    common, rare = ["the", "The", "of", "ähm", "new", "york"], [f"w{i}" for i in range(300)]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(common if rng.random() < 0.7 else rare) + rng.choice("    \t\n,.")
                                                     for _ in range(rng.randrange(0, 60)))) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("en", " ., "), ("fr", None), ("en", "new york city " * 500), ("und", "the of the of")] + [("de", "of new")] * 40
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    got = phrases.collocations(docs, least=4, top=40)
    assert sorted(map(tuple, got.collect())) == collocations_expected(rows, 4, 40)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_token_counts_equal_the_library(spark, monkeypatch):
    from tokenizers import Tokenizer

    definition = tokenizer_definition(file=COUNTING_TOKENIZER)
    rng = random.Random(6)
    letters = ["abcdefghilmnorstuvé'' '  \n", "'stmdrvel aX1 \t", "a1!  'é　\xa0\x85\x1c  ", "    \n\n\t  aa==--", "0123456789abcdef",
               "".join(chr(rng.randrange(32, 0xD800)) for _ in range(2000)), "".join(chr(rng.randrange(0x10000, 0x32000)) for _ in range(2000))]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randrange(70))) for _ in range(4000)]
    texts += ["", " ", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "a" * 5000, " " * 3000 + "x", "It's we'll o'clock 'tis " * 900]
    expected = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    # Short slices, so that texts are cut, and few transitions, so that they are compiled anew.
    monkeypatch.setattr(token_counts, "SLICE", 3000)
    monkeypatch.setattr(token_counts, "TRANSITIONS", 2000)
    assert token_counts.TokenCounter(definition).count([*texts, None]).tolist() == [*expected, 0]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (0, texts[0])], DOC)
    got = docs.select("text", token_counts.tokens_of(docs, definition).alias("n")).collect()
    assert [r.n for r in got] == [*expected, 0, expected[0]]
    assert docs.limit(0).select(token_counts.tokens_of(docs, definition)).collect() == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(tokenizer_definition())


def test_neighbours_on_the_curve_are_packed_together(spark, monkeypatch):
    # Topics with words of their own lie apart on the curve; ids say nothing of the topic.
    monkeypatch.setattr(packing, "RANGE_TOKENS", 2000)
    rng = random.Random(7)
    topics = [["apple pear plum fig".split(), "steel iron zinc lead".split(), "seven eight nine ten".split()][i % 3] for i in range(300)]
    ids = rng.sample(range(10**6), 300)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=60))) for i, words in zip(ids, topics)], DOC)
    order = [r.doc_id for r in packing.pack_documents(docs, tokenizer_definition()).orderBy("sequence_id", "offset").collect() if r.start == 0]
    topic = {i: words[0] for i, words in zip(ids, topics)}
    beside = sum(topic[a] == topic[b] for a, b in zip(order, order[1:]))
    assert sorted(order) == sorted(ids) and beside > 0.8 * len(order)


def test_copies_at_one_place_are_dealt_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_TOKENS", 500)
    docs = spark.createDataFrame([*((i, "one and the same text") for i in range(900)), *((1000 + i, f"text {i} of its own") for i in range(300)),
                                  (None, None), (None, "")], DOC)
    pieces = packing.pack_documents(docs, tokenizer_definition(), length=64).collect()
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert sum(r.length for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)
