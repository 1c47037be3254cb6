"""Finding benchmark passages, word for word or paraphrased, in documents.

Candidates come from a latent search. Benchmark passages are TF-IDF vectors over
hashed words, with document frequencies counted over the whole corpus. A
randomised singular value decomposition, computed by Spark from partial products
of the passages, gives their latent directions, and every window of a document
is compared with all passages by cosine.

The cosine can miss passages far from the main directions, and long ones. A match
leaves out at most a certain share of a passage's words, so it holds several of
its rarest words, however frequent these are. Stretches of text that hold as many
are candidates too.

Candidates are compared with the passage by longest common subsequence. A near
complete match counts on its own; a looser one, as in a paraphrase, counts only
if the passage's answer, its closing words, is there as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import NOT_ALPHANUMERIC, text_slices, word_hashes
from ledgerline.session import ship_python_code

#: Passages searched for in one pass over the corpus; more passages take more passes.
PASSAGES_PER_PASS = 20_000
RANK = 128
HALF_WINDOW = 32
#: Windows are compared with a passage word by word from this latent cosine on.
LEAST_COSINE = 0.3
LEAST_COVER = 0.6
VERBATIM = 0.85
PARAPHRASE = 0.65
ANSWER_WORDS = 8
#: A match is looked at where it holds this share of the passage's words among the rarest ones.
KEY_SHARE = 0.2
_BLOCK = 1024


def common_length(a, b) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes that ignore case in all scripts, and marks."""
    return word_hashes([(t or "").lower() for t in texts], NOT_ALPHANUMERIC)


def _passage_words(texts) -> list[np.ndarray]:
    hashes, at = _hashes(texts)
    return [hashes[a:b] for a, b in zip(at[:-1], at[1:])]


def _texts_with(terms: np.ndarray):
    def count(batches):
        total, n = np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            for a, b in text_slices(batch["text"].tolist()):
                hashes, at = _hashes(batch["text"].iloc[a:b])
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = np.flatnonzero(terms[place] == hashes)
                owner = np.searchsorted(at, hit, side="right") - 1
                pairs = np.unique(owner * len(terms) + place[hit])
                total += np.bincount(pairs % len(terms), minlength=len(terms))
                n += b - a
        some = np.flatnonzero(total)
        yield pd.DataFrame({"place": [-1, *some], "n": [n, *total[some]]})

    return count


def _tfidf(words: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(terms) or not len(words):
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    own, n = np.unique(place[terms[place] == words], return_counts=True)
    weight = (1 + np.log(n)) * idf[own]
    return own, weight / max(1e-12, float(np.linalg.norm(weight)))


def key_words(words: np.ndarray, terms: np.ndarray, with_term: np.ndarray) -> tuple[np.ndarray, int]:
    """Places in ``terms`` of the passage's rarest words, and how many of them every match holds at least."""
    place = np.searchsorted(terms, words)
    rarest_first = place[np.lexsort((place, with_term[place]))]
    left_out = int((1 - PARAPHRASE) * len(words) + 1e-9)
    least = max(1, int(KEY_SHARE * len(words)))
    return np.unique(rarest_first[:left_out + least]), least


def latent_directions(passages: DataFrame, terms: np.ndarray, idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The ``rank`` strongest right singular vectors of the passages' TF-IDF matrix, one row for each term.

    Each round multiplies the matrix and its transpose with a thin matrix.
    Tasks return sums over their passages in blocks of terms, Spark adds them
    up, and the driver keeps only the thin matrix.
    """
    rank = min(rank, len(terms))
    thin = np.random.default_rng(3).standard_normal((len(terms), rank))
    for _ in range(3):
        shared = passages.sparkSession.sparkContext.broadcast(np.linalg.qr(thin)[0])

        def multiply(batches, shared=shared):
            basis = shared.value
            out = np.zeros_like(basis)
            for batch in batches:
                for words in _passage_words(batch["text"].tolist()):
                    own, weight = _tfidf(words, terms, idf)
                    out[own] += weight[:, None] * (weight @ basis[own])
            for start in range(0, len(out), _BLOCK):
                yield pd.DataFrame({"block": [start], "product": [out[start:start + _BLOCK].tobytes()]})

        def add(group: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(p, dtype=np.float64) for p in group["product"])
            return pd.DataFrame({"block": group["block"].iloc[:1], "product": [total.tobytes()]})

        kind = "block long, product binary"
        rows = passages.select("text").mapInPandas(multiply, kind).groupBy("block").applyInPandas(add, kind).collect()
        thin = np.concatenate([np.frombuffer(r["product"]).reshape(-1, rank) for r in sorted(rows)])
    return np.linalg.qr(thin)[0].astype(np.float32)


def _similar(model: dict, places: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages and the half windows from which a window of one or two is near them in latent directions."""
    numbers, start = np.unique(half, return_index=True)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    for a in range(0, len(numbers), _BLOCK):
        # One half window more than the block, as the block's last one may go on there.
        own = numbers[a:a + _BLOCK + 1]
        first, last = start[a], start[a + len(own)] if a + len(own) < len(start) else len(places)
        words = places[first:last]
        sums = np.add.reduceat(model["basis"][words] * model["idf"][words, None], start[a:a + len(own)] - first, axis=0)
        follows, products = np.flatnonzero(np.diff(own) == 1), sums @ model["latent"].T
        near = np.zeros(products.shape, dtype=bool)
        for wide in (False, True):
            if wide:
                sums[follows], products[follows] = sums[follows] + sums[follows + 1], products[follows] + products[follows + 1]
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            near |= products >= LEAST_COSINE * (np.maximum(length, LEAST_COVER * model["lengths"]) + 1e-12)
        near = near[:_BLOCK]
        window, item = np.nonzero(near)
        found.append((item, own[window]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _holding_key_words(model: dict, places: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages and the half windows around which enough of their key words stand."""
    first, n = model["key_at"][places], np.diff(model["key_at"])[places]
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    item = model["key_items"][np.repeat(first, n) + step]
    reach = model["reach"][item]
    # Passages are parted by more than any reach.
    span = int(half[-1]) + 2 * int(model["reach"].max()) + 4
    line = item * span + np.repeat(half, n)
    sorted_line = np.sort(line)
    around = np.searchsorted(sorted_line, line + reach + 2, side="right") - np.searchsorted(sorted_line, line - reach)
    return np.divmod(np.unique(line[around >= model["least"][item]]), span)


def _candidates(model: dict, places: np.ndarray, half: np.ndarray) -> set[tuple[int, int]]:
    """(passage, half window) pairs to compare word by word: those near in latent directions, and those that hold its key words."""
    return {pair for found in (_similar, _holding_key_words) for pair in zip(*(part.tolist() for part in found(model, places, half)))}


def _cosine(model: dict, item: int, places: np.ndarray) -> float:
    """A window much shorter than the passage, in telling words, counts as having the rest unlike it."""
    vector = model["idf"][places] @ model["basis"][places]
    length = max(float(np.linalg.norm(vector)), LEAST_COVER * float(model["lengths"][item]))
    return float(vector @ model["latent"][item]) / (length + 1e-12)


def _search(model: dict, texts) -> list[list[tuple]]:
    """For each text: ``(item_id, cosine, matched, first_word)`` of each passage found."""
    terms = model["terms"]
    out: list[list[tuple]] = [[] for _ in texts]
    if not len(terms):
        return out
    for first, last in text_slices(texts):
        hashes, at = _hashes(texts[first:last])
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        hit = np.flatnonzero(terms[place] == hashes)
        if not len(hit):
            continue
        owner = np.searchsorted(at, hit, side="right") - 1
        # Each half window has a number; windows of two never span two texts, as one is left free after every text.
        base = np.concatenate([[0], np.cumsum(np.diff(at) // HALF_WINDOW + 2)])
        half = base[owner] + (hit - at[owner]) // HALF_WINDOW
        found: dict[tuple, tuple] = {}
        for item, number in sorted(_candidates(model, place[hit], half)):
            text = int(np.searchsorted(base, number, side="right")) - 1
            words = model["words"][item]
            begin = int(at[text]) + int(number - base[text]) * HALF_WINDOW
            lo = max(int(at[text]), begin - len(words))
            near = hashes[lo:min(int(at[text + 1]), begin + 2 * HALF_WINDOW + len(words))].tolist()
            # No common subsequence is longer than the words that occur at all.
            if sum(map(set(near).__contains__, words)) < PARAPHRASE * len(words):
                continue
            matched = common_length(words, near) / len(words)
            if matched < VERBATIM:
                answer = words[-ANSWER_WORDS:]
                if matched < PARAPHRASE or common_length(answer, near) < 0.75 * len(answer):
                    continue
            first_hit, middle, last_hit = np.searchsorted(half, (number, number + 1, number + 2))
            cosine = max(_cosine(model, item, place[hit[first_hit:end]]) for end in (middle, last_hit))
            best = found.get((text, item))
            if best is None or (matched, cosine) > (best[2], best[1]):
                found[text, item] = (model["items"][item], cosine, matched, lo - int(at[text]))
        for (text, _), row in sorted(found.items()):
            out[first + text].append(row)
    return out


def _finder(model):
    @F.pandas_udf("array<struct<item_id: long, cosine: double, matched: double, first_word: long>>")
    def find(texts: pd.Series) -> pd.Series:
        keys = ("item_id", "cosine", "matched", "first_word")
        return pd.Series([[dict(zip(keys, row)) for row in rows] for rows in _search(model.value, texts.tolist())])

    return find


def leak_columns(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", passages_per_pass: int = PASSAGES_PER_PASS) -> list[Column]:
    """Columns of ``array<struct(item_id, cosine, matched, first_word)>``, one for each block of benchmark passages.

    ``matched`` is the share of the passage's words found in order near word
    ``first_word``. Null and empty texts have no leaks, null and empty passages
    leak nowhere, and repeated passages are each reported.
    """
    ship_python_code()
    passages = benchmark.select(benchmark[item_col].cast("long").alias("item"), benchmark[item_text_col].alias("text"))
    passages = passages.where("text IS NOT NULL")
    blocks = max(1, -(-passages.count() // passages_per_pass))
    texts = docs.select(docs[text_col].alias("text")).where("text IS NOT NULL")
    columns = []
    for block in range(blocks):
        own = passages.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = sorted(own.collect(), key=lambda r: (r["item"] is None, r["item"], r["text"]))
        rows = [(r["item"], w) for r, w in zip(rows, _passage_words([r["text"] for r in rows])) if len(w)]
        terms = np.unique(np.concatenate([w for _, w in rows])) if rows else np.zeros(0, dtype=np.uint64)
        idf, with_term = np.zeros(0), np.zeros(0, dtype=np.int64)
        if len(terms):
            counts = {r["place"]: r["n"] for r in texts.mapInPandas(_texts_with(terms), "place long, n long")
                      .groupBy("place").agg(F.sum("n").alias("n")).collect()}
            n = counts.get(-1, 0)
            with_term = np.array([counts.get(i, 0) for i in range(len(terms))])
            # Frequent words weigh little but stay: a passage that stands in many documents has no others.
            idf = np.log((n + 1) / (with_term + 1)) + 0.1
        basis = latent_directions(own, terms, idf) if len(terms) else np.zeros((0, 1), dtype=np.float32)
        latent = np.zeros((len(rows), basis.shape[1]), dtype=np.float32)
        for i, (_, words) in enumerate(rows):
            places, weight = _tfidf(words, terms, idf)
            latent[i] = weight @ basis[places]
        held = np.linalg.norm(latent, axis=1, keepdims=True)
        latent /= np.maximum(held, 1e-12)
        # Only what the latent directions hold of a passage, and what a window can hold of a long one, is to be matched.
        lengths = [float(np.linalg.norm(idf[_tfidf(words, terms, idf)[0]]) * share * min(1, 2 * HALF_WINDOW / len(words)) ** 0.5)
                   for (_, words), share in zip(rows, held[:, 0])]
        keys = [key_words(words, terms, with_term) for _, words in rows]
        key_terms = np.concatenate([k for k, _ in keys]) if keys else np.zeros(0, dtype=np.int64)
        by_term = np.argsort(key_terms, kind="stable")
        shared = docs.sparkSession.sparkContext.broadcast({
            "terms": terms, "basis": basis, "idf": idf.astype(np.float32), "latent": latent,
            "lengths": np.array(lengths, dtype=np.float32),
            "key_at": np.searchsorted(key_terms[by_term], np.arange(len(terms) + 1)),
            "key_items": np.repeat(np.arange(len(keys)), [len(k) for k, _ in keys])[by_term],
            "least": np.array([least for _, least in keys]),
            "reach": np.array([-(-len(w) // HALF_WINDOW) for _, w in rows]),
            "items": [i for i, _ in rows], "words": [w.tolist() for _, w in rows]})

        columns.append(_finder(shared)(docs[text_col]))
    return columns
