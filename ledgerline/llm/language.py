"""Language identification by nearest centroid over letter n-grams.

A text is a TF-IDF vector of hashed three-byte sequences of its letters. Each
language has several centroids, found by spherical k-means, so that prose,
lists and other styles of one language need not share an average. The nearest
centroid by cosine names the language. A text much farther from it than the
language's own training texts are is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import text_slices
from ledgerline.session import ship_python_code

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
#: Bounds of the fit: about this many training texts for each language, and centroids made from them.
TEXTS_PER_LANGUAGE = 400
CENTROIDS = 4
#: Texts are rejected below this share of the cosine that all but the farthest hundredth of training texts reach.
LEAST_SHARE = 0.5
FARTHEST = 0.01
#: The least cosine for languages with too few training texts to tell.
LEAST_SIMILARITY = 0.02
#: Texts with fewer different n-grams than this are expected to be less similar.
ENOUGH_NGRAMS = 100
UNDETERMINED = "und"

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def ngram_counts(texts) -> np.ndarray:
    """One row of damped n-gram counts for each text."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for i, text in enumerate(texts):
        b = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").translate(_FOLD) + b" ", dtype=np.uint8)
        if len(b) >= 3:
            code = b[:-2].astype(np.uint32) | b[1:-1].astype(np.uint32) << 8 | b[2:].astype(np.uint32) << 16
            code = code[code != 0x202020] * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
            out[i] = np.log1p(np.bincount(code, minlength=BUCKETS))
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def expected_share(counts: np.ndarray) -> np.ndarray:
    """How near texts of these n-gram counts come to a centroid, compared with long texts."""
    return np.sqrt(np.minimum(1, np.maximum(1, (counts > 0).sum(axis=1)) / ENOUGH_NGRAMS))


def similarity_without_itself(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each training text's cosine with the nearest centroid, its own one taken without the text."""
    cosine = x @ centres.T
    own, row = cosine.argmax(axis=1), np.arange(len(x))
    sums = np.stack([x[own == j].sum(axis=0) for j in range(len(centres))])
    along = (x * sums[own]).sum(axis=1)
    rest = np.square(sums).sum(axis=1)[own] - 2 * along + 1
    cosine[row, own] = np.where(rest > 1e-3, (along - 1) / np.sqrt(np.maximum(rest, 1e-3)), 0)
    return cosine.max(axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    #: For each centroid, the cosine below which a long text is rejected.
    least: np.ndarray

    def predict(self, texts) -> pd.DataFrame:
        found = []
        for a, b in text_slices(texts, 1 << 19):
            for start in range(a, b, 512):
                part = texts[start:min(b, start + 512)]
                if self.languages:
                    counts = ngram_counts(part)
                    cosine = unit(counts * self.idf) @ self.centroids.T
                    best = cosine.argmax(axis=1)
                    least = self.least[best] * expected_share(counts)
                for i, text in enumerate(part):
                    if not self.languages or not text or not any(map(str.isalpha, text)):
                        found.append((UNDETERMINED, 0.0, True))
                    else:
                        score = float(min(1.0, max(0.0, cosine[i, best[i]])))
                        found.append((self.languages[best[i]], score, score < least[i]))
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])


def _count_sample(batches):
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.iloc[a:a + 256]
            counts = ngram_counts(part["text"].tolist())
            yield pd.DataFrame({"lang": part["lang"].array, "counts": [c.astype(np.float16).tobytes() for c in counts]})


def _count_texts_with(batches):
    total, n = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for counts in batch["counts"]:
            total += np.frombuffer(counts, dtype=np.float16) > 0
            n += 1
    yield pd.DataFrame({"n": [n], "texts_with": [total.tobytes()]})


def _find_centroids(idf: np.ndarray, k: int):
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(c, dtype=np.float16) for c in group["counts"]]).astype(np.float32)
        x = unit(counts * idf)
        order = np.lexsort((x @ np.linspace(1, 2, BUCKETS, dtype=np.float32),))
        x, expected = x[order], expected_share(counts)[order]
        centres = [unit(x.mean(axis=0))]
        while len(centres) < min(k, len(x)):
            centres.append(x[(x @ np.stack(centres).T).max(axis=1).argmin()])
        centres = np.stack(centres)
        for _ in range(10):
            own = (x @ centres.T).argmax(axis=1)
            centres = np.stack([unit(x[own == j].mean(axis=0)) if (own == j).any() else centres[j]
                                for j in range(len(centres))])
        # A lone text can have a wrong label, so it makes no centroid beside larger groups.
        members = np.bincount((x @ centres.T).argmax(axis=1), minlength=len(centres))
        if members.max() > 1:
            centres = centres[members > 1]
        least = LEAST_SHARE * float(np.quantile(similarity_without_itself(x, centres) / expected, FARTHEST))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centres],
                             "least": max(LEAST_SIMILARITY, least)})

    return fit


def fit_languages(docs: DataFrame, trains: Column, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE,
                  centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on rows where ``trains`` holds and text and language are not null.

    A hash of the id, or of the text where there is no id, picks about
    ``texts_per_language`` texts of each language.
    Only the centroids and one count for each n-gram bucket reach the driver.
    """
    ship_python_code()
    rows = docs.where(trains & docs[lang_col].isNotNull()).select(
        docs[id_col].alias("id"), docs[lang_col].alias("lang"), docs[text_col].alias("text"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    named = F.xxhash64("id", "lang", F.when(F.col("id").isNull(), F.col("text")))
    share = F.pmod(named, F.lit(1_000_000)) < F.lit(1_000_000 * texts_per_language) / F.col("n")
    sample = rows.join(F.broadcast(sizes), "lang").where(share & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sample = stored(sample.mapInPandas(_count_sample, "lang string, counts binary"), "language-sample")
    parts = sample.mapInPandas(_count_texts_with, "n long, texts_with binary").collect()
    n = sum(p["n"] for p in parts)
    texts_with = sum((np.frombuffer(p["texts_with"], dtype=np.int64) for p in parts), np.zeros(BUCKETS, dtype=np.int64))
    idf = np.log((n + 1) / (texts_with + 1)).astype(np.float32) + np.float32(0.1)
    found = sample.groupBy("lang").applyInPandas(_find_centroids(idf, centroids), "lang string, centroid binary, least double")
    found = sorted(found.collect(), key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel([r["lang"] for r in found],
                         np.stack([np.frombuffer(r["centroid"], dtype=np.float32) for r in found]) if found
                         else np.zeros((0, BUCKETS), dtype=np.float32), idf, np.array([r["least"] for r in found]))


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """``struct(lang_pred, score, rejected)`` for each text.

    Texts that are null or have no letter are ``und`` with score 0 and
    rejected. The whole text counts, however long; equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return LanguageModel(**shared.value).predict(texts.tolist())

    return predict(docs[text_col])
