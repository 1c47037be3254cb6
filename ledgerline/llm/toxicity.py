"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that set toxic
examples apart; beginnings stand for all inflections and compounds of a stem. The
examples lie in a block-max inverted index: for each word and block of examples
it knows the largest weight, so a search visits blocks from the highest
possible cosine down and stops, with exact results, once no block can improve
the nearest neighbours. Votes are weighted by cosine and drawn towards the
share of toxic texts among examples without any of these words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import NOT_ALPHANUMERIC, text_slices, word_hashes
from ledgerline.session import ship_python_code

#: Bounds of the fit: labelled examples drawn by a hash of their id, and words kept of them.
EXAMPLES = 16_000
TERMS = 2048
STEMS = (4, 5, 6, 7, 8)
LEAST_EXAMPLES_WITH_TERM = 3
LEAST_TOXIC_SHARE = 0.7
LEAST_CHI_SQUARE = 15.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 1.0


def term_rows(texts, terms: np.ndarray):
    """For each text: positions in the sorted ``terms`` that it has, and how often."""
    hashes, at = word_hashes(texts, NOT_ALPHANUMERIC, STEMS)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1) if len(terms) else np.zeros(len(hashes), int)
    hit = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, int)
    bounds = np.searchsorted(hit, at)
    return [np.unique(place[hit[a:b]], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]


@dataclass
class ToxicityModel:
    terms: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    toxic: np.ndarray
    prior: float

    def vector(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * self.idf[places]
        return w / max(1e-12, float(np.linalg.norm(w)))

    def nearest(self, places: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine: their numbers and cosines."""
        bound = query @ self.block_max[places]
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(scores) == k and bound[block] <= scores[-1]:
                break
            own = query @ self.weights[places, block * BLOCK:(block + 1) * BLOCK]
            ids = np.concatenate([ids, np.arange(len(own)) + block * BLOCK])
            scores = np.concatenate([scores, own])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids[scores > 0], scores[scores > 0]

    def score(self, texts) -> np.ndarray:
        out = []
        for a, b in text_slices(texts):
            for places, counts in term_rows(texts[a:b], self.terms):
                votes = total = 0.0
                if len(places):
                    ids, cosine = self.nearest(places, self.vector(places, counts), NEIGHBOURS)
                    votes, total = float(cosine @ self.toxic[ids]), float(cosine.sum())
                out.append((votes + PRIOR_WEIGHT * self.prior) / (total + PRIOR_WEIGHT))
        return np.array(out, dtype=np.float64)


def _count_terms(batches):
    for batch in batches:
        for a, b in text_slices(batch["text"].tolist()):
            hashes, at = word_hashes(batch["text"].iloc[a:b].tolist(), NOT_ALPHANUMERIC, STEMS)
            own = [np.unique(hashes[x:y]) for x, y in zip(at[:-1], at[1:])]
            toxic = np.repeat(batch["toxic"].iloc[a:b].to_numpy(), [len(x) for x in own])
            terms, code = np.unique(np.concatenate(own), return_inverse=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "n": np.bincount(code, minlength=len(terms)),
                                "n_toxic": np.bincount(code, weights=toxic, minlength=len(terms)).astype(np.int64)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from labels where ``trains`` (on ``labels``) holds; null labels, ids and texts teach nothing.

    At most ``examples`` labels are used, with ``TERMS`` words from their texts.
    """
    ship_python_code()
    chosen = (labels.where(trains & labels[label_col].isNotNull() & labels[id_col].isNotNull())
              .select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).distinct()
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(examples))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text IS NOT NULL")
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-sample")
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    both = n_toxic * (n - n_toxic)
    a, t = F.col("n_toxic").cast("double"), F.col("n").cast("double")
    chi = (a * n - t * n_toxic) ** 2 * n / (t * (n - t + 1e-9) * max(both, 1))
    best = (sample.mapInPandas(_count_terms, "term long, n long, n_toxic long").groupBy("term")
            .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
            .where((a >= t * LEAST_TOXIC_SHARE) & (a * n > t * n_toxic) & (t >= LEAST_EXAMPLES_WITH_TERM) & (chi >= LEAST_CHI_SQUARE))
            .orderBy(chi.desc(), "term").limit(TERMS).collect())
    best = sorted((np.uint64(r["term"] % 2**64), r["n"]) for r in best)
    terms = np.array([x[0] for x in best], dtype=np.uint64)
    idf = np.log((n + 1) / (np.array([x[1] for x in best], dtype=np.float64) + 1)) + 0.1

    def vectors(batches):
        model = ToxicityModel(terms, idf, None, None, None, 0.0)
        for batch in batches:
            for a, b in text_slices(batch["text"].tolist()):
                rows = [(int(y), p.tolist(), model.vector(p, c).tolist()) for y, (p, c) in
                        zip(batch["toxic"].iloc[a:b], term_rows(batch["text"].iloc[a:b].tolist(), terms)) if len(p)]
                yield pd.DataFrame(rows, columns=["toxic", "places", "weights"])

    rows = sample.mapInPandas(vectors, "toxic int, places array<int>, weights array<double>").collect()
    rows.sort(key=lambda r: (r["places"], r["weights"], r["toxic"]))
    blocks = -(-len(rows) // BLOCK)
    weights = np.zeros((len(terms), blocks * BLOCK), dtype=np.float32)
    for i, r in enumerate(rows):
        weights[r["places"], i] = r["weights"]
    toxic = np.zeros(blocks * BLOCK)
    toxic[:len(rows)] = [r["toxic"] for r in rows]
    plain = n - len(rows)
    prior = min(0.45, (n_toxic - toxic.sum() + 0.1) / (plain + 1))
    return ToxicityModel(terms, idf, weights, weights.reshape(len(terms), blocks, BLOCK).max(axis=2, initial=0), toxic,
                         float(prior))


def toxicity_of(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A score from 0 to 1 for each whole text; null and empty texts get the score of a text without telling words."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ToxicityModel(**shared.value).score(texts.tolist()))

    return score(docs[text_col])
