"""Approximate nearest neighbours on robust-pruned directed graphs.

Vectors are dealt into shards, and each shard gets a graph in which every
vector points to a few diverse neighbours. Vectors enter the graph in growing
batches: a greedy search in the graph so far proposes neighbours, and relaxed
distance pruning drops a proposal that a nearer one already leads to. A query
runs a beam search in every shard, and the best results of all shards remain.

Largest inner product is turned into smallest distance by one extra coordinate,
``sqrt(longest ** 2 - length ** 2)``. Equal vectors are one graph point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import ship_python_code

SHARD_SIZE = 8192
DEGREE = 32
BEAM = 64
SEARCH_BEAM = 160
RELAXATION = 1.2
QUERY_BLOCK = 1024


def beam_search(points, graph, entries, queries, beam: int):
    """For each query the ``beam`` nearest points found, nearest first: numbers (-1: none) and squared distances."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    dist = np.full((n, beam), np.inf, dtype=np.float32)
    done = np.ones((n, beam), dtype=bool)
    length = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)
    new = np.broadcast_to(entries[:beam], (n, min(beam, len(entries))))
    active = np.arange(n)
    while len(active):
        q = queries[active]
        d = length[new] - 2 * np.einsum("ijk,ik->ij", points[new], q) + own[active, None]
        d[(new < 0) | (new[:, :, None] == ids[active][:, None, :]).any(axis=2)] = np.inf
        all_ids = np.concatenate([ids[active], new], axis=1)
        all_dist = np.concatenate([dist[active], d], axis=1)
        all_done = np.concatenate([done[active], ~np.isfinite(d)], axis=1)
        order = np.argsort(all_dist, axis=1, kind="stable")[:, :beam]
        r = rows[:len(active)]
        ids[active], dist[active], done[active] = all_ids[r, order], all_dist[r, order], all_done[r, order]
        active = active[(~done[active]).any(axis=1)]
        nearest = (~done[active]).argmax(axis=1)
        done[active, nearest] = True
        new = graph[ids[active, nearest]]
    ids[~np.isfinite(dist)] = -1
    return ids, dist


def robust_prune(points, owners, proposed, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each owner out of its row of ``proposed`` points (-1: none)."""
    out = np.full((len(owners), degree), -1)
    for a in range(0, len(owners), 256):
        own, cand = points[owners[a:a + 256]], proposed[a:a + 256]
        x = points[cand]
        far = np.square(x - own[:, None]).sum(axis=2)
        far[(cand < 0) | (cand == owners[a:a + 256, None])] = np.inf
        size = np.einsum("ijk,ijk->ij", x, x)
        between = size[:, :, None] + size[:, None] - 2 * np.matmul(x, x.transpose(0, 2, 1))
        r = np.arange(len(own))
        left = far.copy()
        for k in range(degree):
            best = left.argmin(axis=1)
            alive = np.isfinite(left[r, best])
            if not alive.any():
                break
            out[a:a + 256][alive, k] = cand[r, best][alive]
            left[RELAXATION ** 2 * between[r, best] <= far] = np.inf
            left[r, best] = np.inf
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each point, -1 where there are fewer than ``degree``. Entry points are the first few."""
    n = len(points)
    graph = np.full((n, degree), -1)
    size = min(n, 2 * degree)
    first = np.arange(size)
    graph[:size] = robust_prune(points, first, np.broadcast_to(first, (size, size)), degree)
    while size < n:
        batch = np.arange(size, min(n, size + min(size, 1024)))
        found, _ = beam_search(points, graph, np.arange(min(size, 8)), points[batch], beam)
        graph[batch] = robust_prune(points, batch, found, degree)
        # Each new point is offered to the points it chose; those prune their neighbours and offers anew.
        offer = np.repeat(batch, degree)
        target = graph[batch].ravel()
        offer, target = offer[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        offer, target = offer[order], target[order]
        owners, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, count)
        for turn in range(0, int(count.max(initial=0)), degree):
            now = count > turn
            rows = np.searchsorted(owners[now], target)
            use = (place >= turn) & (place < turn + degree)
            offers = np.full((int(now.sum()), degree), -1)
            offers[rows[use], place[use] - turn] = offer[use]
            graph[owners[now]] = robust_prune(points, owners[now], np.concatenate([graph[owners[now]], offers], 1), degree)
        size = int(batch[-1]) + 1
    return graph


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0, longest ** 2 - np.square(vectors).sum(axis=1, keepdims=True)))
    return np.concatenate([vectors, rest], axis=1).astype(np.float32)


def _build(longest: float):
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("first")
        vectors = np.stack(shard["vector"].to_list()).astype(np.float64)
        order = np.random.default_rng(5).permutation(len(vectors))
        vectors, ids = vectors[order], [shard["ids"].iloc[i] for i in order]
        graph = build_graph(_lifted(vectors, longest))
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "vectors": [vectors.tobytes()],
                             "graph": [graph.astype(np.int32).tobytes()], "ids": [np.concatenate(ids).astype(np.int64).tobytes()],
                             "counts": [np.array([len(i) for i in ids], dtype=np.int64).tobytes()]})

    return build


def _search(k: int, longest: float, beam: int):
    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                counts = np.frombuffer(row.counts, dtype=np.int64)
                vectors = np.frombuffer(row.vectors).reshape(len(counts), -1)
                graph = np.frombuffer(row.graph, dtype=np.int32).reshape(len(counts), -1)
                ids, first = np.frombuffer(row.ids, dtype=np.int64), np.cumsum(counts) - counts
                query_ids = np.frombuffer(row.query_ids, dtype=np.int64)
                queries = np.frombuffer(row.queries).reshape(len(query_ids), -1)
                flat = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
                found, _ = beam_search(_lifted(vectors, longest), graph, np.arange(min(8, len(vectors))), flat, max(beam, k + 1))
                out = []
                for q, own in enumerate(found):
                    own = own[own >= 0]
                    score = np.repeat((vectors[own] * queries[q]).sum(axis=1), counts[own])
                    near = np.concatenate([ids[first[i]:first[i] + counts[i]] for i in own])
                    other = near != query_ids[q]
                    near, score = near[other], score[other]
                    best = np.lexsort((near, -score))[:k]
                    out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": near[best], "score": score[best]}))
                yield pd.concat(out)

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       shard_size: int = SHARD_SIZE, beam: int = SEARCH_BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query`` holds, its ``k`` nearest other rows found.

    Nearest is the largest inner product; ties go to the smaller id. Vectors
    that are null or zero or have null or non-finite components take no part,
    and neither do rows without an id. Repeated rows count once; rows with a
    query's id are its own. All vectors must have one length.
    """
    ship_python_code()
    spark = vectors.sparkSession
    v = vectors[vector_col].cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(usable & vectors[id_col].isNotNull()).select(
        vectors[id_col].cast("long").alias("id"), F.transform(v, lambda x: x + 0.0).alias("vector"), is_query.alias("is_query"))
    rows = stored(rows.distinct(), "usable-vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest.
    order = Window.partitionBy("vector").orderBy("id")
    points = (rows.select("id", "vector").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("first")))
    points = stored(points, "distinct-vectors")
    n, longest = points.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = max(1, -(-n // shard_size))
    longest = float(longest or 0) ** 0.5
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    graphs = stored(dealt.groupBy("shard").applyInPandas(
        _build(longest), "shard long, vectors binary, graph binary, ids binary, counts binary"), "vector-graphs")

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"query_ids": [block["id"].to_numpy(np.int64).tobytes()],
                             "queries": [np.stack(block["vector"].to_list()).astype(np.float64).tobytes()]})

    queries = rows.where("is_query")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .applyInPandas(pack, "query_ids binary, queries binary")
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    found = packed.join(graphs, "shard").repartition(max(1, min(blocks * shards, spark.sparkContext.defaultParallelism * 8)))
    found = found.mapInPandas(_search(k, longest, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
