"""Clustering vectors around centroids in whole numbers, so that every run gives the same clusters.

Vectors are stored as whole numbers. In each round, array expressions compute
the distances to the centroids, which stand in the query as literals, and
column sums give the new centroids: only a count and one sum for each
component and cluster reach the driver.

A squared distance is |v|^2 - 2 v.c + |c|^2, and only v.c takes work for each
component. Where the vectors' lengths prove that products are small, one
literal array holds several centroids, each in its own bits of a 64-bit number,
and one sum gives all their products.
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 8, 10, 64, 1024
SEED = 3


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL if a component is missing, not finite or one too many."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.size(vector) == dimensions) & ~unusable
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(points: DataFrame, centroids: list[list[int]], longest: int) -> DataFrame:
    """Adds the squared ``distance`` and the number of the nearest centroid, the smaller number among equally near ones.

    ``longest`` is the largest squared length of a point.
    """
    lengths = [sum(x * x for x in c) for c in centroids]
    bits = (isqrt(longest * max(lengths)) + 1).bit_length() + 1
    together = max(1, 63 // bits)
    sums, products = [], []
    for first in range(0, len(centroids), together):
        group = centroids[first:first + together]
        literal = F.expr(f"array({', '.join(f'{sum(x << bits * i for i, x in enumerate(xs))}L' for xs in zip(*group))})")
        name = f"sum{first}"
        sums.append(F.aggregate(F.zip_with("v", literal, lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x).alias(name))
        rest = F.col(name)
        for _ in group[1:]:
            # The lowest bits hold a signed number; without it, the others begin there.
            lowest = F.shiftright(F.shiftleft(rest, 64 - bits), 64 - bits)
            products.append(lowest)
            rest = F.shiftright(rest - lowest, bits)
        products.append(rest)
    # The lengths stand in an array, as the centroids do: data to the compiled code, which all rounds then share.
    choices = F.zip_with(F.array(*products), F.expr(f"array({', '.join(f'{n}L' for n in lengths)})"), lambda p, n: n - 2 * p)
    near = F.array_min(F.transform(choices, lambda x, i: F.struct(x.alias("beyond"), i.alias("cluster"))))
    found = points.select("*", *sums).select(*points.columns, near.alias("near"))
    return found.select(*points.columns, (F.col("square") + F.col("near.beyond")).alias("distance"), "near.cluster")


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Each vector's cluster, with the cluster's spread.

    The first centroids are the vectors whose ids, salted with ``seed``, have
    the smallest SHA-256. In each round every vector joins its nearest centroid
    and each centroid moves to its vectors' mean, rounded down; a centroid
    without vectors stays. Vectors that are null, of another length, or hold
    null or non-finite components take no part. Repeated rows count as often as
    they occur, and fewer vectors than ``clusters`` give fewer clusters.

    Returns the id, ``cluster``, ``distance`` (squared, of the whole numbers),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (of the centroid's components, joined by
    commas). Numbers are 64-bit: sums beyond that raise an error.
    """
    points = vectors.select(vectors[id_col].alias("id"), whole_numbers(vectors[vector_col], dimensions, scale).alias("v"))
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    points = stored(points.where("v IS NOT NULL").withColumn("square", square), "whole-number-vectors")
    longest = points.agg(F.max("square")).first()[0]
    salted = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(salted.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = [row.v for row in first]
    if not centroids:
        return points.select(F.col("id").alias(id_col), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        sums = nearest(points, centroids, longest).groupBy("cluster").agg(F.count("*"), *[F.expr(f"sum(v[{i}]) AS s{i}") for i in range(dimensions)])
        moved = list(centroids)
        for cluster, n, *totals in sums.collect():
            moved[cluster] = [total // n for total in totals]
        if moved == centroids:
            break
        centroids = moved
    assigned = stored(nearest(points, centroids, longest).select("id", "cluster", "distance"), "vector-clusters")
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return assigned.select(
        F.col("id").alias(id_col), "cluster", "distance",
        of_cluster([spread.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
