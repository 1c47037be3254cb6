"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document's MinHash signature has ``COORDINATES`` values; two documents agree
in each with a probability equal to the similarity of their word-shingle sets.
Each document is posted under every (coordinate, value) pair. Partners must
agree in at least ``least_matches`` coordinates, which gives three ways to skip
work without losing any of them:

* pairs posted once are dropped, and documents left with too few postings too;
* of a document's remaining postings, sorted from the rarest pair to the most
  common, only a prefix is merged: two documents with enough agreements share
  one of their prefix postings, so pairs that come from passages repeated all
  over the corpus are hardly ever merged;
* exact copies are posted once for all.

Documents joined by prefix postings form candidate clusters. Inside a cluster
the full shingle sets decide, block by block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.graph import connected_groups
from ledgerline.llm.storage import stored
from ledgerline.llm.words import mix, text_slices, word_hashes
from ledgerline.session import ship_python_code

WORDS = 5
COORDINATES = 48
#: A pair of similarity 0.75 agrees in 36 coordinates on average and in fewer than 24 once in 10,000 pairs.
LEAST_MATCHES = 24
BLOCK = 1024

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (COORDINATES, 2), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words; a shorter text is one run, an empty one has none."""
    hashes, at = word_hashes(texts)
    factors = _SEEDS[:WORDS, 0]
    runs = np.zeros(max(0, len(hashes) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            out.append(mix((hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` 32-bit minima for each non-empty set."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((COORDINATES, len(sets)), dtype=np.uint32)
    for k, (add, factor) in enumerate(_SEEDS):
        out[k] = np.minimum.reduceat(((values ^ add) * factor) >> np.uint64(32), first)
    return out.T


def _sign(batches):
    for batch in batches:
        for a, b in text_slices(batch["text"].tolist()):
            part = batch.iloc[a:b]
            sets = shingle_sets(part["text"].tolist())
            full = [i for i, s in enumerate(sets) if len(s)]
            signature = [None] * len(sets)
            if full:
                for i, row in zip(full, signatures([sets[i] for i in full])):
                    signature[i] = row.astype(np.int64)
            yield pd.DataFrame({"id": part["id"].array, "n_shingles": [len(s) for s in sets],
                                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], dtype="Int64"),
                                "signature": signature})


def _list_sets(batches):
    for batch in batches:
        for a, b in text_slices(batch["text"].tolist()):
            sets = [s for s in shingle_sets(batch["text"].iloc[a:b].tolist()) if len(s)]
            yield pd.DataFrame({"node": [set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[code] > 1
    rank = np.cumsum(count > 1) - 1
    code, owner = rank[code[shared]], owner[shared]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (start, start + width))
        x = np.zeros((len(sets), int(code[b - 1]) - start + 1), dtype=np.float32)
        x[owner[a:b], code[a:b] - start] = 1
        out += x @ x.T
    return out


def _link_clusters(percent: int):
    """For each cluster of the frame: rows ``(key, node)`` where nodes linked inside the frame share a key."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        keys, nodes = [], []
        for _, part in frame.groupby("cluster"):
            part = part.drop_duplicates("node")
            if len(part) < 2:
                continue
            sets = [np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]]
            size = np.array([len(s) for s in sets], dtype=np.int64)
            common = overlaps(sets).astype(np.int64)
            linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            ids, group = part["node"].to_numpy(), np.full(len(part), -1)
            for i in range(len(ids)):
                if group[i] >= 0:
                    continue
                group[i], todo = i, [i]
                while todo:
                    near = np.flatnonzero(linked[todo.pop()] & (group < 0))
                    group[near] = i
                    todo.extend(near)
            in_group = np.bincount(group, minlength=len(ids))[group] > 1
            keys.append(ids[group[in_group]])
            nodes.append(ids[in_group])
        return pd.DataFrame({"key": np.concatenate(keys) if keys else np.zeros(0, np.int64),
                             "node": np.concatenate(nodes) if nodes else np.zeros(0, np.int64)})

    return link


def candidate_clusters(classes: DataFrame, least_matches: int) -> DataFrame:
    """``(node, label)`` for the sets that share prefix postings; ``classes`` has ``node`` and ``signature``."""
    postings = classes.select("node", F.posexplode("signature").alias("k", "v")).select(
        "node", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("v")).alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("posted")).where("posted > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("posted", "key")))
    prefix = (postings.join(shared, "key").groupBy("node").agg(rarest_first.alias("postings"))
              .where(F.size("postings") >= least_matches)
              .select("node", F.explode(F.slice("postings", F.lit(1), F.size("postings") - least_matches + 1)).alias("p")))
    return connected_groups(prefix.select("node", F.col("p.key").alias("key")))


def _in_blocks(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside the candidate clusters, as ``(key, node)``.

    Small clusters are bundled. A cluster over ``BLOCK`` sets is dealt into
    blocks, and each block is first compared with itself and with a few anchor
    sets of the cluster. Whatever is not in the cluster's largest group after
    that is compared with every block.
    """
    size = clusters.groupBy("label").agg(F.count("*").alias("size"))
    dealt = (clusters.join(size, "label").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
             .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))))
    small = dealt.where("blocks = 1")
    bundles = max(1, -(-small.count() // BLOCK))
    small = small.select("node", F.col("label").alias("cluster"),
                         F.pmod(F.xxhash64("label"), F.lit(bundles)).alias("task"), F.lit(0).cast("long").alias("part"))
    large = dealt.where("blocks > 1")
    own = large.select("node", F.col("label").alias("cluster"), F.col("label").alias("task"), F.col("block").alias("part"))
    is_anchor = F.pmod(F.xxhash64("node", F.lit(2)), F.col("size")) < BLOCK // 4
    anchors = large.where(is_anchor).select(
        "node", F.col("label").alias("cluster"), F.col("label").alias("task"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"))
    schema = "key long, node long"

    def linked(tasks: DataFrame) -> DataFrame:
        return stored(tasks.join(sets, "node").groupBy("task", "part").applyInPandas(_link_clusters(percent), schema),
                      "set-links")

    links = linked(small.unionByName(own).unionByName(anchors))
    if not large.limit(1).count():
        return links
    groups = connected_groups(links)
    grouped = large.join(groups.withColumnRenamed("label", "grp"), "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    main = (grouped.groupBy("label", "grp").agg(F.count("*").alias("n")).groupBy("label")
            .agg(F.max_by("grp", F.struct("n", "grp")).alias("main")))
    rest = grouped.join(main, "label").where("grp <> main")
    rest_blocks = F.ceil(F.count("*").over(Window.partitionBy("label")) / (BLOCK // 2))
    rest = stored(rest.withColumn("rest_blocks", rest_blocks)
                  .withColumn("rest_block", F.pmod(F.xxhash64("node", F.lit(3)), F.col("rest_blocks"))), "set-rest")
    left = rest.select("node", F.col("label").alias("cluster"), F.col("label").alias("task"), F.explode(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                    lambda b: b * F.col("rest_blocks") + F.col("rest_block"))).alias("part"))
    counts = rest.groupBy("label").agg(F.first("rest_blocks").alias("rest_blocks"))
    right = large.join(counts, "label").select(
        "node", F.col("label").alias("cluster"), F.col("label").alias("task"), F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1),
            lambda r: F.col("block") * F.col("rest_blocks") + r)).alias("part"))
    return links.unionByName(linked(left.unionByName(right)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                    least_matches: int = LEAST_MATCHES) -> DataFrame:
    """One row for each document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles have
    ``100 * common >= percent * union``; ``component_id`` is the smallest id
    that links reach, and ``kept`` marks its document. Null and empty texts
    have no shingles and link with nothing, not even with each other. Repeated
    rows come back as often as they are given and share a component. A null id
    takes part in links; it is kept only if its whole component has no id.
    """
    ship_python_code()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    signed = stored(rows.mapInPandas(
        _sign, f"id {id_type}, n_shingles long, set_id long, signature array<long>"), "document-signatures")
    classes = stored(signed.where("set_id IS NOT NULL").groupBy(F.col("set_id").alias("node"))
                     .agg(F.min("id").alias("id"), F.any_value("signature").alias("signature")), "set-classes")
    clusters = stored(candidate_clusters(classes, least_matches), "set-clusters")
    wanted = classes.join(clusters, "node").select(F.col("id").alias("wanted_id")).distinct()
    sets = rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi").mapInPandas(
        _list_sets, "node long, shingles binary")
    sets = stored(sets.join(clusters, "node", "left_semi").dropDuplicates(["node"]), "full-sets")
    groups = connected_groups(_in_blocks(clusters, sets, percent)).withColumnRenamed("label", "grp")
    found = classes.select("node", "id").join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    lowest = found.groupBy("grp").agg(F.min("id").alias("component_id"))
    named = found.join(lowest, "grp").select(F.col("node").alias("set_id"), "component_id")
    out = signed.select("id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
