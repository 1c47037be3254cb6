"""Connected groups by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def connected_groups(members: DataFrame) -> DataFrame:
    """``(node, label)``: nodes that share a ``key``, directly or over other nodes, get the same label.

    ``members`` has ``key`` and ``node`` (long). The label is the smallest node
    of the group. Every round takes the smallest label under each key and then
    follows labels of labels, so long chains shrink by half each time. Rounds
    are written to the shared folder.
    """
    members = stored(members.select("key", "node").distinct(), "group-members")
    labels = stored(members.groupBy("node").agg(F.min("node").alias("label")), "group-labels")
    while True:
        lowest = members.join(labels, "node").groupBy("key").agg(F.min("label").alias("label"))
        offered = members.join(lowest, "key").groupBy("node").agg(F.min("label").alias("offer"))
        ahead = labels.select(F.col("node").alias("offer"), F.col("label").alias("next"))
        step = (labels.join(offered, "node").join(ahead, "offer")
                .select("node", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved")))
        step = stored(step, "group-labels")
        labels = step.select("node", "label")
        if not step.where("moved").limit(1).count():
            return labels
