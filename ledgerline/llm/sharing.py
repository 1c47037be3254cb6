"""Objects that all tasks of a Python process share, with whatever they have learnt."""

from __future__ import annotations

import zlib

from pyspark import Broadcast, SparkContext, cloudpickle


def share(context: SparkContext, thing) -> Broadcast:
    """Sends ``thing`` to the tasks, packed small and with this package's code; open it there with ``opened``."""
    return context.broadcast({"packed": zlib.compress(cloudpickle.dumps(thing), 1)})


def opened(shared: Broadcast):
    """The shared object: unpacked by a process's first task and kept for its later ones."""
    held = shared.value
    if "thing" not in held:
        held["thing"] = cloudpickle.loads(zlib.decompress(held["packed"]))
    return held["thing"]
