"""Even, stable placement of documents in shards through a permutation-filled lookup table.

Every shard has its own preference order of the slots of a prime-sized table
and the shards take turns claiming their next free slot.  All shards then own
the same number of slots, give or take one, and adding or removing a shard
moves little more than that shard's own documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot, the position in ``shards`` of its owner.

    Preferences depend on a shard's name alone, not on its place in the list.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots or not _is_prime(slots):
        raise ValueError("give distinct shard names and a prime number of slots, at least one for each shard")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    spots, steps = {}, {}
    for i in turns:
        seed = hashlib.sha256(shards[i].encode()).digest()
        spots[i] = int.from_bytes(seed[:8], "big") % slots
        steps[i] = int.from_bytes(seed[8:16], "big") % (slots - 1) + 1
    owner = [-1] * slots
    free = slots
    while free:
        for i in turns[:free]:
            while owner[spots[i]] >= 0:
                spots[i] = (spots[i] + steps[i]) % slots
            owner[spots[i]] = i
            free -= 1
    return np.array(owner, np.int32)


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of those names are replaced.

    The shard depends on the key's value alone.  Rows with one key go to one
    shard, so choose a key that no large share of the rows has in common; null
    keys share a slot.  An empty table stays empty.
    """
    owners = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame({"slot": np.arange(slots, dtype=np.int32), "shard": [shards[i] for i in owners]}))
    rows = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    # The table has one short row for each slot, whatever the corpus size.
    return rows.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")
