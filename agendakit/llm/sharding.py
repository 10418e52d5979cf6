"""Put records into weighted shards by rendezvous hashing of a stable key.

Every shard draws a score for a key from a hash of both; the lowest score wins.  A shard of
weight w wins a share of keys in proportion to w.  A new shard can only take keys from
others, never move a key between two old ones.  All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_GROUPS = 256


def _score(key: Column, shard: Column, weight: Column) -> Column:
    """An exponential draw with rate ``weight``: -ln(u) / weight, u evenly in (0, 1)."""
    u = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(u) / weight


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key; a null key is a key like any other.

    The key and the weights alone decide, so equal keys share a shard in every run.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    known = F.coalesce(key.cast("string"), F.lit("\0"))
    draws = F.transform(F.array(*[F.lit(float(w)) for w in weights]),
                        lambda w, i: F.struct(_score(known, i, w).alias("score"), i.alias("shard")))
    return F.array_min(draws)["shard"].cast("int")


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add the shard of every record and its place there, gapless from 0.

    Places are counted in 256 hashed groups per shard; the sizes of the groups before
    give each group its first place.  So no task gets a whole shard, and the table that
    is broadcast has at most 256 rows per shard.  Records that share a key share a group.
    An empty table gives an empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    group, base = "_slot_group", "_slot_base"
    hashed = F.pmod(F.xxhash64(F.lit("slot"), *[F.col(f"`{c}`") for c in records.columns
                                                if c not in (shard, slot)]), F.lit(SLOT_GROUPS))
    placed = records.withColumn(group, hashed.cast("int")).withColumn(
        shard, rendezvous_shard(F.col(f"`{key}`"), weights))
    before = Window.partitionBy(shard).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy(shard, group).count().select(
        shard, group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base))
    within = Window.partitionBy(shard, group).orderBy(F.col(f"`{key}`"))
    return (placed.join(F.broadcast(bases), [shard, group])
            .withColumn(slot, F.col(base) + F.row_number().over(within) - 1)
            .drop(group, base))
