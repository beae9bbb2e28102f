"""Connected components, and exact comparison within groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Members of a group that one task compares with as many others at a time.
BLOCK = 256
#: Parts in which the members of a group learn its size, so that no task reads a whole group.
PARTS = 1024


def fewer_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same ids, without repeats: what an id shares with several
    smaller ones is passed on to the smallest of these.

    Comparing a large group block by block ties each member to the smallest of every block. Here each
    keeps one tie, and the blocks' smallest members are tied to each other.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ends = ends.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    to_least = [F.struct(F.col(end).alias("a"), F.col("least").alias("b")) for end in "ab"]
    return ends.select(F.inline(F.array(*to_least))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links`` (a, b).

    Each round ties every id, and all that it is tied to, to the smallest tie of its own smallest
    tie, so ties reach twice as far each time and the rounds grow with the logarithm of the longest
    path. The ties are stored once a round and never become more. No links give an empty table;
    repeated links and links of an id to itself do no harm. The joins are merge joins, as
    broadcasts of many rounds would pile up in the driver's memory.
    """
    # Ties lead from an id ``a`` to a smaller one, or to itself, so that every id has a tie.
    ties = fewer_links(links).select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), "b"))))
    while True:
        ties = ties.filter("a >= b").distinct().withColumn("least", F.min("b").over(Window.partitionBy("a")))
        above = ties.filter("b = least").select(F.col("a").alias("least"), F.col("b").alias("root"))
        ties = cut_lineage(ties.hint("merge").join(above, "least"))
        if not ties.filter("b > root").take(1):
            return ties.select(F.col("a").alias("id"), F.col("root").alias("component"))
        moved = [F.struct(F.col(end).alias("a"), F.col("root").alias("b")) for end in "ab"]
        ties = ties.select(F.inline(F.when(F.col("b") > F.col("least"), F.array(*moved)).otherwise(F.array(moved[0]))))


def with_blocks(groups: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``blocks``, the number of blocks that each member's group is dealt into.

    The members are counted by part of their group first, so no task reads a whole group.
    """
    part = F.pmod(F.xxhash64(F.lit(PARTS), key), F.lit(PARTS))
    counts = groups.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.count("*").alias("_n"))
    size = F.sum("_n").over(Window.partitionBy("_group"))
    sizes = counts.select("_group", "_part", F.ceil(size / BLOCK).cast("int").alias("blocks"))
    return groups.hint("merge").join(sizes, (F.col(group) == F.col("_group")) & (part == F.col("_part"))).drop("_group", "_part")


def block_pairs(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of each group into its ``blocks`` and every two blocks into a
    comparison of their own: adds ``block``, and ``i`` and ``j``, the blocks compared.

    Grouping by the group, ``i`` and ``j`` then brings any two members together
    exactly once (once per block for two of one block, where i = j), with at most about
    2 * BLOCK rows at a time, however large the group.
    """
    return (
        members.withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
        .drop("blocks", "_other")
    )


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links with a true diagonal, the
    first row it is connected with."""
    root = np.arange(len(linked))
    while True:
        nearest = np.where(linked, root, len(linked)).min(axis=1, initial=len(linked))
        nearest = nearest[nearest]
        if (nearest == root).all():
            return root
        root = nearest
