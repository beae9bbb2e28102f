"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no
ring or lookup table. Adding one shard moves 1 in n + 1 rows, all into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .prefix import running_total


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard, from 0, of a key among ``shards``; equal keys share it.

    As shards are added one by one, a key sitting in shard b next moves when
    there are more than (b + 1) / u of them, with u a uniform number drawn from
    the key and b. The last such jump below ``shards`` gives its place. A key jumps
    about ln(shards) times; a null key is a key like any other.
    """
    key = F.col(key) if isinstance(key, str) else key

    def jump(place: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, place), 11) + 1) / F.lit(float(1 << 53))
        target = F.floor((place + 1) / uniform)
        return F.when(target < shards, target).otherwise(place)

    # A key that may not jump stays where it is, so spare steps change nothing.
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, 64))), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the
    shard once there is one more). All rows and their other columns stay; an
    empty table gives an empty one. Slots follow a hash of the key, so each shard is shuffled.
    """
    added = {"shard": jump_shard(key, shards), "grown_shard": jump_shard(key, shards + 1), "_order": F.xxhash64(key)}
    # The given columns travel as one, so their names can't clash with those used here.
    placed = cut_lineage(df.select(F.struct(*df.columns).alias("row"), *[c.alias(name) for name, c in added.items()]))
    numbered = running_total(placed, "shard", "_order", F.lit(1).cast("long"), "slot", placed.count())
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot", "grown_shard")]
    return numbered.select(*kept, "shard", "grown_shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its stored size and a checksum."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    return assign_shards(documents, "doc_id", shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
