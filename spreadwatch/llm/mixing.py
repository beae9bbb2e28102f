"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents, shuffled, down a queue whose clock runs at the
speed of the source's target: a document finishes when the words sent so far,
divided by the target, say so. Sorting all documents by finish time interleaves
the sources in proportion at every point, and the total budget is spent at
time 1. A target above what a source has sends its queue round again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .prefix import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], budget: float, repeats: int) -> DataFrame:
    """The words each source should give: shares of ``budget`` times all words, by
    weight, at most ``repeats`` times what the source has.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in ascending
    order, null last, take the weights in turn. What a capped source can't give
    goes to the others by weight until no share is above its cap: sources are
    capped in the order of cap per weight, so running sums find the common share.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (rank % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy("_fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sized = sizes.withColumn("weight", weight).withColumn("_cap", F.col("source_size") * repeats)
    return (
        sized.withColumn("_fill", F.col("_cap") / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_cap").over(by_cap), F.lit(0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0)))
        .withColumn("_share", F.col("_left") / F.col("_weights"))
        .withColumn("_share", F.max(F.when(F.col("_share") <= F.col("_fill"), F.col("_share"))).over(everything))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.coalesce(F.col("_share") * F.col("weight"), F.col("_cap"))))
        .select("source", "source_size", "target")
    )


def schedule(rows: DataFrame, sized: DataFrame, weights: list[int], budget: float, repeats: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``finishes``, the finish times of the copies
    that the mix takes of each row. ``rows`` has ``source``, ``size`` and ``_order``, a hash
    that shuffles it; ``sized`` holds these columns of the same rows, materialized.
    """
    sources = cut_lineage(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats)
    ).withColumnRenamed("source", "_source")
    queued = running_total(rows, "source", "_order", F.col("size"), "_before", sized.count(), totals=sized)
    # A copy is taken if its middle is sent by time 1: the sum then errs neither way.
    sent = [F.col("_before") + F.col("source_size") * copy for copy in range(repeats)]
    times = [
        F.when((F.col("size") > 0) & (s + F.col("size") / 2 <= F.col("target")), (s + F.col("size")) / F.col("target")) for s in sent
    ]
    return (
        queued.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("finishes", F.filter(F.array(*times), lambda t: t.isNotNull()))
        .drop("_source", "_before")
    )


def mix_sources(
    documents: DataFrame, weights: list[int] = (3, 1, 2), budget: float = 1.5, repeats: int = 2, seed: int = 17
) -> DataFrame:
    """The mixed corpus: rows of ``documents``, up to ``repeats`` copies each, sorted by
    finish time. Needs ``doc_id``, ``source`` and ``text``; all columns stay.

    Null sources form one source. Rows without words take nothing and are left out;
    repeated rows queue one by one. Reruns give the same mix.
    """
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), "source", word_count("text").alias("size"), _shuffle(seed).alias("_order")
    )
    sized = cut_lineage(rows.drop("row"))
    return (
        schedule(rows, sized, list(weights), budget, repeats)
        .select("row", F.explode("finishes").alias("finish"))
        .orderBy("finish", "row.doc_id")
        .select("row.*")
    )


def _shuffle(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    sized = cut_lineage(documents.select("doc_id", "source", word_count("text").alias("size"), _shuffle(17).alias("_order")))
    return schedule(sized, sized, [3, 1, 2], 1.5, 2).select(
        "doc_id", "size", "source_size", "target", (F.size("finishes") * F.col("size")).alias("taken")
    )
