"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures: the feature domain is cut into groups
of partitions, and each way to leave one partition out of a group gives a
signature of what the set holds in the others. Two similar sets differ in few
features, which leaves some of these untouched. Sketches then part sets that only
have a template in common, and exact comparison decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .clusters import block_pairs, connected_components, smallest_reachable, with_blocks
from .tokens import chunks
from .words import Grams, mix, word_hashes

#: Groups of partitions, and partitions in each; a signature leaves one out.
GROUPS, PARTS = 16, 3
#: Features sampled, at least, from the sets of a size band. Sampling by hash keeps
#: common features common, so signatures need not grow with the documents.
SAMPLED = 64
#: Signatures that two sets must share to be compared. Two sets of 80 % similarity
#: share about 20. Up to ``PAIRED`` sets with a signature are counted with each other. More
#: sets are near copies or share a template; the rarest features of their sketches tell which.
SHARED, PAIRED = 3, 16
#: Features in a sketch, the smallest of a set. Of two sets of 80 % similarity, sketches have
#: 100 or more in common, with a standard deviation of 5; this similarity of sketches is 77.
SKETCH, SKETCH_PERCENT = 128, 43


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-word sequences, A-Z as a-z. A text of
    fewer words gives one, of all its words; one without words gives none."""
    hashes = word_hashes(text.encode().lower()) if text else np.zeros(0, np.uint64)
    return np.unique(Grams(hashes).all(min(n, len(hashes)))) if len(hashes) else hashes


def _short_of_one(features: np.ndarray, similarity: float) -> np.ndarray:
    """Signatures of a small set and of what is left of it without each one feature.

    Two similar sets this small hold at most one feature each that the other lacks, so they
    always have one of these in common. Each comes ``SHARED`` times, as one is enough.
    """
    n = len(features)
    if n > SAMPLED or n * (1 - similarity) >= 2:
        return np.zeros(0, np.uint64)
    keys = mix(features ^ np.uint64(SAMPLED))
    sums = keys.sum(dtype=np.uint64, keepdims=True)
    if n - 1 >= similarity * n - 1e-9:
        sums = np.concatenate([sums, sums - keys])
    return mix(sums[:, None] + mix(np.arange(1, SHARED + 1, dtype=np.uint64))).reshape(-1)


def signatures(features: np.ndarray, similarity: float) -> np.ndarray:
    """PartEnum signatures of a set, for its size band and, if sets large enough to
    be similar may lie in the next band, for that one too. Small sets also get those
    of ``_short_of_one``."""
    found, band = [_short_of_one(features, similarity)], len(features).bit_length() - 1
    for b in (band, band + 1) if len(features) >= similarity * 2 ** (band + 1) else (band,):
        rate = SAMPLED / 2**b
        kept = features[features < np.uint64(rate * 2**64)] if rate < 1 else features
        spread = mix(kept ^ np.uint64(b + 1))
        cell = (spread % np.uint64(GROUPS * PARTS)).astype(np.int64)
        sums, counts = np.zeros(GROUPS * PARTS, np.uint64), np.bincount(cell, minlength=GROUPS * PARTS)
        np.add.at(sums, cell, mix(spread))
        sums, counts = sums.reshape(GROUPS, PARTS), counts.reshape(GROUPS, PARTS)
        rest = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        tag = np.arange(GROUPS * PARTS, dtype=np.uint64).reshape(GROUPS, PARTS) + np.uint64(b << 16)
        found.append(mix(rest + mix(tag))[counts.sum(axis=1, keepdims=True) > counts])
    return np.concatenate(found)


def _describe(n: int, similarity: float):
    fields = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64())]
    schema = pa.schema([*fields, ("signatures", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def describe(batches):
        for batch in chunks(batches):
            rows = []
            for text in batch["text"].to_pylist():
                features = shingles(text, n)
                keys = [int(mix(features ^ np.uint64(s)).sum(dtype=np.uint64).astype(np.int64)) for s in (1, 2)]
                found = signatures(features, similarity).view(np.int64) if len(features) else []
                rows.append((len(features), *keys, found, features[:SKETCH].astype("<u4").tobytes()))
            columns = [batch["doc_id"], *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return describe


def _shared(lists: DataFrame) -> DataFrame:
    """The rows of ``lists`` (id, key) whose key several sets have, with ``n``, their number,
    and ``hub``, the first of them."""
    sizes = lists.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    return lists.hint("merge").join(sizes, "key")


def _counted_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of sets with ``SHARED`` or more keys in common that up to ``PAIRED`` sets have."""
    short = shared.filter(F.col("n") <= PAIRED).groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    pairs = short.select(F.posexplode("ids").alias("k", "a"), "ids").select("a", F.explode(F.expr("slice(ids, k + 2, size(ids))")).alias("b"))
    return pairs.filter("a < b").groupBy("a", "b").count().filter(F.col("count") >= SHARED).select("a", "b")


def _sketch_features(batches):
    for batch in batches:
        sketches = [np.frombuffer(sketch, np.uint32) for sketch in batch["sketch"].to_pylist()]
        sizes = np.array([len(sketch) for sketch in sketches], np.int64)
        columns = [np.repeat(batch["id"].to_numpy(), sizes), np.repeat(sizes, sizes), np.concatenate([*sketches, np.zeros(0, np.uint32)]).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "size", "key"])


def _sketch_ties(sets: DataFrame) -> DataFrame:
    """Ties (a, b) that connect any two sets whose sketches are alike, however many share a feature.

    Of two sketches with ``least`` features in common, ``SHARED`` of these are among the features of
    each that remain without its ``least - SHARED`` most frequent ones. What a template gives to
    many sets is thus left out, unless it makes up most of them. Sets that still share a feature
    with more than ``PAIRED`` others are each tied to the first of them.
    """
    shared = _shared(sets.select("id", "sketch").mapInArrow(_sketch_features, "id long, size long, key long"))
    least = F.ceil(F.col("size") * (2 * SKETCH_PERCENT / (100 + SKETCH_PERCENT)))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), F.desc("key")))
    rare = shared.select("id", "key", place.alias("place"), least.alias("least")).filter(F.col("place") > F.col("least") - SHARED)
    rare = cut_lineage(_shared(cut_lineage(rare.select("id", "key"))))
    with_first = rare.filter((F.col("n") > PAIRED) & (F.col("hub") < F.col("id"))).select(F.col("hub").alias("a"), F.col("id").alias("b"))
    return with_first.distinct().union(_counted_pairs(rare))


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Groups of sets that may be similar, as ``id`` and ``component``: ties of sets with
    enough signatures in common, parted where sketches have too little in common."""
    shared = cut_lineage(_shared(sets.select("id", F.explode("signatures").alias("key"))))
    crowded = shared.filter(F.col("n") > PAIRED).select("id").distinct()
    ties = _counted_pairs(shared).union(_sketch_ties(sets.hint("merge").join(crowded, "id")))
    groups = connected_components(ties)
    sketches = sets.select("id", F.col("sketch").alias("features")).hint("merge").join(with_blocks(groups, "component", "id"), "id")
    alike = block_pairs(sketches, "id").groupBy("component", "i", "j")
    return connected_components(alike.applyInPandas(_similar(SKETCH_PERCENT, np.uint32), "a long, b long"))


def _similar(percent: int, feature: type = np.uint64):
    def similar(pdf: pd.DataFrame) -> pd.DataFrame:
        """Ties each document to the smallest one it is linked with in these blocks."""
        pdf = pdf.sort_values("id")
        sets = [np.frombuffer(b, feature) for b in pdf["features"]]
        sizes, ids = np.array([len(s) for s in sets]), pdf["id"].to_numpy()
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), count > 1
        place = np.cumsum(shared) - 1
        row, column = row[shared[column]], place[column[shared[column]]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        width = 4096
        for start in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, (start, start + width))
            part = np.zeros((len(sets), width), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        root = smallest_reachable(linked)
        tied = root < np.arange(len(ids))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})

    return similar


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row: the smallest doc_id
    reachable over links between documents whose n-gram sets have a Jaccard
    similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``. Equal sets are compared once for all their
    copies. A null text or one without words has an empty set and its own id; rows
    with a null doc_id are compared with none and get a null component.
    """
    described = cut_lineage(
        documents.select("doc_id", "text").mapInArrow(
            _describe(n, percent / 100), "doc_id long, n_shingles long, key_a long, key_b long, signatures array<long>, sketch binary"
        )
    )
    filled = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # The smallest id stands for all documents of one set.
    sets = cut_lineage(
        filled.groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("id"), F.first("signatures").alias("signatures"), F.first("sketch").alias("sketch")
        )
    )
    groups = _candidate_groups(sets)

    def features(batches):
        for batch in chunks(batches):
            found = pa.array([shingles(t, n).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["component"], batch["blocks"], found], ["id", "component", "blocks", "features"]
            )

    members = (
        documents.select(F.col("doc_id").alias("id"), "text")
        .hint("merge")
        .join(with_blocks(groups, "component", "id"), "id")
        .mapInArrow(features, "id long, component long, blocks int, features binary")
    )
    links = block_pairs(members, "id").groupBy("component", "i", "j").applyInPandas(_similar(percent), "a long, b long")
    classes = connected_components(links)
    of_set = sets.hint("merge").join(classes, "id", "left").select("key_a", "key_b", F.coalesce("component", "id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return described.hint("merge").join(of_set, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest
    doc_id stays, with all its columns. Of rows that repeat a doc_id all stay or go;
    rows with a null doc_id stay."""
    gone = near_duplicates(documents, n, percent).filter("doc_id > component_id").select("doc_id").distinct()
    return documents.hint("merge").join(gone, "doc_id", "left_anti").select(*documents.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
