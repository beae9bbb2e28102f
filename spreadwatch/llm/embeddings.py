"""Near-duplicate vectors by cosine similarity.

Cross-polytope hashing: fast Hadamard transforms between random sign flips rotate a
vector, and the axis it then lies closest to is its hash. Close vectors mostly
share it; those between two axes are looked up under the second closest too.
All vectors of a bucket are compared with each other, and exact comparison within
the groups so found gives all links.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .clusters import BLOCK, block_pairs, connected_components, smallest_reachable, with_blocks
from .words import mix

#: Share of the pairs right at the least cosine that may meet in no table.
MISSED = 0.01
#: Buckets per vector: with more, unrelated vectors rarely meet.
SPREAD = 16
#: Buckets are compared on unit vectors in half precision, which shifts a cosine by less than this.
ROUNDING = 0.002
#: Bucket entries, about, that are compared in one call.
ENTRIES = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; its length is a power of two."""
    n, size, step = len(x), x.shape[1], 1
    while step < size:
        pairs = x.reshape(n, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return x / math.sqrt(size)


def buckets(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Bucket keys of each row in each table: [row, table, probe]. Probe 0 is its
    own bucket; each other one takes the second closest axis for one of its ``hashes``."""
    n, dim = vectors.shape
    size = 1 << max(1, (dim - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :dim] = vectors
    random = np.random.default_rng(dim)
    out = np.empty((n, tables, hashes + 1), np.uint64)
    for table in range(tables):
        keys = np.full((n, hashes + 1), mix(np.array([table << 32 | dim], np.uint64))[0])
        for k in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            closest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            value = np.take_along_axis(turned, closest, axis=1)
            swap = np.abs(value[:, 0]) < np.abs(value[:, 1])
            closest[swap], value[swap] = closest[swap][:, ::-1], value[swap][:, ::-1]
            axis = (2 * closest + (value > 0)).astype(np.uint64)
            chosen = np.repeat(axis[:, :1], hashes + 1, axis=1)
            chosen[:, k + 1] = axis[:, 1]
            keys = mix(keys ^ chosen)
        out[:, table] = keys
    return out


def meeting_rate(dim: int, hashes: int, cosine: float) -> float:
    """The share of random vector pairs at this cosine that one table brings together."""
    random, pairs, tables = np.random.default_rng([dim, hashes]), 100, 32
    a, b = random.normal(size=(2, pairs, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    b = cosine * a + math.sqrt(max(0, 1 - cosine**2)) * b
    found = buckets(np.concatenate([a, b]), hashes, tables)
    return float((found[:pairs, :, :, None] == found[pairs:, :, None, :]).any(axis=(2, 3)).mean())


def table_plan(counts: dict[int, int], cosine: float) -> dict[int, tuple[int, int]]:
    """Hashes and tables for the vectors of each length, by how many there are of it."""
    plan = {}
    for dim, n in counts.items():
        # Short vectors fill all directions; buckets much narrower than a link would only part them.
        useful = -0.5 * dim * math.log(max(1 - cosine**2, 1e-9))
        hashes = max(1, math.ceil(min(math.log(SPREAD * n), useful) / math.log(2 * max(dim, 2))))
        rate = min(max(meeting_rate(dim, hashes, cosine), 0.001), 0.99)
        plan[dim] = hashes, math.ceil(math.log(MISSED) / math.log(1 - rate))
    return plan


def _hashed(plan: dict[int, tuple[int, int]]):
    schema = pa.schema([("id", pa.int64()), ("unit", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    def hashed(batches):
        for batch in batches:
            ids, lists = batch["id"].to_numpy(), batch["vector"]
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = np.stack(lists.take(pa.array(rows)).to_pylist()).astype(float)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = buckets(x, *plan[int(size)]).reshape(len(rows), -1).view(np.int64)
                units = [u.tobytes() for u in x.astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(units, pa.binary()), pa.array(list(found), schema.field("buckets").type)],
                    schema=schema,
                )

    return hashed


def _tied(cosine: float):
    def tied(pdf: pd.DataFrame) -> pd.DataFrame:
        """Ties each vector to the smallest one it is linked with in the same two blocks of a bucket."""
        keys = ["bucket", "i", "j", "size"]
        pdf = pdf.assign(size=pdf["unit"].str.len()).sort_values([*keys, "id"])
        ids, units, key = pdf["id"].to_numpy(), pdf["unit"].to_numpy(), pdf[keys].to_numpy()
        ends = [*(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(ids)]
        ties = []
        for start, end in zip([0, *ends], ends):
            x = np.frombuffer(b"".join(units[start:end]), np.float16).reshape(end - start, -1).astype(np.float32)
            links = x @ x.T >= cosine - ROUNDING
            np.fill_diagonal(links, True)
            if links.sum() > len(x):
                ties.append(np.stack([ids[start:end], ids[start + smallest_reachable(links)]], axis=1))
        found = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *ties]), axis=0)
        return pd.DataFrame(found[found[:, 0] != found[:, 1]], columns=["a", "b"])

    return tied


def _bucket_ties(places: DataFrame, cosine: float) -> DataFrame:
    """Ties (a, b) that connect all linked vectors which share a bucket."""
    entries = places.select("id", F.explode("buckets").alias("bucket"))
    counts = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = entries.join(counts, "bucket").select("id", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    pairs = cut_lineage(block_pairs(shared, "id"))
    # Many small buckets go into one call; two blocks of a large one stay together.
    calls = F.lit(max(1, pairs.count() // ENTRIES))
    return (
        pairs.join(places.select("id", "unit"), "id")
        .groupBy(F.pmod(F.xxhash64("bucket", "i", "j"), calls))
        .applyInPandas(_tied(cosine), "a long, b long")
    )


def _linked(cosine: float):
    def linked(pdf: pd.DataFrame) -> pd.DataFrame:
        """For two blocks: how many vectors each one links with, and the smallest it is tied to."""
        pdf = pdf.sort_values("id")
        x = np.stack(pdf["vector"].to_numpy()).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, block, copies = pdf["id"].to_numpy(), pdf["block"].to_numpy(), pdf["copies"].to_numpy()
        links = x @ x.T >= cosine
        np.fill_diagonal(links, True)
        root = smallest_reachable(links)
        np.fill_diagonal(links, False)
        if pdf["i"].iloc[0] != pdf["j"].iloc[0]:
            links &= block[:, None] != block
        return pd.DataFrame({"id": ids, "links": links @ copies, "root": ids[root]})

    return linked


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with at least this cosine) and ``component_id`` (the
    smallest vec_id reachable over links) for every row.

    Reads ``vec_id`` and ``embedding``. Equal vectors are compared once for all copies.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths or rows with a null
    vec_id. A row repeating vec_id and vector counts once.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = vectors.withColumn("vector", F.when(usable & F.col("vec_id").isNotNull(), F.col("vector")))
    distinct = cut_lineage(
        vectors.filter("vector IS NOT NULL")
        .distinct()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    counts = distinct.groupBy(F.size("vector")).count().collect()
    plan = table_plan({dim: n for dim, n in counts}, cosine)
    places = cut_lineage(
        distinct.select("id", "vector").mapInArrow(_hashed(plan), "id long, unit binary, buckets array<long>")
    )
    groups = connected_components(_bucket_ties(places, cosine))
    members = distinct.join(with_blocks(groups, "component", "id"), "id")
    found = cut_lineage(
        block_pairs(members, "id")
        .groupBy("component", "i", "j")
        .applyInPandas(_linked(cosine), "id long, links long, root long")
    )
    components = connected_components(found.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    described = (
        distinct.join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return vectors.join(described, F.col("vector") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the near-duplicate class of every vector; one of each class is kept."""
    found = near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
