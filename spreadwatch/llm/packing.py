"""Best-fit packing: documents into training sequences of a fixed length.

Piece lengths are whole numbers up to the sequence length, so a histogram with
at most that many entries describes any corpus. Bin completion plans sequences
on the histogram; Spark then deals the pieces into the planned places.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .prefix import running_total
from .stored import stored
from .tokens import chunks, encoder, tokenizer_path

#: Fillings tried before the best plan found so far is taken.
SEARCH_NODES = 20_000
#: Alternative fillings tried around one largest piece.
BRANCHES = 4

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than
    ``capacity`` into pieces of that length (the last may be shorter).

    Reads ``doc_id`` and ``text``. A null or empty text gives one piece with the
    end id alone; repeated rows give repeated pieces. ``token_ids`` holds
    little-endian unsigned 32-bit ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in chunks(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                rows += [
                    (doc, k, at // 4, len(part) // 4, part)
                    for k, at in enumerate(range(0, len(ids), 4 * capacity))
                    for part in [ids[at : at + 4 * capacity]]
                ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


# A filling is a tuple of (length, times) pairs that go into one sequence; a
# plan is a list of (filling, number of sequences filled that way).


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: for each k, pieces over capacity - k stand alone, other
    pieces over half the capacity need a sequence each, and those of k to half
    the capacity go into the room these leave or into further sequences."""
    n, size = np.zeros(capacity + 1, np.int64), np.arange(capacity + 1)
    n[list(counts)] = list(counts.values())
    half, best = capacity // 2, -(-int((n * size).sum()) // capacity)
    above, weight = n[::-1].cumsum()[::-1], (n * size)[::-1].cumsum()[::-1]
    for k in range(1, half + 1):
        large, alone = above[half + 1], above[capacity - k + 1]
        room = (large - alone) * capacity - (weight[half + 1] - weight[capacity - k + 1])
        best = max(best, int(large) + max(0, -(-int(weight[k] - weight[half + 1] - room) // capacity)))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list:
    """Best-fit decreasing over equal pieces at once: each length goes into the
    sequences with the least room that still holds it."""
    open_bins: dict[int, list] = {}  # room left: fillings with their numbers
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=capacity)
            filling, copies = open_bins[room].pop() if room in open_bins else ((), left)
            if room in open_bins and not open_bins[room]:
                del open_bins[room]
            times = min(room // length, left)
            used = min(copies, left // times)
            if used < copies and filling:
                open_bins.setdefault(room, []).append((filling, copies - used))
            open_bins.setdefault(room - times * length, []).append((filling + ((length, times),), used))
            left -= used * times
    return [b for group in open_bins.values() for b in group]


def _exact(room: int, counts: Counter, lengths: list[int]):
    """Pairs of available lengths that fill the room, the most unequal first:
    spending a large piece dominates spending the small ones it could replace."""
    for a in lengths:
        b = room - a
        if a < b:
            return
        if b > 0 and counts.get(b, 0) > (a == b):
            yield (a, b)


def completions(room: int, counts: Counter) -> list[tuple]:
    """Undominated ways to fill ``room``, least waste first, at most BRANCHES.

    A single piece that fills the room dominates all else. Otherwise pairs that
    fill it, else the largest pieces that fit, with the rest filled likewise.
    """
    if counts.get(room):
        return [(room,)]
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    if not lengths:
        return [()]
    found = []
    for pair in _exact(room, counts, lengths):
        found.append(pair)
        if len(found) == BRANCHES:
            return found
    for first in lengths[: 1 if room > 4 * lengths[0] else BRANCHES - len(found)]:
        chosen, left = [], Counter(counts)
        rest, nxt = room, first
        while nxt:
            times = max(1, min(left[nxt], rest // nxt - 2)) if rest > 4 * nxt else 1
            chosen += [nxt] * times
            left[nxt] -= times
            rest -= nxt * times
            if left.get(rest):
                chosen.append(rest)
                break
            fits = [x for x in lengths if x <= rest and left[x]]
            if pair := next(_exact(rest, left, fits), None):
                chosen += pair
                break
            nxt = fits[0] if fits else 0
        found.append(tuple(chosen))
    return sorted(dict.fromkeys(found), key=lambda f: room - sum(f))


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int = SEARCH_NODES) -> list:
    """Bin completion: take the largest piece left, branch on the undominated
    fillings of the room beside it, and leave a branch once its waste rules out
    fewer sequences than the best plan known, at first best-fit decreasing.

    One step fills as many sequences alike as the counts allow, so the steps do
    not grow with the corpus. Stops when the lower bound is reached or after
    ``nodes`` steps, whichever is first.
    """
    counts = {k: v for k, v in counts.items() if v}
    best = best_fit(counts, capacity)
    fewest, used = fewest_sequences(counts, capacity), sum(n for _, n in best)
    total = sum(k * v for k, v in counts.items())
    # Each entry: counts left, waste so far, plan so far as a linked list.
    stack = [(Counter(counts), 0, None, 0)]
    while stack and nodes and used > fewest:
        nodes -= 1
        left, waste, plan, n = stack.pop()
        if waste > (used - 1) * capacity - total:
            continue
        if not left:
            best, used = [], n
            while plan:
                best.append(plan[0])
                plan = plan[1]
            continue
        largest = max(left)
        left[largest] -= 1
        branches = []
        for fill in completions(capacity - largest, left):
            filling = Counter((largest, *fill))
            rest = Counter(left)
            rest[largest] += 1
            copies = min(rest[x] // k for x, k in filling.items())
            for x, k in filling.items():
                rest[x] -= k * copies
                if not rest[x]:
                    del rest[x]
            spare = copies * (capacity - largest - sum(fill))
            branches.append((rest, waste + spare, ((tuple(filling.items()), copies), plan), n + copies))
        stack += reversed(branches)
    return best


def _places(plan: list) -> dict[int, np.ndarray]:
    """For each length the planned places in order: first rank, pieces per
    sequence, first sequence, offset."""
    places, ranks, sequence = {}, Counter(), 0
    for filling, copies in plan:
        offset = 0
        for length, times in filling:
            places.setdefault(length, []).append((ranks[length], times, sequence, offset))
            ranks[length] += times * copies
            offset += times * length
        sequence += copies
    return {k: np.array(v, np.int64) for k, v in places.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens: adds
    ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``; its
    other columns stay. Equal lengths are dealt out in random order, so copies of a
    document end up far apart; repeated rows get places of their own. An empty table gives
    an empty one. The driver sees one count per length, whatever the size of the corpus.
    """
    # The given columns travel as one, so their names can't clash with those used here.
    given = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    shuffled = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()).alias("_order")
    pieces = stored(pieces.select(F.struct(*given).alias("row"), "length", shuffled))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        size, rank = length.to_numpy(), rank.to_numpy()
        order = np.argsort(size, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
            if len(rows):
                table = places[int(size[rows[0]])]
                first, times, sequence, offset = table[np.searchsorted(table[:, 0], rank[rows], "right") - 1].T
                at = rank[rows] - first
                out[rows] = np.stack([sequence + at // times, offset + at % times * size[rows]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = running_total(pieces, "length", "_order", F.lit(1), "_rank", sum(counts.values()))
    placed = ranked.select("row", place("length", "_rank").alias("at"))
    return placed.select(*[F.col("row")[c].alias(c) for c in given], "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its token ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = token_pieces(documents, tokenizer or tokenizer_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
