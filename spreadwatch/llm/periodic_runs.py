"""Stretches of a text that repeat one word sequence over and over.

A run is a stretch of words with a period: words that far apart are equal. It is found
as a diagonal of the text laid against itself, word by word: an earlier occurrence of
what begins at a word, some lag back, lengthens that lag's diagonal by one, and a
diagonal that ends long enough is a run.

Comparing a word with all its earlier occurrences would cost the square of its frequency,
so diagonals are sparse. For a lag, sequences of a length between it and its double are
compared, each with its latest earlier place only. Inside a run no shorter lag gives an
equal sequence of that length, as the period would then be shorter: a run always keeps
its diagonal, and a multiple of its period never opens another.
"""

from __future__ import annotations

from itertools import compress, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import chunks

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS_DDL = "array<struct<start: long, length: long, period: long>>"


def _latest_repeats(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence begins that occurs earlier, in text order, and the lag to its
    latest earlier place; sequences have the power of two from the lag up as length.

    Sequences of twice the length are compared by the ranks of their halves, and only
    where both halves are repeated, so ordinary text drops out after a few rounds.
    """
    places, lags = [], []
    at, key, length = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same, lag = key[1:] == key[:-1], np.diff(at)
        near = same & (lag <= length) & (2 * lag > length)
        places.append(at[1:][near])
        lags.append(lag[near])
        repeated = np.append(same, False) | np.insert(same, 0, False)
        rank = np.full(len(words) + length, -1)
        rank[at[repeated]] = np.insert(np.cumsum(~same), 0, 0)[repeated]
        at = np.flatnonzero((rank[: len(words)] >= 0) & (rank[length:] >= 0))
        key = rank[at] * len(words) + rank[at + length]
        length *= 2
    places, lags = np.concatenate([*places, at]), np.concatenate([*lags, at])
    order = np.argsort(places, kind="stable")
    return places[order], lags[order]


def find_runs(words: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every longest run, by start, then period."""
    runs, active, last = [], {}, -1

    def end(diagonals):
        for lag, steps in diagonals:
            # The last sequence compared reaches beyond the word it begins at.
            length = lag + steps - 1 + (1 << (lag - 1).bit_length())
            if length >= max(min_length, min_periods * lag):
                runs.append((last - steps + 1 - lag, length, lag))

    places, lags = _latest_repeats(words)
    for at, found in groupby(zip(places.tolist(), lags.tolist()), itemgetter(0)):
        if at != last + 1:
            end(active.items())
            active = {}
        grown = {lag: active.get(lag, 0) + 1 for _, lag in found}
        end((lag, steps) for lag, steps in active.items() if lag not in grown)
        active, last = grown, at
    end(active.items())
    return sorted(runs, key=itemgetter(0, 2))


def _collapse(texts: list[str | None], min_length: int, min_periods: int) -> tuple[list, list]:
    """Runs and collapsed text of each text. They are searched as one sequence, in
    which no two texts have a word in common."""
    split, ids, starts = [(t or "").encode().split() for t in texts], [], [0]
    for words in split:
        ids.append(np.fromiter(map({}.setdefault, words, count(starts[-1])), np.int64, len(words)))
        starts.append(starts[-1] + len(words))
    runs, dropped = [[] for _ in texts], np.zeros(starts[-1] + 1, np.int64)
    for start, length, period in find_runs(np.concatenate(ids), min_length, min_periods):
        k = int(np.searchsorted(starts, start, side="right")) - 1
        runs[k].append({"start": start - starts[k], "length": length, "period": period})
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.cumsum(dropped) == 0
    collapsed = [
        b" ".join(compress(words, kept[a:b].tolist()) if found else words)
        for words, found, a, b in zip(split, runs, starts, starts[1:])
    ]
    return runs, collapsed


def collapse_runs(documents: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` of every row of ``documents``.

    A run has at least ``min_length`` words and ``min_periods`` (3 or more) times its smallest
    period, and no neighbouring word continues it. ``runs`` holds start, length and
    period in words, by start, then period. ``text`` keeps of each run the first
    period, and joins all words left by one space.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null text, like one without
    words, has no runs and gives an empty text; repeated rows are treated one by one.
    """
    if min_periods < 3:
        raise ValueError("a run must cover its period three times or more")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.string())])

    def collapse(batches):
        for batch in chunks(batches):
            texts = batch["text"].to_pylist()
            runs, collapsed = _collapse(texts, min_length, min_periods)
            n_words = [len((t or "").encode().split()) for t in texts]
            columns = [batch["doc_id"].cast(pa.int64()), n_words, runs, collapsed]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, n_words long, runs {_RUNS_DDL}, text string")


def run_report(documents: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Per document the number of runs, the longest (ties: the first, then the shortest
    period) with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents, min_length, min_periods)
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("(1000 * _longest.length) div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
