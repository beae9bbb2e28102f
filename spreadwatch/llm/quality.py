"""Quality rules for documents, with repetition measured by suffix arrays.

A text's suffixes, sorted by their words, put repeated passages side by side; the
words that neighbours have in common (longest common prefixes) give the longest
repeat starting at every word. Texts that repeat too much of themselves, or one
very long passage, go.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .tokens import chunks
from .words import word_hashes

SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """What a kept document may have at most, or must have at least."""

    min_words: int = 50
    #: Percentage of words in 3-word sequences that the text has twice or more.
    max_repeat_percent: int = 50
    #: Words of a repeat that counts for the two rules below.
    passage_words: int = 10
    #: Share of the words covered by such repeats, their first occurrence included.
    max_covered: float = 0.35
    #: Words of the longest repeat, as a share of the text.
    max_longest: float = 0.25


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each word of a text, given as hashes, the length of the longest sequence
    from there that starts at another word as well.

    The suffix array comes from prefix doubling: ranks by the first 1, 2, 4... words
    until all differ. The same ranks give the common prefix of two neighbours.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.full(2 * n + 1, -1)
    rank[:n] = np.unique(words, return_inverse=True)[1]
    levels, step = [rank], 1
    while rank[:n].max() < n - 1:
        pair = (rank[:n] + 1) * (n + 1) + rank[step : n + step] + 1
        order = np.argsort(pair, kind="stable")
        ordered, rank = pair[order], np.full(2 * n + 1, -1)
        rank[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        levels.append(rank)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    common = np.zeros(n + 1, np.int64)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][a] == levels[level][b]) << level
        common[1:-1] += same
        a += same
        b += same
    out = np.empty(n, np.int64)
    out[suffixes] = np.maximum(common[:-1], common[1:])
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """How many of n words lie in the union of the spans."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(edge[:n])))


def measure(text: str | None, limits: Limits = Limits()) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the share of
    words in repeated passages, the longest repeat in words, base_failed, kept."""
    text = text or ""
    words = word_hashes(text.encode())
    n, repeats = len(words), longest_repeats(words)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    window = np.flatnonzero(repeats >= 3)
    passages = np.flatnonzero(repeats >= limits.passage_words)
    n_repeat = covered(window, np.full(len(window), 3), n)
    share, longest = covered(passages, repeats[passages], n) / max(n, 1), int(repeats.max(initial=0))
    failed = n < limits.min_words or 100 * n_repeat > limits.max_repeat_percent * n
    too_long = longest >= limits.passage_words and longest > limits.max_longest * n
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat,
        share,
        longest,
        failed,
        not (failed or share > limits.max_covered or too_long),
    )


MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "repeated_share": "double",
    "longest_repeat": "long",
    "base_failed": "boolean",
    "kept": "boolean",
}


def quality_measures(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``doc_id`` and the measures of every row's whole text. A null or empty text has no
    words and fails; repeated rows are measured alike."""
    types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

    def rows(batches):
        for batch in chunks(batches):
            found = zip(*(measure(t, limits) for t in batch["text"].to_pylist()))
            columns = [pa.array(c, types[t]) for c, t in zip(found, MEASURES.values())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *MEASURES])

    schema = ", ".join(["doc_id long", *(f"{k} {t}" for k, t in MEASURES.items())])
    return documents.select("doc_id", "text").mapInArrow(rows, schema)


def keep_good(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``documents`` whose text passes all rules, with all columns."""

    @F.pandas_udf("boolean")
    def passes(text: pd.Series) -> pd.Series:
        return pd.Series([measure(t, limits)[-1] for t in text], dtype=bool)

    return documents.filter(passes("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures and the verdict for every document."""
    return quality_measures(spark.read.parquet(table_path(tables_dir, "documents")))
