"""Removing passages that repeat text from earlier in the corpus.

Seed and extend: every window of WINDOW words has a seed, the word sequence with
the smallest hash in it (winnowing), so equal windows share it at the same place.
Documents are joined on their seeds. The words around a seed that have it in all
their windows form its surroundings. Occurrences with equal surroundings match as
a whole; the others are compared window by window, which extends each match to the
left and right as far as it goes. Overlapping windows add up to maximal repeats.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .stored import stored
from .tokens import chunks
from .words import Grams, word_hashes

#: Words in a seed. Shorter seeds are fewer, longer ones meet less often by chance.
SEED = 6

# A place in a document is one number that sorts by start: some bits of the
# text's checksum, which keep rows apart that repeat a doc_id with another text,
# the first window, and how many windows follow it (fewer than 2 ** _FOLLOW).
_FOLLOW, _START = 6, 38


def _mark(text: bytes) -> int:
    return (zlib.crc32(text) & 0x3FFFF) << (_START + _FOLLOW)


def _seeds(grams: Grams, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seed hash of each run of windows that share one, and the first and the
    last window of the run."""
    values, width = grams.all(SEED), window - SEED + 1
    windows = grams.n - window + 1
    if windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        covered += step
    ends = np.append(np.flatnonzero(np.diff(at)), windows - 1)
    starts = np.append(0, ends[:-1] + 1)
    return values[at[starts]], starts, ends


def _occurrences(window: int):
    schema = pa.schema([(c, pa.int64()) for c in ("seed", "around", "doc_id", "place")])

    def occurrences(batches):
        for batch in chunks(batches):
            columns = [[], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if doc_id is None or not text:
                    continue
                raw = text.encode()
                grams = Grams(word_hashes(raw))
                seeds, starts, ends = _seeds(grams, window)
                columns[0].append(seeds.view(np.int64))
                columns[1].append(grams.between(starts, ends + window).view(np.int64))
                columns[2].append(np.full(len(seeds), doc_id))
                columns[3].append(_mark(raw) + (starts << _FOLLOW) + ends - starts)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], schema=schema)

    return occurrences


def _windows(window: int):
    """The windows of the given places of each document, by their hash."""
    schema = pa.schema([(c, pa.int64()) for c in ("words", "doc_id", "place")])

    def windows(batches):
        for batch in chunks(batches):
            columns = [[], [], []]
            for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
                if not places or not text:
                    continue
                raw = text.encode()
                starts, follow = _own(raw, places)
                first = np.repeat(starts, follow + 1)
                at = first + np.arange(len(first)) - np.repeat(np.cumsum(follow + 1) - follow - 1, follow + 1)
                columns[0].append(Grams(word_hashes(raw)).between(at, at + window).view(np.int64))
                columns[1].append(np.full(len(at), doc_id))
                columns[2].append(_mark(raw) + (at << _FOLLOW))
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], schema=schema)

    return windows


def _own(raw: bytes, places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of following ones of the places that are this text's."""
    places = np.array(places, np.int64)
    bits = _START + _FOLLOW
    places = places[places >> bits == _mark(raw) >> bits] & ((1 << bits) - 1)
    return places >> _FOLLOW, places & ((1 << _FOLLOW) - 1)


def _later(found: DataFrame, keys: list[str]) -> DataFrame:
    """The occurrences of each key that have an earlier one."""
    at = F.struct("doc_id", "place")
    first = found.groupBy(*keys).agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first < last").drop("last")
    return found.join(first, keys).filter(at > F.col("first")).select("doc_id", "place")


def repeated_windows(documents: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id`` and ``places`` of the windows whose words also start earlier: in a
    document with a smaller doc_id, or further up in the same one."""
    documents = documents.select("doc_id", "text")
    found = documents.mapInArrow(_occurrences(window), "seed long, around long, doc_id long, place long")
    shared = found.groupBy("seed").count().filter("count > 1").select("seed")
    met = stored(found.join(shared, "seed"))
    # The first of equal surroundings stands for all of them where others differ.
    kinds = met.groupBy("seed", "around").agg(F.min(F.struct("doc_id", "place")).alias("at"))
    several = kinds.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed")
    open_places = kinds.join(several, "seed").select("at.*").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    # Not materialized: the caller joins the texts on doc_id too and shares this shuffle of them.
    windows = documents.join(open_places, "doc_id", "left").mapInArrow(_windows(window), "words long, doc_id long, place long")
    later = _later(met, ["seed", "around"]).union(_later(windows, ["words"]))
    return later.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def without_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words not
    covered by a repeated window, joined by one space.

    A null text has no words. Texts shorter than a window stay whole, as do rows with
    a null doc_id, which are compared with none. Rows repeating doc_id and text
    count as one document.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def cut(batches):
        for batch in chunks(batches, 64):
            rows = []
            for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
                raw = (text or "").encode()
                words = raw.split()
                kept = words
                if places:
                    starts, follow = _own(raw, places)
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + follow + window, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (
        documents.select("doc_id", "text")
        .join(repeated_windows(documents, window), "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses, and a digest of those it keeps."""
    cut = without_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
