"""Byte-level BPE token ids of whole texts, and the texts' bytes back from them.

The tiktoken library encodes with ranks from a local file. A text is first cut where a
character other than white space meets white space: no match of the split pattern spans
such a place or looks across it, so every part has the same ids wherever it stands. Parts
repeat, and a worker remembers the ids of those it has met. Text of any length thus
passes, also where the library's own matching gives up (millions of blanks in a row).
"""

from __future__ import annotations

import base64
import re
from array import array
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .tokens import chunks, tokenizer_path

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters with the Unicode property White_Space, which is what the pattern's \s means.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
LEADING = re.compile(f"[{WHITE_SPACE}]*")
#: Parts that a worker remembers; beyond that it forgets the half met last.
REMEMBERED_PARTS = 500_000
#: Characters of the longest part that is remembered.
LONGEST_REMEMBERED = 50
#: Ids decoded in one call.
DECODED_AT_ONCE = 100_000


class ByteEncoder:
    """Encodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = lambda pattern: tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._matches, self._one_match = encoding(PATTERN), encoding(r"[\s\S]+")
        self._ids: dict[str, bytes] = {}

    def _encode_part(self, part: str) -> bytes:
        # White space before a word is one match, but for its last character.
        white = LEADING.match(part).end()
        alone = white if white == len(part) else max(white - 1, 0)
        ids = array("I", self._one_match.encode_ordinary(part[:alone])) if alone else array("I")
        ids.extend(self._matches.encode_ordinary(part[alone:]))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it are ordinary text."""
        parts = PART.findall(text)
        known = self._ids
        new = set(filterfalse(known.__contains__, parts))
        if len(known) + len(new) > REMEMBERED_PARTS:
            known = self._ids = dict(islice(known.items(), REMEMBERED_PARTS // 2))
            new = set(filterfalse(known.__contains__, parts))
        long = [p for p in new if len(p) > LONGEST_REMEMBERED]
        known.update((p, self._encode_part(p)) for p in new)
        ids = b"".join(map(known.__getitem__, parts))
        for part in long:
            del known[part]
        return np.frombuffer(ids, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, whether or not they form characters."""
        blocks = range(0, len(ids), DECODED_AT_ONCE)
        return b"".join(self._matches.decode_bytes(ids[k : k + DECODED_AT_ONCE].tolist()) for k in blocks)


_encoders: dict[str, ByteEncoder] = {}


def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a rank file, loaded once per process."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``documents`` by the ranks in ``path``.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null text has no ids, like
    an empty one; repeated rows are encoded one by one.
    """

    def encode(batches):
        for batch in chunks(batches):
            ids = [byte_encoder(path).encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), lists], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with ``decoded``, the bytes of the ids; null ids have none."""

    def decode(batches):
        for batch in chunks(batches):
            lists = batch["token_ids"]
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [byte_encoder(path).decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"]
            )

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, decoded binary")


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its ids, and digests of the ids and of what they decode to."""
    path = tokenizer_path(name="byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
