"""Token ids as Arrow files of equal-length sequences.

A file in the Arrow file format holds record batches of BATCH_SEQUENCES rows
(the last may hold fewer):

- ``input_ids``: fixed-size list of unsigned 16- or 32-bit ids, whichever the
  vocabulary needs;
- ``mask``: fixed-size list of booleans, false for the padding that ends a file;
- ``documents``: the documents that begin in the sequence, with their offset.

Ids run on from sequence to sequence, so a document may span several. As every
sequence has the same length, number i lies in batch i // BATCH_SEQUENCES at a
known place and is read without copying or scanning.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir
from ..sources.files import qualified
from ..sources.tables import table_path
from .tokens import chunks, encoder, tokenizer_path

BATCH_SEQUENCES = 256

MANIFEST = "file string, part int, n_documents long, n_tokens long"
DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())]))


def _open(path: str):
    """The file system and the path in it of a local path or a URI."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)


def _fixed(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


class SequenceWriter:
    """Writes the ids of one document after another to one file."""

    def __init__(self, path: str, length: int, dtype: str):
        filesystem, inner = _open(path)
        filesystem.create_dir(os.path.dirname(inner), recursive=True)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema(
            [
                ("input_ids", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
                ("mask", pa.list_(pa.bool_(), length)),
                ("documents", DOCUMENTS),
            ]
        )
        self._sink = filesystem.open_output_stream(inner)
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._ids: list[np.ndarray] = []
        self._starts: list[tuple[int | None, int]] = []
        self._held = self.n_tokens = self.n_documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._starts.append((doc_id, self._held))
        self._ids.append(ids.astype(self.dtype))
        self._held += len(ids)
        self.n_tokens += len(ids)
        self.n_documents += 1
        if self._held >= 4 * BATCH_SEQUENCES * self.length:
            self._write(self._held // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        """Write the first sequences of what is held, padded if it ends earlier."""
        flat, size = np.concatenate(self._ids), sequences * self.length
        ids = np.zeros(size, self.dtype)
        ids[: len(flat)] = flat[:size]
        begun = [s for s in self._starts if s[1] < size]
        rows = np.array([at for _, at in begun], np.int64)
        documents = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(rows, np.arange(sequences + 1) * self.length), pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array([d for d, _ in begun], pa.int64()), pa.array(rows % self.length, pa.int32())], ["doc_id", "offset"]
            ),
        )
        columns = [_fixed(ids, self.length), _fixed(np.arange(size) < len(flat), self.length), documents]
        self._file.write_table(pa.Table.from_arrays(columns, schema=self.schema), max_chunksize=BATCH_SEQUENCES)
        self._ids = [flat[size:]]
        self._starts = [(d, at - size) for d, at in self._starts[len(begun) :]]
        self._held = len(self._ids[0])

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self.length))
        self._file.close()
        self._sink.close()


class SequenceFile:
    """Random access to the sequences of one file; a local file is mapped into
    memory, so ``ids`` is a view of it."""

    def __init__(self, path: str):
        from pyarrow.fs import LocalFileSystem

        filesystem, inner = _open(path)
        local = isinstance(filesystem, LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(inner) if local else filesystem.open_input_file(inner))
        self.n_batches = self._file.num_record_batches

    def ids(self, i: int) -> np.ndarray:
        """Sequence number ``i``, padding included."""
        rows = self._file.get_batch(i // BATCH_SEQUENCES)["input_ids"]
        length = rows.type.list_size
        return rows.flatten().to_numpy()[i % BATCH_SEQUENCES * length :][:length]

    def mask(self, i: int) -> np.ndarray:
        """True for each id of sequence ``i`` that is not padding."""
        return np.array(self._file.get_batch(i // BATCH_SEQUENCES)["mask"][i % BATCH_SEQUENCES].as_py())

    def documents(self):
        """Each document's id, start in the file and token ids, in order."""
        held, last, base = np.zeros(0, np.uint16), None, 0
        for k in range(self.n_batches):
            batch = self._file.get_batch(k)
            flat = batch["input_ids"].flatten().to_numpy()
            flat = flat[: batch["mask"].flatten().true_count]
            begun, length = batch["documents"], batch["input_ids"].type.list_size
            row = np.repeat(np.arange(len(batch)), np.diff(begun.offsets.to_numpy()))
            starts = row * length + begun.flatten().field("offset").to_numpy()
            at = 0
            for doc_id, start in zip(begun.flatten().field("doc_id").to_pylist(), starts.tolist()):
                if last is not None:
                    yield *last, np.concatenate([held, flat[at:start]])
                held, last, at = held[:0], (doc_id, base + start), start
            held = np.concatenate([held, flat[at:]])
            base += len(flat)
        if last is not None:
            yield *last, held


def write_sequences(documents: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts, each followed by ``end_id``, into files below
    ``folder`` in ascending ``doc_id`` order (null first, equal ones in the order of
    their texts) and return the manifest: file, its place in the order, documents, tokens.

    A null or empty text has the end id alone; an empty table makes no file. Every
    attempt at a task writes a file of its own and the manifest names those of
    the attempts that succeeded, so lost executors leave no half-written file
    to readers. ``folder`` must be one that all executors reach; without a scheme it
    lies in the session's default file system.
    """
    folder = qualified(documents.sparkSession, folder)

    def write(batches):
        from pyspark import TaskContext

        encode, writer, part = encoder(tokenizer), None, TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in chunks(batches):
            writer = writer or SequenceWriter(path, length, "uint16" if encode.n_ids <= 1 << 16 else "uint32")
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"].to_pylist())):
                writer.add(doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": path, "part": part, "n_documents": writer.n_documents, "n_tokens": writer.n_tokens}],
                pa.schema([("file", pa.string()), ("part", pa.int32()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]),
            )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return cut_lineage(ordered.mapInArrow(write, MANIFEST))


def read_documents(manifest: DataFrame) -> DataFrame:
    """The documents in the files of a manifest: doc_id, start (ids of all
    documents before it) and token_ids as little-endian unsigned 32-bit ids."""

    def read(batches):
        for batch in batches:
            for path, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                rows, size = [], 0
                for doc_id, start, ids in SequenceFile(path).documents():
                    rows.append((doc_id, before + start, ids.astype("<u4").tobytes()))
                    size += len(ids)
                    if size > 1 << 20:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # A stated number, or adaptive execution would give all names, being few, to one task.
    spread = files.select("file", "before").repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, token_ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "token_ids"])


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents as sequence files, read them back, and return where each
    document lies with a checksum of its ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    manifest = write_sequences(documents, folder or work_dir(spark, "sequences"), tokenizer or tokenizer_path())
    return read_documents(manifest).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
