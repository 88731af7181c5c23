"""Token ids in Arrow files of equal-length sequences, readable at random.

The texts are encoded in ascending id order. Each task writes one file in the
Arrow IPC file format; its batches hold two fixed-size lists, ``input_ids`` and
``mask``, so sequence ``i`` is a slice of one buffer and a memory-mapped file is
read without a copy. The last sequence of a file is padded with zeros where its
mask is false. An index, written by Spark beside the files, tells for each
document its file, the position of its first id there and how many it has.

A task that is run again writes under a new name, and only the names of
committed tasks reach the index, so lost executors leave no wrong rows.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.token_ids import MANY_WORDS, word_encoder
from bazaarlens.session import stage

#: Sequences in one Arrow batch: a random read maps at most one batch.
SEQUENCES_PER_BATCH = 256


def open_folder(uri: str):
    """The Arrow file system of a shared folder and the folder's path in it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Cuts a run of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, vocabulary: int):
        self.schema = file_schema(length, vocabulary)
        self.length, self.pending, self.written = length, bytearray(), 0
        self.dtype = self.schema.field(0).type.value_type.to_pandas_dtype()
        self.writer = pa.ipc.new_file(sink, self.schema)

    def append(self, ids: bytes) -> None:
        """Adds ids given as little-endian unsigned 32-bit integers."""
        self.pending += ids
        self.written += len(ids) // 4
        size = 4 * self.length * SEQUENCES_PER_BATCH
        while len(self.pending) >= size:
            self._write(bytes(self.pending[:size]))
            del self.pending[:size]

    def _write(self, data: bytes) -> None:
        import numpy as np

        ids = np.frombuffer(data, "<u4")
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[:len(ids)] = ids
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))]
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns],
            schema=self.schema))

    def close(self) -> None:
        if self.pending:
            self._write(bytes(self.pending))
        self.writer.close()


class SequenceFile:
    """Random access to the sequences and ids of one file."""

    def __init__(self, filesystem, path: str):
        local = type(filesystem).__name__ == "LocalFileSystem"
        self.source = pa.memory_map(path) if local else filesystem.open_input_file(path)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("input_ids").type.list_size

    def sequence(self, i: int):
        """Sequence ``i``: its ids (a view of the file's bytes, not a copy) and its mask."""
        batch = self.reader.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        return (batch.column(0)[row].values.to_numpy(zero_copy_only=True),
                batch.column(1)[row].values)

    def ids(self, start: int, count: int) -> bytes:
        """``count`` ids from position ``start``, as little-endian unsigned 32-bit integers."""
        size, parts = self.length * SEQUENCES_PER_BATCH, []
        while count:
            flat = self.reader.get_batch(start // size).column(0).flatten()
            part = flat.slice(start % size, count).to_numpy(zero_copy_only=True)
            parts.append(part.astype("<u4").tobytes())
            start, count = start + len(part), count - len(part)
        return b"".join(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, length: int = 2048) -> DataFrame:
    """Write the ids of every text to ``folder``/sequences and return the index.

    ``tokenizer`` is the text of a tokenizer file. ``end_id`` follows each
    document's ids; a null or empty text has that id alone. Rows with equal ids
    are all kept. The index (stored in ``folder``/index) has ``id_col``, ``start``
    (ids of all documents before it), ``n_tokens``, ``file`` and ``file_start``. An
    empty table gives an empty index. Other columns of ``docs`` are not read.
    """
    vocabulary = max([*json.loads(tokenizer)["model"]["vocab"].values(), end_id]) + 1
    end = end_id.to_bytes(4, "little")

    def write(batches):
        task = TaskContext.get()
        name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}.arrow"
        encoder, out, sink = word_encoder(tokenizer, MANY_WORDS), None, None
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                if out is None:
                    filesystem, path = open_folder(f"{folder}/sequences")
                    filesystem.create_dir(path, recursive=True)
                    sink = filesystem.open_output_stream(f"{path}/{name}")
                    out = SequenceWriter(sink, length, vocabulary)
                before = out.written
                out.append(encoder.encode(text.as_py()) + end)
                rows.append((key.as_py(), name, before, out.written - before))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4,
                                                (pa.int64(), pa.string(), pa.int64(), pa.int64()),
                                                strict=True)],
                names=["key", "file", "file_start", "n_tokens"])
        if out is not None:
            out.close()
            sink.close()

    texts = docs.select(F.col(id_col).cast("long").alias("key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    index = stage(texts.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        write, "key long, file string, file_start long, n_tokens long"), f"{folder}/index")
    # One row for each file: as many as there were tasks, not documents.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    return index.join(files, "file").select(
        F.col("key").alias(id_col), (F.col("ids_before") + F.col("file_start")).alias("start"),
        "n_tokens", "file", "file_start")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The index with each document's ids read from the files, as a binary column ``ids``."""
    columns = index.columns

    def read(batches):
        filesystem, path = open_folder(f"{folder}/sequences")
        name, opened = None, None
        for batch in batches:
            ids = []
            for file, start, count in zip(*(batch.column(c).to_pylist() for c in
                                            ("file", "file_start", "n_tokens")), strict=True):
                if file != name:
                    name, opened = file, SequenceFile(filesystem, f"{path}/{file}")
                ids.append(opened.ids(start, count))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             names=[*columns, "ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{schema}, ids binary")
