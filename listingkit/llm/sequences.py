"""Token ids as Arrow files of equal-length sequences.

Documents are laid end to end in ascending doc_id order and cut into rows of
fixed-size lists: the ids, a mask that is false on padding, and the ends of
documents.  Any row of any file can be read in place from a memory map.  Each
file covers a range of doc_ids, and a file beside it names its documents.

A task writes under a name of its own, and the manifest lists the files of
the tasks that succeeded, so a task that ran twice leaves no doubt.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingkit.llm.common import read_table, ship_package
from listingkit.llm.tokens import default_tokenizer, document_ids
from listingkit.plans.storage import new_location

SEQUENCE_LENGTH = 1024
# Sequences in a record batch: 2 MB of ids.
BATCH_SEQUENCES = 1024


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    if "://" not in path and path.startswith("file:"):
        path = path.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(path)


def _schema(length: int) -> pa.Schema:
    return pa.schema([(name, pa.list_(kind, length)) for name, kind in (("ids", pa.uint16()), ("mask", pa.bool_()), ("ends", pa.bool_()))])


class _SequenceWriter:
    """Cuts a run of ids into sequences; only one batch of them is held."""

    def __init__(self, sink, length: int):
        self.length, self.schema = length, _schema(length)
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= self.length * BATCH_SEQUENCES:
            self._write(self.n_held // self.length * self.length)

    def _write(self, n: int) -> None:
        """The first ``n`` ids held, padded to whole sequences."""
        ids = np.concatenate(self.held)
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum([len(x) for x in self.held]) - 1] = True
        if self.n_held > n:
            ends[-1] = True
        now, rest = ids[:n], ids[n:]
        size = -(-n // self.length) * self.length
        columns = [np.zeros(size, now.dtype), np.arange(size) < n, np.zeros(size, bool)]
        columns[0][:n], columns[2][:n] = now, ends[:n]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))
        self.held, self.n_held = ([rest] if len(rest) else []), len(rest)

    def close(self) -> None:
        if self.n_held:
            self._write(self.n_held)
        self.writer.close()


def write_sequences(documents: DataFrame, folder: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> None:
    """Write the ids of every whole text (NULL: empty), each followed by the end id, under ``folder``.

    ``folder`` is any place that Spark and Arrow both write to and that the
    whole cluster sees.  An empty table gives a manifest without files.
    """
    ship_package(documents.sparkSession)
    ordered = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (batch := next(batches, None)) is None:
            return
        fs, base = _file_system(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        total = 0
        documents_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        with (
            fs.open_output_stream(f"{base}/{name}.arrow") as sink,
            fs.open_output_stream(f"{base}/{name}.documents.arrow") as beside,
            pa.ipc.new_stream(beside, documents_schema) as index,
        ):
            writer = _SequenceWriter(sink, length)
            while batch is not None:
                sizes = []
                for text in batch["text"]:
                    ids = document_ids(text.as_py() or b"", tokenizer_file)
                    writer.add(ids)
                    sizes.append(len(ids))
                index.write_batch(pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64())], schema=documents_schema))
                total += sum(sizes)
                batch = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "n_tokens": [total]})

    fs, base = _file_system(folder)
    fs.create_dir(base, recursive=True)
    ordered.mapInArrow(write, "file string, n_tokens long").write.parquet(f"{folder}/manifest")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """An Arrow file of sequences; local ones are mapped, not read."""
    fs, base = _file_system(path)
    return pa.ipc.open_file(pa.memory_map(base) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(base))


def _document_tokens(path: str) -> Iterator[tuple[int, int]]:
    """(number, crc32 as 32-bit ids) of each document's ids, in the file's order."""
    reader = open_sequences(path)
    size = check = 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids, mask, ends = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in range(3))
        ids = ids[: int(mask.sum())].astype("<u4")
        at = 0
        for end in (np.flatnonzero(ends) + 1).tolist():
            yield size + end - at, crc32(ids[at:end], check)
            at, size, check = end, 0, 0
        size, check = size + len(ids) - at, crc32(ids[at:], check)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone."""
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/manifest")
    tasks = max(files.count(), 1)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                fs, base = _file_system(f"{folder}/{name}.documents.arrow")
                found = _document_tokens(f"{folder}/{name}.arrow")
                with fs.open_input_stream(base) as beside:
                    for part in pa.ipc.open_stream(beside):
                        size, check = np.array([next(found) for _ in range(part.num_rows)], np.int64).reshape(-1, 2).T
                        starts = start + np.cumsum(size) - size
                        start += int(size.sum())
                        yield pa.RecordBatch.from_arrays(
                            [part["doc_id"], pa.array(starts), pa.array(size), pa.array(check)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                        )

    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as sequences to the shared folder and list the documents found in the files."""
    folder = new_location(spark, "token-sequences")
    write_sequences(read_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return read_documents(spark, folder)
