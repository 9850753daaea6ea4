"""Token ids of a corpus as Arrow files of equal-length sequences.

Each file holds record batches with one row per sequence and fixed-size lists of
``length`` values: ``ids``; ``mask``, true where a token stands and false in the
padding after the file's last document; and ``ends``, true at the last token of a
document. ``doc_ids`` lists the documents that end in the sequence. The files are
uncompressed, so a reader that maps one into memory gets any sequence without
copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.common import by_size, written
from pulseboard.llm.tokens import encoder


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file's batches for random access; a local file is mapped, not read."""
    store, path = file_system(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, path: str, kind: np.dtype, length: int, rows: int = 512):
        store, path = file_system(path)
        store.create_dir(path.rpartition("/")[0])
        self.kind, self.length, self.room = kind, length, rows * length
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(kind), length),
            "mask": pa.list_(pa.bool_(), length),
            "ends": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
        })
        self.sink = store.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.held = 0
        self.stops: list[int] = []
        self.doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids.astype(self.kind))
        self.held += len(ids)
        self.stops.append(self.held)
        self.doc_ids.append(doc_id)
        if self.held >= self.room:
            self.flush(self.held // self.length * self.length)

    def flush(self, n: int) -> None:
        """Writes the first ``n`` held places, padded to whole sequences."""
        ids = np.concatenate([*self.ids, np.zeros(max(0, n - self.held), self.kind)])
        stops = np.array(self.stops, dtype=np.int64)
        ended = int(np.searchsorted(stops, n, side="right"))
        ends = np.zeros(n, dtype=bool)
        ends[stops[:ended] - 1] = True
        first = np.searchsorted(stops[:ended], np.arange(0, n + 1, self.length), side="right")
        columns = [
            *(pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids[:n], np.arange(n) < self.held, ends)),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(self.doc_ids[:ended], pa.int64())),
        ]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.ids, self.held = [ids[n:]], max(0, self.held - n)
        self.stops, self.doc_ids = (stops[ended:] - n).tolist(), self.doc_ids[ended:]

    def close(self) -> None:
        if self.held:
            self.flush(-(-self.held // self.length) * self.length)
        self.writer.close()
        self.sink.close()


def write_sequences(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, folder: str, length: int = 2048
) -> DataFrame:
    """Writes the ids of all texts in ascending doc_id order, each with its end id.

    Returns the files as a table: file, part (their order), n_docs, n_tokens and start,
    the number of ids in all files before. A task that runs twice writes two files, of
    which only one is in the table. A null text is an empty one and gives the end id
    alone. Rows that share an id follow each other, ordered by text; null ids come
    first. An empty table gives no files.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, n_docs, n_tokens = encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        kind = np.min_scalar_type(max(encode.tokenizer.get_vocab_size() - 1, end_id))
        file, out = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow", None
        for batch in batches:
            texts, doc_ids = batch["text"].tolist(), [doc_id and int(doc_id) for doc_id in batch["doc_id"]]
            for some in by_size(texts):
                for doc_id, ids in zip(doc_ids[some], encode(texts[some]), strict=True):
                    out = out or SequenceWriter(file, kind, length)
                    ids = np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id))
                    out.add(doc_id, ids)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
        if out:
            out.close()
            yield pd.DataFrame({"file": [file], "part": [part], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.col("doc_id").cast("string"), "text")  # text keeps ids whole beside a null
    )
    files = written(spark, ordered.mapInPandas(write, "file string, part int, n_docs long, n_tokens long"), "sequence-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in the files: doc_id, start, n_tokens and the CRC-32 of their ids.

    start counts the ids of all documents before; the checksum is over unsigned 32-bit
    little-endian ids.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, start in (row for batch in batches for row in zip(batch["file"], batch["start"], strict=True)):
            reader, open_ids = open_sequences(file), b""
            for i in range(reader.num_record_batches):
                batch, rows = reader.get_batch(i), []
                ids = batch["ids"].flatten().to_numpy().astype("<u4")
                held = int(np.count_nonzero(batch["mask"].flatten().to_numpy(zero_copy_only=False)))
                stops = np.flatnonzero(batch["ends"].flatten().to_numpy(zero_copy_only=False)) + 1
                at = 0
                for doc_id, stop in zip(batch["doc_ids"].flatten().to_pylist(), stops.tolist(), strict=True):
                    own = open_ids + ids[at:stop].tobytes()
                    rows.append((doc_id, start, len(own) // 4, zlib.crc32(own)))
                    start, at, open_ids = start + len(own) // 4, stop, b""
                open_ids += ids[at:held].tobytes()
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"], dtype=object)
                yield out.astype("Int64")

    one_each = files.select("file", "start").repartition(max(1, files.count()))
    return one_each.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
