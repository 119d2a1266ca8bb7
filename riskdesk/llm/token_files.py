"""Token files: equal-length sequences with masks as Arrow record batches.

A part file is an Arrow IPC file. Each row holds ``length`` token ids and as many
mask bits in fixed-size lists; every batch but the last has BATCH_ROWS rows, so row i
is found without a search and, on a memory-mapped file, without copying. Documents
follow each other without gaps; only the last row of a part is padded, with mask
bits off. A second Arrow file beside it lists the documents' ids and positions.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskdesk.llm.common import python_ready
from riskdesk.llm.tokens import encoder

BATCH_ROWS = 256
LENGTH = 2048


def _open(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


class PartWriter:
    """Writes one part; documents come in order."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        system, name = _open(path)
        self.length, self.id_type = length, id_type
        self.rows = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.docs = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.files = [system.open_output_stream(name + end) for end in (".arrow", ".docs.arrow")]
        self.out = pa.ipc.new_file(self.files[0], self.rows)
        self.docs_out = pa.ipc.new_file(self.files[1], self.docs)
        self.buffer, self.held, self.total, self.index = [], 0, 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.index.append((doc_id, self.total, len(ids)))
        self.buffer.append(ids.astype(self.id_type.to_pandas_dtype()))
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BATCH_ROWS * self.length:
            self._flush(False)
        if len(self.index) >= 65_536:
            self._flush_index()

    def _flush(self, last: bool) -> None:
        flat, size = np.concatenate([*self.buffer, np.empty(0, self.id_type.to_pandas_dtype())]), BATCH_ROWS * self.length
        while len(flat) >= size or last and len(flat):
            block, flat = flat[:size], flat[size:]
            padding = -len(block) % self.length
            ids = np.concatenate([block, np.zeros(padding, block.dtype)])
            mask = np.arange(len(ids)) < len(block)
            self.out.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.rows))
        self.buffer, self.held = [flat], len(flat)

    def _flush_index(self) -> None:
        self.docs_out.write_batch(pa.record_batch([pa.array(x) for x in zip(*self.index)], schema=self.docs))
        self.index = []

    def close(self) -> None:
        self._flush(True)
        if self.index:
            self._flush_index()
        for x in (self.out, self.docs_out, *self.files):
            x.close()


class PartReader:
    """Random access to the sequences, masks and documents of one part."""

    def __init__(self, path: str):
        from pyarrow import fs

        system, name = _open(path)
        opened = pa.memory_map if isinstance(system, fs.LocalFileSystem) else system.open_input_file
        self.file, self.docs_file = pa.ipc.open_file(opened(name + ".arrow")), pa.ipc.open_file(opened(name + ".docs.arrow"))
        self.length = self.file.schema.field("ids").type.list_size
        self.current: tuple[int, np.ndarray] = (-1, np.empty(0))

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch = self.file.get_batch(row // BATCH_ROWS)
        ids, mask = (batch.column(i)[row % BATCH_ROWS].values for i in range(2))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def _batch_ids(self, number: int) -> np.ndarray:
        if self.current[0] != number:
            self.current = (number, self.file.get_batch(number).column(0).flatten().to_numpy())
        return self.current[1]

    def ids(self, start: int, count: int) -> np.ndarray:
        """Token ids of a stretch of the part, across sequence borders."""
        size, found, end = BATCH_ROWS * self.length, [], start + count
        while start < end:
            number, offset = divmod(start, size)
            found.append(self._batch_ids(number)[offset:offset + end - start])
            start += len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate(found or [np.empty(0, np.uint32)])

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """(doc_id, start, n_tokens) in file order."""
        for i in range(self.docs_file.num_record_batches):
            yield from zip(*(c.to_pylist() for c in self.docs_file.get_batch(i).columns))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Encode all documents into part files in ascending doc_id order.

    folder must be shared by all executors. Returns one row per part: (part, path, offset, n_tokens), where
    offset counts the ids of all parts before it. Every attempt of a task writes files of its own and
    only those of the attempt that Spark accepted are listed, so a lost executor leaves no half-written part.

    Each document is followed by end_id. Null texts count as empty. Rows that repeat a doc_id are
    written one after the other, ordered by text; null ids come first. Other columns are ignored.
    An empty table gives no parts.
    """
    python_ready()
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, writer, path = encoder(tokenizer), None, f"{folder}/part-{uuid.uuid4().hex}"
        end = np.array([end_id], dtype="<u4")
        id_type = pa.uint16() if max(encode.vocabulary_size, end_id + 1) <= 65_536 else pa.uint32()
        for batch in batches:
            writer = writer or PartWriter(path, length, id_type)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1))):
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [writer.total]})

    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts, offset = [], 0
    for part in sorted(ordered.mapInArrow(write, "part long, path string, n_tokens long").collect()):
        parts.append((part.part, part.path, offset, part.n_tokens))
        offset += part.n_tokens
    return spark.createDataFrame(parts, "part long, path string, offset long, n_tokens long")


def read_documents(parts: DataFrame) -> DataFrame:
    """One row per document of the listed part files: its position among all ids and a checksum of its own.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    python_ready()
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("offset").to_pylist()):
                part, rows = PartReader(path), []
                for doc_id, start, count in part.documents():
                    rows.append((doc_id, offset + start, count, zlib.crc32(part.ids(start, count).astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], columns)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], columns)

    return (parts.repartition(max(1, parts.count()), "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def round_trip(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the documents' tokens and describe each document from the files."""
    return read_documents(write_tokens(docs, folder, tokenizer, end_id))
