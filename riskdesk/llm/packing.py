"""Order-preserving packing of tokenized documents into sequences.

Documents are laid end to end in their order. Dynamic programming then chooses
where sequences end: preferably between documents, else between sentences, so
that padding and the penalties for cutting documents are least in total.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskdesk.llm.common import python_ready
from riskdesk.llm.tokens import Encoder, encoder

CAPACITY = 1024
END_ID = 0
#: Costs, in padding tokens, of ending a sequence between sentences or inside one, and of a sequence as such.
SENTENCE_COST = 4.0
INSIDE_COST = 64.0
SEQUENCE_COST = 8.0
#: A sequence may also end inside a sentence at multiples of this many tokens.
FORCED_STEP = 256
#: Tokens whose cuts are chosen together. The last sequence of a block moves on to the next.
BLOCK_TOKENS = 1 << 20


def choose_ends(ends: np.ndarray, costs: np.ndarray, capacity: int = CAPACITY) -> list[int]:
    """Cheapest increasing selection of the candidate ends, the last one included.

    ends are ascending positions above 0, at most capacity apart. A sequence is padded
    to capacity unless its length is a power of two. Padding grows evenly as the start
    moves back, so the best start within reach is the head of a monotone queue; starts
    at a power of two before the end are compared besides.
    """
    position = np.concatenate([[0], ends])
    exact_to, exact_from = [], []
    size = 1
    while size < capacity:
        before = np.searchsorted(position, position - size)
        hit = np.flatnonzero((position >= size) & (position[before] == position - size))
        exact_to.append(hit)
        exact_from.append(before[hit])
        size *= 2
    to, source = np.concatenate(exact_to or [[]]), np.concatenate(exact_from or [[]])
    order = np.argsort(to, kind="stable")
    to, source = to[order].tolist() + [-1], source[order].tolist()
    at, fixed = position.tolist(), [0.0, *costs.tolist()]

    total, reach, came_from = [0.0], [0.0], [0]
    queue, head, exact = [], 0, 0
    for j in range(1, len(at)):
        here, last = at[j], reach[j - 1]
        while len(queue) > head and reach[queue[-1]] >= last:
            queue.pop()
        queue.append(j - 1)
        while at[queue[head]] < here - capacity:
            head += 1
        start = queue[head]
        best = reach[start] + capacity - here
        while to[exact] == j:
            if total[source[exact]] < best:
                start, best = source[exact], total[source[exact]]
            exact += 1
        best += fixed[j]
        total.append(best)
        reach.append(best + here)
        came_from.append(start)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = came_from[j]
    return chosen[::-1]


def sentence_tables(encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """For every token id: whether it can end a sentence, and whether it starts with white space."""
    texts = [encode.tokenizer.decode([i], skip_special_tokens=False) for i in range(encode.vocabulary_size)]
    return (np.array([t[-1:] in (".", "!", "?", "\n", "。", "！", "？") for t in texts]),
            np.array([t[:1].isspace() for t in texts]))


def pack_block(flat: np.ndarray, doc_ends: np.ndarray, tables: tuple[np.ndarray, np.ndarray], capacity: int) -> list[int]:
    """Where the sequences over a block of documents end."""
    last, first = tables
    sentences = np.flatnonzero(last[flat[:-1]] & first[flat[1:]]) + 1
    forced = np.arange(1, len(flat) // FORCED_STEP + 1) * FORCED_STEP if capacity >= FORCED_STEP else np.arange(1, len(flat) + 1)
    cost = np.full(len(flat) + 1, np.inf, dtype=np.float32)
    cost[forced] = INSIDE_COST
    cost[sentences] = SENTENCE_COST
    cost[doc_ends] = 0
    ends = np.flatnonzero(np.isfinite(cost))
    return choose_ends(ends, cost[ends] + SEQUENCE_COST, capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most capacity tokens.

    Columns: doc_id; start, the document's ids before the piece; length; ids_crc32, the CRC-32 of the
    piece's ids as little-endian unsigned 32-bit integers; doc_tokens; sequence_id; offset in the
    sequence; and the ids themselves if keep_ids is set. Pieces follow each other in a sequence
    without gaps and keep the order of the documents. Every document ends with end_id.

    Each input partition is packed on its own, without a shuffle; only its last sequence can stay short.
    Null and empty texts consist of end_id alone. Null ids and rows that repeat a doc_id are packed
    like any other. An empty table gives no rows. Columns other than doc_id and text are ignored.
    """
    python_ready()
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = [x.split()[0] for x in schema.split(", ")] + ["ids"] * keep_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        tables = sentence_tables(encode)
        end = np.array([end_id], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []  # doc_id, ids not yet packed, ids packed before, all ids
        held = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal waiting, held, sequence
            flat = np.concatenate([w[1] for w in waiting])
            doc_ends = np.cumsum([len(w[1]) for w in waiting])
            cuts = np.array([0, *pack_block(flat, doc_ends, tables, capacity)])
            if not last and len(cuts) > 2:
                cuts = cuts[:-1]
            bounds = np.unique(np.concatenate([cuts, doc_ends[doc_ends < cuts[-1]]]))
            starts, lengths = bounds[:-1], np.diff(bounds)
            doc = np.searchsorted(doc_ends, starts, side="right")
            window = np.searchsorted(cuts, starts, side="right") - 1
            doc_starts = doc_ends - [len(w[1]) for w in waiting]
            before = np.array([w[2] for w in waiting])
            raw = memoryview(flat.tobytes())
            columns = [
                pa.array([waiting[d][0] for d in doc], pa.int64()),
                pa.array(starts - doc_starts[doc] + before[doc], pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64()),
                pa.array(np.array([w[3] for w in waiting])[doc], pa.int64()),
                pa.array(sequence + window, pa.int64()),
                pa.array(starts - cuts[window], pa.int64()),
            ]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat[:cuts[-1]].astype(np.int32))))
            sequence += len(cuts) - 1
            first = int(np.searchsorted(doc_ends, cuts[-1], side="right"))
            rest = waiting[first:]
            if rest:
                skip = int(cuts[-1] - doc_starts[first])
                doc_id, ids, packed, size = rest[0]
                rest[0] = (doc_id, ids[skip:], packed + skip, size)
            waiting, held = rest, len(flat) - int(cuts[-1])
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1))):
                ids = np.concatenate([found, end])
                waiting.append((doc_id, ids, 0, len(ids)))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield flush(False)
        if waiting:
            yield flush(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema + ", ids array<int>" * keep_ids)
