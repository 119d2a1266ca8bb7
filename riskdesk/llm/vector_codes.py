"""Short codes for vectors: each is cut into parts, and each part is replaced by its nearest codebook entry.

Finding the nearest entry is narrowed by a grid. For a part's coarse cell, an entry is dominated when even its smallest
distance to the cell's box exceeds the largest distance of another one. The entries that are left are remembered
for the cell, and only they are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskdesk.llm.common import checkpoint, python_ready

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Components are cut off at this size after scaling, so that squared distances fit 64-bit integers.
LARGEST = 1 << 26
#: Width of a grid cell, in scaled units.
CELL_WIDTH = 32
#: Cells remembered by one task and part; a full table is emptied.
MAX_CELLS = 100_000
#: Cells whose distances to all entries are held at once.
CELL_BLOCK = 2048


class NearestEntry:
    """Exact search for the nearest entry of one codebook, remembering what is possible in each grid cell."""

    def __init__(self, entries: np.ndarray, width: int = CELL_WIDTH):
        self.entries, self.width = entries, width
        self.possible: dict[bytes, np.ndarray] = {}

    def _undominated(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries that can be nearest to some point of its box."""
        least, most = (np.zeros((len(cells), len(self.entries)), np.int64) for _ in range(2))
        for place in range(cells.shape[1]):
            steps, at = np.unique(cells[:, place], return_inverse=True)
            below = steps[:, None] * self.width - self.entries[:, place]
            above = below + self.width - 1
            least += (np.maximum(np.maximum(below, -above), 0) ** 2)[at]
            most += (np.maximum(np.abs(below), np.abs(above)) ** 2)[at]
        kept = least <= most.min(axis=1)[:, None]
        return np.split(np.nonzero(kept)[1], np.cumsum(kept.sum(axis=1))[:-1])

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row and the squared distance to it; ties go to the lower index."""
        cells = np.ascontiguousarray(parts // self.width)
        keys = [row.tobytes() for row in cells]
        if len(self.possible) > MAX_CELLS:
            self.possible.clear()
        new = {key: i for i, key in enumerate(keys) if key not in self.possible}
        fresh = list(new.values())
        for start in range(0, len(fresh), CELL_BLOCK):
            block = cells[fresh[start:start + CELL_BLOCK]]
            self.possible.update(zip((row.tobytes() for row in block), self._undominated(block)))
        choices = [self.possible[key] for key in keys]
        sizes = np.array([len(c) for c in choices])
        choice, row = np.concatenate(choices), np.repeat(np.arange(len(parts)), sizes)
        distance = ((parts[row] - self.entries[choice]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, np.cumsum(sizes) - sizes)
        nearest = np.flatnonzero(distance == best[row])
        first = nearest[np.flatnonzero(np.diff(row[nearest], prepend=-1))]
        return choice[first], best


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """Columns (vec_id, label, vec) of the usable rows, vec holding floor(SCALE * x) for every component.

    Null vectors and those with a null or non-finite component are left out, and so are vectors of another length than most have.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = vectors.where(F.col("embedding").isNotNull() & sound & (F.size("embedding") > 0))
    usual = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return kept.where(F.size("embedding") == (usual.length if usual else 0)).select("vec_id", "label", scaled.alias("vec"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Borders of equal consecutive parts; a width that isn't a multiple leaves the first parts one longer."""
    sizes = [width // parts + (i < width % parts) for i in range(parts)]
    return [(sum(sizes[:i]), sum(sizes[:i + 1])) for i in range(parts)]


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part of the integer vectors, by rounds of assigning all vectors and averaging.

    The codebooks start with the vectors of the smallest vec_ids. Every round sends one sum per task and entry through
    the shuffle. Means are rounded down; an entry without members stays.
    """
    python_ready()
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vec").select("vec").limit(entries).collect()
    start = np.array([row.vec for row in first], dtype=np.int64)
    if not len(start):
        return []
    borders = _bounds(start.shape[1], parts)
    books = [start[:, a:b] for a, b in borders]
    longest = max(b - a for a, b in borders)

    def sums_by(current: list[np.ndarray]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = [NearestEntry(book) for book in current]
            totals, counts = np.zeros((parts, len(start), longest), np.int64), np.zeros((parts, len(start)), np.int64)
            for batch in batches:
                whole = _matrix(batch.column(0))
                for part, (a, b) in enumerate(borders):
                    entry, _ = search[part](whole[:, a:b])
                    np.add.at(totals[part, :, :b - a], entry, whole[:, a:b])
                    counts[part] += np.bincount(entry, minlength=len(start))
            part, entry = np.nonzero(counts)
            flat = totals[part, entry]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                 pa.FixedSizeListArray.from_arrays(pa.array(flat.reshape(-1)), longest).cast(pa.list_(pa.int64()))], ["part", "entry", "n", "total"])
        return add

    for _ in range(rounds):
        partial = vectors.select("vec").mapInArrow(sums_by(books), "part int, entry int, n long, total array<long>")
        summed = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(longest)]).alias("total"))
        books = [book.copy() for book in books]
        for row in summed.collect():
            width = books[row.part].shape[1]
            books[row.part][row.entry] = np.array(row.total[:width]) // row.n
    return books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' integers, comma-joined by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1).tolist()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector: vec_id, its code, the squared error, the error of all rows of its label, and the codebooks' digest.

    vectors has columns vec_id, embedding and label. A code has two hex digits for each part. Rows that integer_vectors leaves out have no
    row. Repeated rows are encoded alike; null ids come last when codebooks start, and null labels are one group. Fewer
    vectors than entries give smaller codebooks. An empty table gives no rows. Other columns are ignored.
    """
    usable = integer_vectors(vectors)
    books = fit_codebooks(usable, parts, entries, rounds)
    borders = _bounds(sum(book.shape[1] for book in books), parts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch.column(2))
            found = [search[part](whole[:, a:b]) for part, (a, b) in enumerate(borders)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes]),
                                              pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    kinds = dict(usable.dtypes)
    coded = checkpoint(usable.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
