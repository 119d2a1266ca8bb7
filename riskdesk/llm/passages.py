"""Passages that repeat across documents, found with a sparse suffix array.

Only the suffixes that start at minimisers are kept: words whose following five-word
hash is the smallest in a window. Two copies of a passage choose the same words. The
suffixes are sorted by their first words, and neighbours are compared in the stretches around these words: from wholly to the
right to as far to the left as a passage can reach. A stretch counts when one other document has all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskdesk.llm.common import checkpoint, python_ready

LEAST_WORDS = 50
GRAM = 5
#: Words by which suffixes are sorted. A repeated passage has a suffix with that many words left.
KEY_WORDS = 20
#: Suffixes that are compared at once, about. Those of a key that has more are compared in several blocks, whose findings are joined.
LARGEST_BLOCK = 100_000
#: One document in so many is looked at to find very common keys, and how often such a key is seen there at least.
COMMON_SHARE, COMMON_SEEN = 64, 32
#: Very common keys that are spread over tasks, at most, and the suffixes of such a key that go to one task together.
COMMON_KEYS, COMMON_PORTION = 4096, 2000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), base, np.uint64)]), dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; ASCII white space separates words."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    letters = np.flatnonzero(inside)
    if not len(letters):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    weighted = (raw[letters].astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, int(lengths.max()))[place]
    return _mixed(np.add.reduceat(weighted, first))


def sparse_suffixes(text: str, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, keys and stretches of the text's retained suffixes.

    A key is a hash of the suffix's first KEY_WORDS words. The stretches are hashes of least_words words each: the first one starts at the
    suffix, the next one a word before it, and so on while it still holds the key. 0 stands for a stretch that leaves the text.
    """
    words = word_hashes(text)
    reach = least_words - KEY_WORDS
    if len(words) < least_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, reach + 1), np.int32)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(_FACTOR, len(words)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(words))
    stretch = lambda size: _mixed((sums[size:] - sums[:-size]) * back[:len(words) - size + 1])
    grams, keys = stretch(GRAM)[:len(words) - KEY_WORDS + 1], stretch(KEY_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(grams, reach + 1)
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    whole = np.zeros(len(words) + reach, np.int32)
    whole[reach:reach + len(words) - least_words + 1] = np.maximum((stretch(least_words) >> np.uint64(33)).astype(np.int32), 1)
    return chosen, keys[chosen].view(np.int64), whole[(chosen + reach)[:, None] - np.arange(reach + 1)]


def compare_stretches(keys: np.ndarray, docs: np.ndarray, stretches: np.ndarray, partial: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """For each suffix, the least and most words by which a stretch that another document has too starts before it; -1 if there is none.

    partial marks suffixes whose key has others elsewhere. For these the third result lists what the other blocks need to know and what
    they may add: row, words before the suffix, hash of the stretch, and whether two documents have it here.
    """
    least, most, told = np.full(len(keys), -1), np.full(len(keys), -1), []
    for before in range(stretches.shape[1]):
        rows = np.flatnonzero(stretches[:, before])
        code = _mixed((keys[rows].view(np.uint64) + np.uint64(before)) * _FACTOR + stretches[rows, before].astype(np.uint64))
        order = np.argsort(code)
        rows, code = rows[order], code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.empty(0, np.int64)
        if not len(first):
            continue
        shared = np.minimum.reduceat(docs[rows], first) < np.maximum.reduceat(docs[rows], first)
        common = np.repeat(shared, np.diff(np.append(first, len(rows))))
        found = rows[common]
        least[found] = np.where(least[found] < 0, before, least[found])
        most[found] = before
        # One row speaks for a stretch that is settled here; the others still have to ask.
        speaks = ~common
        speaks[first] = True
        speaks &= partial[rows]
        told.append((rows[speaks], np.full(speaks.sum(), before), code[speaks].view(np.int64), common[speaks]))
    return least, most, told


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Stretches of at least least_words words that also stand in another document.

    Columns: doc_id; start_word, counted from 0; n_words. Overlapping matches of a document are joined into one
    stretch. Only ASCII white space separates words, and words must be equal in case and punctuation. Text that
    repeats within a document is reported at each place, if it is in another document too.

    Null, empty and short texts have no passages; neither do rows without an id. Rows that repeat a doc_id
    count as one document. Documents without such a stretch have no row, nor has an empty table. Other columns are ignored.
    """
    python_ready()
    reach = least_words - KEY_WORDS + 1
    usable = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [sparse_suffixes(t.as_py(), least_words) for t in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                position, key, stretches = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids), pa.array(position.astype(np.int32)), pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * reach), len(key), [None, pa.py_buffer(np.ascontiguousarray(stretches))]).cast(pa.binary())], ["key", "doc_id", "position", "stretches"])

    schema = "key long, doc_id long, position int, stretches binary"
    # Suffixes of very common keys are dealt out to several tasks.
    seen = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SHARE)) == 0).mapInArrow(suffixes, schema)
            .groupBy("key").count().where(F.col("count") >= COMMON_SEEN).orderBy(F.desc("count")).limit(COMMON_KEYS))
    portions = checkpoint(seen.select("key", F.ceil(F.col("count") * COMMON_SHARE / COMMON_PORTION).alias("portions")))
    dealt = (usable.mapInArrow(suffixes, schema).join(F.broadcast(portions), "key", "left")
             .withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.coalesce("portions", F.lit(1)))))
    ordered = (dealt.select("key", "portion", (F.coalesce("portions", F.lit(1)) > 1).alias("dealt"), "doc_id", "position", "stretches")
               .repartition("key", "portion").sortWithinPartitions("key", "portion"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        names, cut = ["doc_id", "start", "end", "stretch", "settled"], set()

        def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
            key, doc, position = (table[c].to_numpy().astype(np.int64) for c in ("key", "doc_id", "position"))
            stretches = np.frombuffer(b"".join(table["stretches"].to_pylist()), dtype=np.int32).reshape(-1, reach)
            partial = table["dealt"].to_numpy() | np.isin(key, list(cut))
            least, most, told = compare_stretches(key, doc, stretches, partial)
            found = np.flatnonzero(most >= 0)
            nothing = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array((position - most)[found]), pa.array((position - least)[found] + least_words),
                                              nothing, nothing.cast(pa.bool_())], names)
            for row, before, stretch, settled in told:
                start = position[row] - before
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row], start, start + least_words, stretch, settled)], names)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < LARGEST_BLOCK:
                continue
            table = pa.Table.from_batches(held)
            key = table["key"].to_numpy()
            whole = int(np.searchsorted(key, key[-1]))
            if not whole:
                # All rows have one key, and more may follow.
                cut, whole = {int(key[-1])}, len(key)
            yield from block(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield from block(pa.Table.from_batches(held))

    compared = checkpoint(ordered.mapInArrow(compare, "doc_id long, start long, end long, stretch long, settled boolean"))
    asked = compared.where("stretch is not null")
    known = asked.groupBy("stretch").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.bool_or("settled").alias("c")).where("a < b or c")
    matches = (compared.where("stretch is null").select("doc_id", "start", "end")
               .unionByName(asked.where("not settled").join(known.select("stretch"), "stretch").select("doc_id", "start", "end")))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
            .withColumn("stretch", F.sum("opens").over(in_order)).groupBy("doc_id", "stretch")
            .agg(F.min("start").alias("start_word"), (F.max("end") - F.min("start")).alias("n_words")).drop("stretch"))
