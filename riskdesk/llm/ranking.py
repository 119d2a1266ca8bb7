"""Ranked full-text search: the documents that score highest for each query text.

Documents are indexed in segments. A segment holds, for every query term, a posting list: the documents with
the term and how much it adds to their scores. A sparse table over each list gives the largest addition within any range of
documents. The search starts with the whole segment as one interval; the sum of these maxima bounds every score in it.
The most promising interval is split at the document to which one term adds most, until no interval can hold a better document.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskdesk.llm.common import checkpoint, python_ready

TOP = 20
#: Queries that are searched together. Their terms are what is sent to every task.
QUERY_BLOCK = 5000
#: A segment is closed at this many documents or postings.
SEGMENT_DOCS, SEGMENT_POSTINGS = 16_384, 1 << 19
#: Intervals of at most so many documents are scored as a whole.
SMALL_INTERVAL = 512
#: ASCII letters lower-cased; other ASCII characters but digits become spaces. Bytes of other characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SEGMENT = "docs array<long>, lengths array<long>, terms array<int>, sizes array<int>, places array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in UTF-8: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass
class Statistics:
    """Documents with a term, all their terms with repeats, and each query term's weight."""
    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of the given length that has it count times."""
        norm = 100 - 25 + (25 * length * self.documents) // max(self.terms, 1)
        return self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * norm))


class Segment:
    """Posting lists of consecutive documents with range maxima."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.docs, self.impacts, self.places = docs, impacts, places
        self.number = {int(term): i for i, term in enumerate(terms)}
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.keys = np.repeat(np.arange(len(terms)), sizes) * (len(docs) + 1) + places
        # Equal maxima are told apart by chance, so that splits at them are balanced.
        chance = np.random.default_rng(len(places)).permutation(len(places))
        self.order = impacts * (len(places) + 1) + chance
        level = np.arange(len(places))
        self.highest = [level]
        for step in range(int(max(sizes, default=1)).bit_length() - 1):
            half = 1 << step
            later = level[half:]
            level = np.concatenate([np.where(self.order[level[:-half]] >= self.order[later], level[:-half], later), level[-half:]])
            self.highest.append(level)
        self.highest = np.stack(self.highest)

    def search(self, terms: dict[int, int], top: list[tuple[int, int]], count: int) -> None:
        """Bring the best documents of the segment into top, a heap of (score, -doc_id) with the worst one first.

        terms has how often each term is repeated in the query.
        """
        known = [(self.number[t], n) for t, n in terms.items() if t in self.number]
        if not known:
            return
        lists, repeats = np.array(known, dtype=np.int64).T
        base = lists * (len(self.docs) + 1)

        def offer(score: int, doc: int) -> None:
            if score > 0:
                if len(top) < count:
                    heapq.heappush(top, (score, -doc))
                elif (score, -doc) > top[0]:
                    heapq.heapreplace(top, (score, -doc))

        def push(low: int, high: int, first: np.ndarray, last: np.ndarray) -> None:
            """Add the interval of documents from low to high, whose postings are those from first to last."""
            some = np.flatnonzero(last > first)
            if not len(some):
                return
            a, b = first[some], last[some]
            level = LOG[b - a]
            left, right = self.highest[level, a], self.highest[level, b - (1 << level)]
            best = np.where(self.order[left] >= self.order[right], left, right)
            added = self.impacts[best] * repeats[some]
            bound = int(added.sum())
            if len(top) < count or (bound, -int(self.docs[low])) > top[0]:
                heapq.heappush(waiting, (-bound, low, high, int(self.places[best[added.argmax()]]), next(turn), first, last))

        waiting, turn = [], itertools.count()
        push(0, len(self.docs), self.starts[lists], self.starts[lists + 1])
        while waiting:
            bound, low, high, at, _, first, last = heapq.heappop(waiting)
            if len(top) == count and -bound < top[0][0]:
                break
            if high - low <= SMALL_INTERVAL:
                sizes = last - first
                posting = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                scores = np.zeros(high - low, np.int64)
                np.add.at(scores, self.places[posting] - low, self.impacts[posting] * np.repeat(repeats, sizes))
                least = top[0][0] if len(top) == count else 1
                for place in np.flatnonzero(scores >= least):
                    offer(int(scores[place]), int(self.docs[low + place]))
                continue
            here = np.searchsorted(self.keys, base + at)
            there = np.minimum(here, len(self.keys) - 1)
            has = self.keys[there] == base + at
            offer(int((self.impacts[there] * repeats)[has].sum()), int(self.docs[at]))
            push(low, at, first, here)
            push(at + 1, high, here + has, last)


LOG = np.array([0, *(n.bit_length() - 1 for n in range(1, SEGMENT_DOCS + 1))])


def index_segments(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Posting lists of the given terms over all documents that have an id and a term, in ascending doc_id order within a segment."""
    python_ready()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    names = [column.split()[0] for column in SEGMENT.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shared.value)}
        held: list[tuple[int, int, list[int], list[int]]] = []
        postings = 0

        def close() -> pa.RecordBatch:
            held.sort(key=lambda doc: doc[0])
            term = np.concatenate([np.array(h[2], np.int32) for h in held])
            count = np.concatenate([np.array(h[3], np.int32) for h in held])
            place = np.repeat(np.arange(len(held), dtype=np.int32), [len(h[2]) for h in held])
            order = np.argsort(term, kind="stable")
            terms, sizes = np.unique(term, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in ([h[0] for h in held], [h[1] for h in held], terms, sizes.astype(np.int32), place[order], count[order])], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if not words:
                    continue
                found = Counter(number[word] for word in words if word in number)
                held.append((doc_id, len(words), list(found), list(found.values())))
                postings += len(found)
                if len(held) >= SEGMENT_DOCS or postings >= SEGMENT_POSTINGS:
                    yield close()
                    held, postings = [], 0
        if held:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(index, SEGMENT)


def statistics(segments: DataFrame, terms: int) -> Statistics:
    """Counts over all segments; the weight of a term falls with the documents that have it."""
    total = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda s, x: s + x)
    sizes = segments.agg(F.sum(F.size("docs")), F.sum(total("lengths"))).first()
    documents, words = sizes[0] or 0, sizes[1] or 0
    holding = np.zeros(terms, dtype=np.int64)
    for row in (segments.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms")
                .agg(F.sum("t.sizes").alias("n")).toLocalIterator()):
        holding[row.terms] = row.n
    return Statistics(documents, words, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64))


def _search_block(docs: DataFrame, queries: list[tuple[int | None, str]], count: int) -> DataFrame:
    """Best documents of every task, as (query, item_id, doc_id, score), for some queries (item_id, text)."""
    counted = [Counter(terms_of(text)) for _, text in queries]
    vocabulary = sorted(set().union(*counted))
    number = {term: i for i, term in enumerate(vocabulary)}
    wanted = [{number[term]: n for term, n in terms.items()} for terms in counted]
    segments = checkpoint(index_segments(docs, vocabulary))
    found = statistics(segments, len(vocabulary))
    items = [item for item, _ in queries]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, astuple(found), items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counted, items = shared.value
        found = Statistics(*counted)
        tops: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, terms, sizes, places, counts = (column[row].values.to_numpy().astype(np.int64) for column in batch.columns)
                segment = Segment(docs, terms, sizes, places, found.impacts(np.repeat(terms, sizes), counts, lengths[places]))
                for terms, top in zip(wanted, tops):
                    segment.search(terms, top, count)
        rows = [(query, items[query], -doc, score) for query, top in enumerate(tops) for score, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4)], ["query", "item_id", "doc_id", "score"])

    return segments.mapInArrow(search, "query long, item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, count: int = TOP) -> DataFrame:
    """The highest-scoring documents for each query: (item_id, rank, doc_id, score), best first, equal scores by doc_id.

    queries has columns item_id and text. Every document with a term counts in the statistics and can be found; only
    scores above 0 are returned. Queries are taken in blocks of QUERY_BLOCK, each with one pass over the documents.

    Null and empty texts have no terms and are never found; queries without terms find nothing. Documents without an id take no part.
    Documents that repeat an id are documents of their own. Equal query rows count once; rows that share an item_id but not the
    text are ranked apart. An empty table gives no rows. Other columns are ignored.
    """
    asked = checkpoint(queries.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct())
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ranked = (_search_block(docs, [tuple(row) for row in part], count).withColumn("rank", F.row_number().over(best))
                  .where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.unionByName(ranked)
    return found
