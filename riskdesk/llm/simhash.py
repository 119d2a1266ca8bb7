"""Near-duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from riskdesk.llm.common import checkpoint, python_ready
from riskdesk.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints that share a signature are compared in pairs up to this many.
PAIRWISE_LIMIT = 32
LOW_HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words. A bit is
    set when more than half of the shingles' hashes have it.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in map(b" ".join, shingles)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 65_536):
        block = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    python_ready()

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within two bits of each other.

    A fingerprint is cut into two halves, so that two fingerprints within two bits
    have a half that differs in one bit at most. Each fingerprint is filed under its
    64 signatures: a half with one of its bits left out. Fingerprints that share a
    signature are joined and their distance is verified.

    Where more than PAIRWISE_LIMIT fingerprints share a signature, comparing them in
    pairs would grow with the square of their number. Those are filed instead under
    every value within one bit of them: two fingerprints meet there exactly when they
    are within two bits. Each is linked to the smallest it meets, which connects the same
    groups.
    """
    bit = F.col("bit")
    half = F.when(bit < 32, F.col("print").bitwiseAND(F.lit(LOW_HALF))).otherwise(F.shiftrightunsigned("print", 32))
    left_out = F.expr("~shiftleft(1L, cast(bit % 32 as int))")
    signature = F.expr("shiftleft(cast(bit as bigint), 32)").bitwiseOR(half.bitwiseAND(left_out))
    filed = (prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .select("print", signature.alias("signature")))
    sharing = checkpoint(filed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("signature"))).where("n > 1"))

    few = sharing.where(F.col("n") <= PAIRWISE_LIMIT)
    pairs = (few.select("signature", F.col("print").alias("a"))
             .join(few.select("signature", F.col("print").alias("b")), "signature")
             .where(F.col("a") < F.col("b"))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
             .select("a", "b"))

    many = sharing.where(F.col("n") > PAIRWISE_LIMIT).select("print").distinct()
    nearby = F.expr("transform(sequence(0, 64), i -> if(i = 64, print, print ^ shiftleft(1L, i)))")
    meeting = (many.select("print", F.explode(nearby).alias("value"))
               .select(F.col("print").alias("a"), F.min("print").over(Window.partitionBy("value")).alias("b"))
               .where("a != b"))
    return pairs.unionByName(meeting).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its fingerprint and the smallest doc_id reachable over near fingerprints.

    Null and empty texts have fingerprint zero and are linked like any other. A
    null doc_id gets the component of its fingerprint and names none unless all ids
    there are null. Repeated rows stay. An empty table gives no rows. Columns other
    than doc_id and text are ignored.
    """
    marked = checkpoint(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("print")))
    prints = checkpoint(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(prints)).withColumnRenamed("node", "print")
    joined = checkpoint(prints.join(groups, "print"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = joined.join(smallest, "component").select("print", "smallest")
    # A table of its own lets Spark split the join below where very many documents share a fingerprint.
    labels = checkpoint(prints.join(linked, "print", "left")
                        .select("print", F.coalesce("smallest", "first_id").alias("component_id")))
    return (marked.join(labels, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, unchanged: of each group of near-duplicates the one with the smallest doc_id.

    Rows without an id come last, so one of them stays only where its whole group has none. Rows that share an id
    are told apart by their text: each belongs to its own text's group, and of rows equal in both one stays.
    """
    row_hash = F.xxhash64("doc_id", "text")
    marked = checkpoint(docs.select("doc_id", row_hash.alias("row_hash"), fingerprint_column(F.col("text"), shingle_words).alias("print")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")).alias("first")
    prints = checkpoint(marked.groupBy("print").agg(first))
    groups = connected_components(near_links(prints.select("print"))).withColumnRenamed("node", "print")
    kept = (prints.join(groups, "print", "left").groupBy(F.coalesce("component", "print").alias("component"))
            .agg(F.min("first").alias("first")).select("first.row_hash"))
    found = docs.select(F.struct("*").alias("row"), row_hash.alias("row_hash")).join(kept, "row_hash", "left_semi")
    return found.dropDuplicates(["row_hash"]).select("row.*")
