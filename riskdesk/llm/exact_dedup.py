"""Exact deduplication that keeps very frequent texts out of the shuffle.

A Misra-Gries style frequent-items sketch finds the digests that may be
frequent. Their winners are counted exactly, and this table, which has at most
``BUCKETS * PER_BUCKET`` rows, is broadcast so that copies of frequent texts are
settled where they are read. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskdesk.llm.common import WHITE_SPACE, checkpoint, whole_text

BUCKETS = 64
PER_BUCKET = 64
#: A digest that the sketch has seen less often is left to the ordinary shuffle.
LEAST_FREQUENT = 20


def normalized_digest(text: Column) -> Column:
    """SHA-256 in lowercase hex of the text without its ASCII white space."""
    return F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may be frequent, at most BUCKETS * PER_BUCKET rows.

    Each bucket of digests has its own sketch, so sketches merge in many tasks.
    A digest with more than about 1/PER_BUCKET of its bucket's rows is always
    found; a missed or superfluous one changes only the cost, not the result.
    """
    sketch = F.expr(f"approx_top_k(text_sha256, {PER_BUCKET}, {4 * PER_BUCKET})")
    return (digests.groupBy(F.pmod(F.xxhash64("text_sha256"), F.lit(BUCKETS)).alias("bucket"))
            .agg(sketch.alias("items"))
            .select(F.explode("items").alias("entry"))
            .where(F.col("entry.count") >= LEAST_FREQUENT)
            .select(F.col("entry.item").alias("text_sha256")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which copy of its text stays.

    Texts are equal when they differ only in ASCII white space. The row with the
    longest original text stays, then the one with the smallest doc_id.

    Null texts count as empty and form one group. A null doc_id loses every tie.
    Rows that repeat a doc_id are copies like any other; each row that carries
    the winner's id is marked kept. An empty table gives no rows. Columns other
    than doc_id and text are ignored.
    """
    text = whole_text()
    order = F.struct((-F.char_length(text)).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    digests = checkpoint(docs.select("doc_id", normalized_digest(text).alias("text_sha256"), order.alias("rank")))
    best = [F.min("rank").getField("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    frequent = F.broadcast(frequent_digests(digests))
    winners = checkpoint(digests.join(frequent, "text_sha256").groupBy("text_sha256").agg(*best))

    same = Window.partitionBy("text_sha256")
    common = digests.join(F.broadcast(winners), "text_sha256")
    rare = (digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
            .withColumn("keep_id", F.min("rank").over(same).getField("doc_id"))
            .withColumn("group_size", F.count(F.lit(1)).over(same)))
    columns = ["doc_id", "keep_id", "group_size",
               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    return common.select(*columns).unionByName(rare.select(*columns))
