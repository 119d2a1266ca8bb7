"""Shared helpers: reliable checkpoints, the held-out fold and white space shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskdesk.session import checkpoint_root, ship_package

#: ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the shared checkpoint folder, which outlives lost executors.

    Spark deletes the copy once the frame is no longer referenced when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def python_ready() -> None:
    """Make this package's functions usable in executors that do not have it installed."""
    ship_package()


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents that no model may learn from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def whole_text(column: str = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column), F.lit(""))


def chosen_by_hash(rows: DataFrame, group: Column, count: int, *identity: str) -> DataFrame:
    """Rows of each group with the smallest hashes (column pick) of the identity columns: count or a little more, all if there are fewer.

    The hashes that qualify follow from each group's number of different ones, so no group is gathered or sorted.
    Of rows with equal hashes one is kept. The groups (column pool) must be few. Rows of a null group are left out.
    """
    hashed = rows.withColumn("pool", group).withColumn("pick", F.xxhash64(*identity)).where("pool is not null")
    sizes = hashed.groupBy("pool").agg(F.approx_count_distinct("pick").alias("size")).collect()
    if not sizes:
        return hashed
    # The estimated sizes are a few per cent off; 1.3 covers that.
    limits = [(row["pool"], int(min(1.3 * count / max(row["size"], 1), 1.0) * (2 ** 64 - 1)) - 2 ** 63) for row in sizes]
    last = F.create_map(*[F.lit(value) for pair in limits for value in (pair[0], min(pair[1], 2 ** 63 - 1))])
    return hashed.where(F.col("pick") <= last[F.col("pool")]).dropDuplicates(["pool", "pick"])


def first_of_each(rows: DataFrame, count: int) -> DataFrame:
    """Exactly count rows of each pool, or all if there are fewer, of what chosen_by_hash returned."""
    rank = F.row_number().over(Window.partitionBy("pool").orderBy("pick"))
    return rows.withColumn("n", rank).where(F.col("n") <= count).drop("n")
