"""Positions and running totals over a total order, without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task. These helpers
range-partition the rows on the sort key instead, checkpoint the sorted slices,
count each partition, and turn the (small, one row per partition) counts into
offsets that are joined back by broadcast. Every task then works on one slice
of the order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.session import checkpoint_root

_PART = "_order_part"
_POS = "_order_pos"
_UID = "_order_uid"
_FP = "_order_fingerprint"
_BUCKET = "_order_bucket"
_PLACE = "_order_place"
_AT = "_order_at"
_OFFSET_BITS = 33  # monotonically_increasing_id keeps the partition in the upper bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _window(group_cols: list[str]):
    return Window.partitionBy(*group_cols) if group_cols else Window


def _join_small(left: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Broadcast-join a small per-partition or per-bucket table; null-safe on group keys."""
    renamed = small.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(F.broadcast(renamed), cond, "inner").drop(*[f"_r_{k}" for k in keys])


def with_order_index(df: DataFrame, order: list[Column], index_col: str,
                     group_cols: list[str] | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Add index_col, the 0-based position of each row in its group under ``order``.

    Ties on the order keys are broken by a hash of the whole row, so the
    positions of distinct rows never depend on partitioning, input order or a
    task being rerun. Only identical rows can swap places, which changes no
    result. A row id taken at the scan breaks the remaining ties, so even a
    group of identical rows holding much of the table spreads over many tasks.
    The per-partition count table has at most groups x partitions rows, which
    is what gets broadcast.
    """
    group_cols = list(group_cols or [])
    parts = _partitions(df, num_partitions)
    fingerprint = F.xxhash64(*[F.col(c) for c in df.columns])
    keyed = df.withColumn(_FP, fingerprint).withColumn(_UID, F.monotonically_increasing_id())
    sort_keys = ([F.col(g).asc_nulls_last() for g in group_cols] + list(order)
                 + [F.col(_FP).asc(), F.col(_UID).asc()])
    # Range bounds come from sampling, and a second evaluation could sample
    # differently. The sorted slices are checkpointed once, so the partition
    # counts and the rows read the very same partitions, also after a lost
    # executor.
    checkpoint_root(df.sparkSession)
    sorted_rows = keyed.repartitionByRange(parts, *sort_keys).sortWithinPartitions(*sort_keys).checkpoint(eager=True)
    ranged = (sorted_rows
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), _OFFSET_BITS)))
    # A partition may hold the end of one group and the start of the next: positions
    # are re-based to the group's first row in the partition.
    counts = ranged.groupBy(*group_cols, _PART).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min(_POS).alias("_start"))
    before = _window(group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, _PART,
                            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")).alias("_offset"))
    joined = _join_small(ranged, offsets, [*group_cols, _PART])
    return (joined.withColumn(index_col, (F.col("_offset") + F.col(_POS)).cast("long"))
            .drop(_FP, _UID, _PART, _POS, "_offset"))


def with_running_totals(df: DataFrame, order: list[Column], value_cols: list[str],
                        group_cols: list[str] | None = None, prefix: str = "cum_",
                        index_col: str | None = None, bucket_rows: int = 1 << 16,
                        num_partitions: int | None = None, lag_cols: list[str] | None = None) -> DataFrame:
    """Add ``prefix + v``: the sum of v over the group's rows up to and including this one.

    Meant for tables with one row per distinct order value in each group
    (value counts, score counts), so the running total is unambiguous. The
    group order is cut into buckets of ``bucket_rows`` consecutive rows; bucket
    totals become offsets (a table of about rows / bucket_rows entries, joined
    by broadcast) and a window inside each bucket adds the rest, so no task
    holds more than one bucket. Optionally keeps the 0-based position as
    ``index_col``, and adds ``prev_c`` for each of ``lag_cols``: the value of
    the previous row of the group (carried across bucket edges by the bucket
    table, so no self-join is needed).
    """
    group_cols = list(group_cols or [])
    lag_cols = list(lag_cols or [])
    idx = index_col or "_run_idx"
    indexed = (with_order_index(df, order, idx, group_cols, num_partitions)
               .withColumn(_BUCKET, F.floor(F.col(idx) / F.lit(bucket_rows)).cast("long")))
    totals = indexed.groupBy(*group_cols, _BUCKET).agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols],
        *[F.max_by(c, idx).alias(f"_last_{c}") for c in lag_cols])
    by_bucket = _window(group_cols).orderBy(_BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, _BUCKET,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        *[F.lag(f"_last_{c}").over(by_bucket).alias(f"_carry_{c}") for c in lag_cols])
    joined = _join_small(indexed, offsets, [*group_cols, _BUCKET])
    in_bucket = Window.partitionBy(*group_cols, _BUCKET).orderBy(idx)
    inside = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for v in value_cols:
        joined = joined.withColumn(f"{prefix}{v}", F.col(f"_o_{v}") + F.sum(v).over(inside))
    for c in lag_cols:
        joined = joined.withColumn(f"prev_{c}", F.coalesce(F.lag(c).over(in_bucket), F.col(f"_carry_{c}")))
    out = joined.drop(_BUCKET, *[f"_o_{v}" for v in value_cols], *[f"_carry_{c}" for c in lag_cols])
    return out if index_col else out.drop(idx)


def with_first_rows(df: DataFrame, keys: list[Column], quotas: dict, flag: str, group: str | None = None) -> DataFrame:
    """Add ``flag``: whether a row is among the first ``quotas[g]`` rows of its group g, in ascending order of the keys.

    Nulls come last, and a hash of the whole row breaks ties. Only the keys and this hash are sorted. The first row
    beyond each quota is looked up there, and every row is then compared with it where it is, so wide rows
    never move. Just the copies of such a row, when they lie on both sides, are numbered. Without a group, quotas has the key None.
    """
    parts = [part for key in keys for part in (key.isNull(), key)] + [F.xxhash64(*df.columns)]
    placed = df.withColumn(_PLACE, F.struct(*[part.alias(f"k{i}") for i, part in enumerate(parts)]))
    groups, place = [group] if group else [], F.col(_PLACE)
    inside = {g: F.col(group).eqNullSafe(F.lit(g)) if group else F.lit(True) for g in quotas}
    sorted_keys = with_order_index(placed.select(*groups, _PLACE), [place.asc()], _AT, groups)
    at_quota = reduce(Column.__or__, [inside[g] & (F.col(_AT) == quota) for g, quota in quotas.items()], F.lit(False))
    types = [field.dataType for field in placed.schema[_PLACE].dataType]
    edges = {row[group] if group else None: F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(row[_PLACE], types))])
             for row in sorted_keys.where(at_quota).collect()}
    # A group without an edge has no row beyond its quota.
    first = reduce(Column.__or__, [inside[g] & (place < edges[g] if g in edges else F.lit(True)) for g in quotas], F.lit(False))
    flagged = placed.withColumn(flag, first)
    copies = {g: quotas[g] - sorted_keys.where(inside[g] & (place < edge)).count() for g, edge in edges.items()}
    if any(copies.values()):
        on_edge = reduce(Column.__or__, [inside[g] & (place == edges[g]) for g in edges])
        numbered = with_order_index(placed.where(on_edge), [], _AT, groups)
        within = reduce(Column.__or__, [inside[g] & (F.col(_AT) < n) for g, n in copies.items()])
        flagged = flagged.where(~on_edge).unionByName(numbered.withColumn(flag, within).drop(_AT))
    return flagged.drop(_PLACE)
