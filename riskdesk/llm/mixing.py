"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskdesk.llm.common import WORD_PATTERN, checkpoint, whole_text

SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
#: Ranges of pick values summed per source to find where its last repetition ends.
PICK_RANGES = 4096
#: A source table of at most this many rows is broadcast; a longer one is joined by shuffling.
BROADCAST_SOURCES = 10_000


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Columns (source, weight): the weights in turn over the sources by code point, null last."""
    sources = docs.select("source").distinct()
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))


def fill_level(sources: DataFrame, total: float) -> float:
    """The level at which min(cap, level * weight) sums to the total over all sources.

    Sources above their cap are clamped and what they give up is shared among the
    rest by weight, until none is above. Each step is one aggregate over the source
    table. Infinite when every source is at its cap.
    """
    level = 0.0
    while True:
        above = F.col("weight") * F.lit(level) > F.col("cap")
        clamped, open_weight = sources.agg(
            F.sum(F.when(above, F.col("cap")).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return math.inf
        raised = max(level, (total - clamped) / open_weight)
        if raised == level:
            return level
        level = raised


def _pick(seed: int) -> Column:
    """A seeded value in random order; the documents of a source are repeated from the smallest on."""
    return F.xxhash64(F.lit(seed), "doc_id")


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def plan_mix(sized: DataFrame, weights: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and where the last, partial one ends.

    sized has columns (source, size, pick). The documents with a pick below ``last_pick``
    are taken once more; those at it give the fraction ``last_part`` of their words.
    """
    sources = _same_source(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, "left")
    sources = checkpoint(sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
                         .withColumn("cap", F.col("source_size") * F.lit(max_epochs)))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fill_level(sources, total)
    target = F.when(F.col("weight") > 0, F.least("cap", F.col("weight") * F.lit(level))).otherwise(0.0)
    if level == math.inf:
        target = F.when(F.col("weight") > 0, F.col("cap")).otherwise(0.0)
    sources = sources.withColumn("target", target)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = checkpoint(sources.withColumn("whole", whole.cast("long"))
                         .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
                         .select("source", "source_size", "target", "whole", "rest"))

    # The range of pick values in which the partial repetition ends, then the value itself.
    width = F.shiftrightunsigned(F.col("pick"), 64 - int(math.log2(PICK_RANGES)))
    by_range = Window.partitionBy("source").orderBy("range")
    ranges = (sized.groupBy("source", width.alias("range")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(by_range) - F.col("words")))
    last = (_same_source(ranges, sources.select("source", "rest"))
            .where("before < rest and rest <= before + words").select("source", "range", "before", "rest"))
    inside = _same_source(sized.withColumn("range", width), last.withColumnRenamed("range", "last_range"))
    inside = inside.where("range = last_range").groupBy("source", "pick", "before", "rest").agg(F.sum("size").alias("words"))
    by_pick = Window.partitionBy("source").orderBy(F.shiftrightunsigned("pick", 1), "pick")
    ends = (inside.withColumn("start", F.col("before") + F.sum("words").over(by_pick) - F.col("words"))
            .where("start < rest and rest <= start + words")
            .select("source", F.col("pick").alias("last_pick"),
                    ((F.col("rest") - F.col("start")) / F.col("words")).alias("last_part")))
    return checkpoint(_same_source(sources, ends, "left").drop("rest"))


def _taken_once_more() -> Column:
    """Words of a document in its source's partial repetition."""
    order = lambda c: F.struct(F.shiftrightunsigned(c, 1), F.col(c))
    return (F.when(F.col("last_pick").isNull() | (order("pick") > order("last_pick")), F.lit(0))
            .when(order("pick") < order("last_pick"), F.col("size"))
            .otherwise(F.round(F.col("size") * F.col("last_part"))).cast("long"))


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return _same_source(sized, plan).withColumn("once_more", _taken_once_more())


def word_count() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """How many words of each document a mix takes, repetitions counted.

    The mix has ``share`` times the words of all documents. Sources get targets by
    weight, at most ``max_epochs`` times their size; the excess goes to the others.
    A source is taken whole as often as its target allows. Its documents are then
    taken once more in a seeded random order until the target is met; the document
    at which it is met gives only its first words. A rerun gives the same mix.

    Null and empty texts have size 0 and give nothing. A null source is a source
    of its own; one without a weight has target 0. Rows that repeat a doc_id stay
    together in the order. An empty table gives no rows. Columns other than doc_id,
    text and source are ignored.
    """
    sized = checkpoint(docs.select("doc_id", "source", word_count().alias("size"), _pick(seed).alias("pick")))
    mixed = _with_plan(sized, plan_mix(sized, weights, share, max_epochs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("whole") * F.col("size") + F.col("once_more")).alias("taken"), "source")


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                    seed: int = SEED) -> DataFrame:
    """The documents of the mix: each row as often as mix_sources takes it, with the columns of docs.

    Documents of which nothing is taken are absent, those without words among them.
    """
    sized = checkpoint(docs.select("doc_id", "source", word_count().alias("size"), _pick(seed).alias("pick")))
    plan = plan_mix(sized, weights, share, max_epochs)
    own = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text", word_count().alias("size"), _pick(seed).alias("pick"))
    parts = F.concat(F.array_repeat("size", F.col("whole").cast("int")),
                     F.when(F.col("once_more") > 0, F.array("once_more")).otherwise(F.array().cast("array<bigint>")))
    copies = _with_plan(own, plan).withColumn("words", F.explode(parts)).where("words > 0")
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("text"), F.col("words"))).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return copies.select(*(changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns))


def first_words(text: Column, count: Column) -> Column:
    """The start of a text up to its count-th word, white space unchanged."""
    starts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(starts, F.lit(1), (count + leading).cast("int")), "")
