"""Dropping lines that recur across documents, recognised by their template.

A line goes down a tree of fixed depth: by its number of words, then by its
leading words. In the leaf it reaches, words that are rare at their place are variable
fields. What remains is the line's template, like ``Page <*> of <*> printed by <*>``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from riskdesk.llm.common import WORD_PATTERN, checkpoint, python_ready, whole_text

LEADING_WORDS = 3
#: A template recurs when this many documents have it.
LEAST_DOCUMENTS = 10
#: Share of a template's words that must be fixed.
LEAST_FIXED = 0.5
FIELD = "<*>"
#: Leaves are marked as recurring in a table of this many bits, which is broadcast.
LEAF_BITS = 22


def _lines(docs: DataFrame) -> DataFrame:
    """Each document's different lines with their leaf; blank lines are left out."""
    words = F.split("line", " ")
    leading = F.transform(F.slice(words, 1, LEADING_WORDS), lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))
    return (docs.select("doc_id", F.explode(F.array_distinct(F.split(whole_text(), "\n"))).alias("line"))
            .withColumn("size", F.size(words)).where(F.col("line").rlike(WORD_PATTERN))
            .withColumn("leaf", F.xxhash64("size", leading)))


def _bit() -> Column:
    """The mark's place of a line's leaf."""
    return F.col("leaf").bitwiseAND(F.lit((1 << LEAF_BITS) - 1))


def _leaf_marks(docs: DataFrame, least_documents: int) -> DataFrame:
    """Marks of the leaves that may have enough documents, as words of 64 bits.

    Leaves are counted by the low bits of their hash, so that the table of marks has a fixed size.
    A mark shared by several leaves only lets more lines through to the exact counts that follow.
    """
    return checkpoint(_lines(docs).groupBy(_bit().alias("bit")).count().where(F.col("count") >= least_documents)
                      .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("marks")))


def _marked_lines(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The lines whose leaf is marked."""
    marked = _lines(docs).withColumn("word", F.shiftright(_bit(), 6)).join(F.broadcast(marks), "word")
    at = F.expr("shiftleft(1L, cast(leaf & 63 as int))")
    return marked.where(F.col("marks").bitwiseAND(at) != 0).drop("word", "marks")


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, marks: DataFrame | None = None) -> DataFrame:
    """Lines whose template recurs: (line_id, template, documents, first_id).

    line_id is a hash of the line; documents counts the different documents with the template, however many lines each of them
    fills it with, and first_id is the smallest doc_id among them. Equal lines are counted before anything else, so a line
    that a third of all documents share costs as much as any other. A word is fixed if least_documents lines have it at its place.
    """
    lines = _marked_lines(docs, marks or _leaf_marks(docs, least_documents))
    different = checkpoint(lines.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_id"))
                           .withColumn("line_id", F.xxhash64("line")))
    words = different.select("line_id", "leaf", "documents", F.posexplode(F.split("line", " ")).alias("place", "word"))
    fixed = (words.groupBy("leaf", "place", "word").agg(F.sum("documents").alias("n"))
             .where(F.col("n") >= least_documents).drop("n"))
    kept = (words.join(fixed, ["leaf", "place", "word"], "left_semi")
            .groupBy("line_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "word"))).alias("fixed")))
    size = F.size(F.split("line", " "))
    template = F.array_join(F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.coalesce(F.col("fixed")[i], F.lit(FIELD))), " ")
    shaped = checkpoint(different.join(kept, "line_id").where(F.size("fixed") >= LEAST_FIXED * size)
                        .select("line_id", "documents", "first_id", template.alias("template")))
    # A template of one line has that line's documents. Where it has several, a document may stand behind more than one of them.
    summed = shaped.groupBy("template").agg(F.count(F.lit(1)).alias("lines"), F.sum("documents").alias("documents"), F.min("first_id").alias("first_id"))
    summed = checkpoint(summed.where(F.col("documents") >= least_documents))
    several = shaped.join(summed.where("lines > 1").select("template"), "template").select("line_id", F.xxhash64("template").alias("shape"))
    exact = (lines.select("doc_id", F.xxhash64("line").alias("line_id")).join(several, "line_id")
             .groupBy("shape").agg(F.count_distinct(F.struct("doc_id")).alias("exact")))
    common = (summed.withColumn("shape", F.xxhash64("template")).join(exact, "shape", "left")
              .select("template", F.coalesce("exact", "documents").alias("documents"), "first_id").where(F.col("documents") >= least_documents))
    return shaped.select("line_id", "template").join(common, "template")


def _without_lines(text: Column, dropped: Column) -> Column:
    @F.pandas_udf(StringType())
    def remove(texts: pd.Series, lines: pd.Series) -> pd.Series:
        found = []
        for text, unwanted in zip(texts, lines):
            if unwanted is not None and len(unwanted):
                unwanted = set(unwanted)
                text = "\n".join(line for line in text.split("\n") if line not in unwanted)
            found.append(text)
        return pd.Series(found, dtype="object")
    return remove(text, dropped)


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents without lines of recurring templates; all rows and columns stay, n_chars follows the text.

    A line is dropped when at least least_documents documents have its template. The document with the smallest
    doc_id keeps it, so text that only exists in copies is not lost. A line that repeats within a document counts once.
    Lines of any length are dropped, down to a single word; blank lines stay.

    Null texts stay null and a document may end up empty. Rows that repeat a doc_id lose the same
    lines. Rows without an id are never the first. An empty table gives no rows.
    """
    python_ready()
    marks = _leaf_marks(docs, least_documents)
    recurring = checkpoint(recurring_lines(docs, least_documents, marks).select("line_id", "first_id"))
    dropped = (_marked_lines(docs, marks).withColumn("line_id", F.xxhash64("line"))
               .join(recurring, "line_id").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines")))
    found = (docs.select(F.struct("*").alias("row"), "doc_id").join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
             .select("row", _without_lines(F.col("row.text"), F.col("_lines")).alias("_text")))
    changed = {"text": F.col("_text")} | ({"n_chars": F.char_length("_text").cast("long")} if "n_chars" in docs.columns else {})
    return found.select(*(changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns))
