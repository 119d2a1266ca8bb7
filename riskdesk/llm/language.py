"""Language identification from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riskdesk.llm.common import chosen_by_hash, first_of_each, held_out, python_ready, whole_text
from riskdesk.llm.linear import fit_temperature, softmax, train_ftrl

FEATURE_BITS = 15
#: Documents of each language that the classifier is fitted on, at most.
ROWS_PER_LANGUAGE = 1500
UNKNOWN = "und"
#: A document is rejected when no language reaches this probability.
LEAST_SCORE = 0.35


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character 1- to 3-grams of the whole text, lower-cased, with their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    grams, hashed = [], np.zeros(len(codes), dtype=np.uint32)
    for size in range(1, 4):
        hashed = hashed[:max(0, len(codes) - size + 1)] * np.uint32(0x01000193) + codes[size - 1:]
        grams.append(hashed * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(grams), minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of unit length."""
    found, counts = ngram_counts(text)
    values = (1.0 + np.log(counts)) * idf[found]
    return found, values / max(np.sqrt(values @ values), 1e-12)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed n-gram over all given texts, summed by task and then by n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py())[0]] += 1
                seen[-1] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["feature", "docs"])

    counted = texts.mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    docs = np.zeros((1 << FEATURE_BITS) + 1)
    for row in counted.collect():
        docs[row.feature] = row.docs
    return np.log((1.0 + docs[-1]) / (1.0 + docs[:-1])) + 1.0


def train_language_model(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the classifier on rows outside the held-out fold that have a language.

    N-gram statistics cover all those rows. The classifier is fitted on at most rows_per_language of
    each language, chosen by a hash of doc_id and text; a fifth of them sets the temperature instead.
    """
    python_ready()
    known = docs.select("doc_id", "lang", "text").where(~held_out("doc_id") & F.col("lang").isNotNull())
    idf = inverse_frequencies(known.select(whole_text()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tf_idf(text.as_py(), idf) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([f for f, _ in found], pa.list_(pa.int32())),
                                              pa.array([v for _, v in found], pa.list_(pa.float32()))], ["pool", "pick", "at", "value"])

    chosen = chosen_by_hash(known.withColumn("text", whole_text()), F.col("lang"), rows_per_language, "doc_id", "text")
    found = chosen.select("pool", "text", "pick").mapInArrow(features, "pool string, pick long, at array<int>, value array<float>")
    sample = first_of_each(found, rows_per_language).toArrow().sort_by([("pick", "ascending"), ("pool", "ascending")])
    languages = sorted(set(sample["pool"].to_pylist()))
    if not languages:
        return LanguageModel([], idf, np.zeros((len(idf) + 1, 0)), 1.0)
    rows = [(a.values.to_numpy(), v.values.to_numpy()) for a, v in zip(sample["at"], sample["value"])]
    label = np.array([languages.index(x) for x in sample["pool"].to_pylist()], dtype=np.int64)
    checked = np.arange(len(rows)) % 5 == 4
    weights = train_ftrl([r for r, c in zip(rows, checked) if not c], np.eye(len(languages))[label[~checked]], len(idf),
                         rate=1.0, l1=0.05, l2=0.01)
    logits = np.array([v @ weights[a] + weights[-1] for (a, v), c in zip(rows, checked) if c])
    return LanguageModel(languages, idf, weights.astype(np.float32), fit_temperature(logits, label[checked]))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score); ``und`` with score 0 for a null text, one without letters, or an untrained model."""
    python_ready()

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series, lettered: pd.Series) -> pd.DataFrame:
        found = []
        for text, usable in zip(texts, lettered):
            if not usable or not model.languages:
                found.append((UNKNOWN, 0.0))
                continue
            at, value = tf_idf(text, model.idf)
            shares = softmax((value @ model.weights[at] + model.weights[-1]) / model.temperature)
            found.append((model.languages[shares.argmax()], float(shares.max())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """One row per document: the predicted language of its whole text and the model's calibrated probability.

    The model learns from this table's rows outside the held-out fold. Without any labelled row
    every document is ``und``. Null languages are not learned from; null ids are. Repeated rows
    are predicted alike. An empty table gives no rows. Other columns are ignored.
    """
    model = train_language_model(docs, rows_per_language)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def keep_identified(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents, unchanged, whose language is known with at least the given probability."""
    model = train_language_model(docs, rows_per_language)
    found = docs.select(F.struct("*").alias("row"), predict_language(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
