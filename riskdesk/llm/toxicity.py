"""Toxicity scores by weak supervision.

Many voters, each a word list or a pattern, look at a text. Some lists are given; others are
found in labelled texts, which covers languages and slang that no given list has. A generative
model of the votes estimates how often each voter is right and which of them repeat one another.
Its posterior labels train a linear classifier over words and word stems, which scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from riskdesk.llm.common import checkpoint, chosen_by_hash, first_of_each, held_out, python_ready, whole_text
from riskdesk.llm.linear import train_ftrl

#: Labelled documents that word lists are found in, and documents the classifier is fitted on, at most.
LABELLED_ROWS = 6000
TRAINING_ROWS = 8000
THRESHOLD = 0.3
STEM_LENGTHS = (4, 6, 8)
#: Stems found in labelled texts, at most, and the voters they are dealt out to.
FOUND_STEMS, FOUND_VOTERS = 64, 4

#: Insulting words by kind. Each list is one voter.
LEXICONS = {
    "intelligence": "idiot idiots idiotic moron morons moronic stupid stupidity imbecile dumb dumbass fool foolish cretin dimwit halfwit retard retarded",
    "worth": "worthless useless loser losers trash garbage scum filth vermin waste nobody failure",
    "contempt": "pathetic disgusting despicable vile repulsive revolting hideous gross shameful ugly",
    "mockery": "clown clowns joke laughable ridiculous crybaby coward cowards liar liars hypocrite",
    "profanity": "shit bullshit fuck fucking fucker fucked bitch bastard asshole damn crap piss dick whore slut",
    "threat": "kill murder strangle stab hang shoot burn destroy hurt suffer",
    "french": "imbécile crétin connard connasse salope putain merde abruti débile ordure",
    "german": "vollidiot dummkopf arschloch scheiße scheiss hurensohn schlampe trottel abschaum wichser",
    "spanish": "idiota estúpido estúpida imbécil pendejo cabrón puta mierda gilipollas basura",
}
PATTERNS = ("several kinds", "repeated", "aimed at a person")
WORDS = re.compile(r"[^\W\d_]+")
KIND = {word: 1 << i for i, words in enumerate(LEXICONS.values()) for word in words.split()}
AIMED = re.compile(r"\b(?:you|your|he|she|they|tu|vous|du|ihr|sie|eres|usted)\W+(?:\w+\W+){0,3}(?:%s)\b" % "|".join(KIND))
VOTERS = len(LEXICONS) + FOUND_VOTERS + len(PATTERNS)


def votes(text: str, kinds: dict[str, int], stems: dict[str, int]) -> int:
    """The voters that call the text toxic, as bits: given word lists, found stems, then patterns.

    kinds has the bit of each listed word, and stems that of each found stem.
    """
    lowered = text.lower()
    words = WORDS.findall(lowered)
    hits = [kinds[w] for w in words if w in kinds]
    distinct = set(words)
    for length in STEM_LENGTHS if stems else ():
        hits += [stems[w[:length]] for w in distinct if w[:length] in stems]
    if not hits:
        return 0
    found = int(np.bitwise_or.reduce(hits))
    base = 1 << len(LEXICONS) + FOUND_VOTERS
    return (found | base * (found.bit_count() > 1) | 2 * base * (len(hits) > 2)
            | 4 * base * bool(AIMED.search(lowered)))


def features(text: str) -> set[str]:
    """The text's distinct words and their stems."""
    words = set(WORDS.findall(text.lower()))
    return words.union(*({w[:length] for w in words} for length in STEM_LENGTHS))


@dataclass
class Sample:
    """Features of some documents: numbers into the names, by document."""
    names: np.ndarray
    rows: list[np.ndarray]
    tag: np.ndarray


def _sample(texts: DataFrame, chosen: DataFrame) -> Sample:
    """Features of the chosen documents (doc_id, tag), of which there is a fixed number at most."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                [sorted(features(t.as_py())) for t in batch.column(2)], pa.list_(pa.string()))], ["doc_id", "tag", "names"])

    found = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("tag").cast("int"), "text")
             .mapInArrow(extract, "doc_id long, tag int, names array<string>").toArrow().sort_by("doc_id").combine_chunks())
    if not found.num_rows:
        return Sample(np.empty(0, object), [], np.empty(0, int))
    lists = pa.concat_arrays(found["names"].chunks)
    coded = lists.flatten().dictionary_encode()
    numbers, ends = coded.indices.to_numpy(), np.cumsum([len(x) for x in lists])
    # A name in one or two documents tells nothing about others.
    shared = np.bincount(numbers, minlength=len(coded.dictionary)) > 2
    renumbered = np.cumsum(shared) - 1
    rows = [renumbered[r[shared[r]]] for r in np.split(numbers, ends[:-1])]
    return Sample(coded.dictionary.filter(pa.array(shared)).to_numpy(zero_copy_only=False), rows, found["tag"].to_numpy())


def telling_stems(sample: Sample, count: int = FOUND_STEMS) -> list[str]:
    """Stems of labelled texts (tag 1 for toxic) that mark toxic ones, each covering texts the earlier ones do not.

    A stem counts only if it is toxic too often for chance, given how many stems were looked at.
    """
    toxic = sample.tag == 1
    if not toxic.any() or toxic.all():
        return []
    stem = np.array([len(n) in STEM_LENGTHS for n in sample.names])
    size = len(sample.names)
    tally = lambda chosen: np.bincount(np.concatenate([sample.rows[i] for i in np.flatnonzero(chosen)] or [np.empty(0, int)]), minlength=size)
    clean, rate, covered, found = tally(~toxic), toxic.mean(), np.zeros(len(toxic), bool), []
    for _ in range(count):
        new = tally(toxic & ~covered)
        share = np.clip(new / np.maximum(new + clean, 1), 1e-9, 1 - 1e-9)
        surprise = (new + clean) * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate)))
        telling = stem & (share > 0.9) & (surprise > np.log(size / 0.01))
        if not telling.any():
            break
        best = int(np.argmax(np.where(telling, new - 5 * clean, -np.inf)))
        found.append(str(sample.names[best]))
        covered |= np.array([best in r for r in sample.rows])
    return found


def label_posteriors(counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """Probability that a text is toxic, for each of the 2**VOTERS combinations of votes.

    counts has a row for each combination: texts without a label, labelled clean and labelled toxic.
    Expectation maximisation estimates how often each voter speaks up on toxic and on clean texts.
    A voter that keeps silent says nothing, since most know one language or kind of insult only; texts on
    which all keep silent are as often toxic as labelled ones are. Voters that agree more than their accuracy explains share their weight.
    """
    fired = (np.arange(len(counts))[:, None] >> np.arange(VOTERS) & 1).astype(float)
    silent = (counts[0, 2] + 0.02) / (counts[0, 1] + counts[0, 2] + 1)
    posterior = np.where(fired.any(axis=1), 0.8, silent)
    weight = np.ones(VOTERS)
    for step in range(steps):
        toxic = counts[:, 0] * posterior + counts[:, 2]
        clean = counts[:, 0] * (1 - posterior) + counts[:, 1]
        speaks = [(share @ fired + prior) / (share.sum() + prior + 1) for share, prior in ((clean, 0.01), (toxic, 0.5))]
        if step % 10 == 9:
            weight = 1.0 / (1.0 + sum(_correlation(fired, share, p) for share, p in zip((clean, toxic), speaks)) / 2)
        odds = np.log((toxic.sum() + 1) / (clean.sum() + 1)) + fired @ (weight * np.log(speaks[1] / speaks[0]))
        posterior = np.where(fired.any(axis=1), 1 / (1 + np.exp(-np.clip(odds, -30, 30))), silent)
    return posterior


def _correlation(fired: np.ndarray, share: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Each voter's summed positive correlation with the others within one class."""
    apart = fired - mean
    covariance = (apart * share[:, None]).T @ apart / max(share.sum(), 1)
    scale = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    related = np.maximum(covariance / np.outer(scale, scale), 0)
    return np.minimum(related, 1).sum(axis=0) - np.minimum(np.diag(related), 1)


def harmless_words(sample: Sample) -> set[str]:
    """Names that labelled texts contain at least as often when clean: slurs in one language can be plain words in another."""
    count = lambda chosen: np.bincount(np.concatenate([sample.rows[i] for i in np.flatnonzero(chosen)] or [np.empty(0, int)]),
                                       minlength=len(sample.names)) / max(chosen.sum(), 1)
    return set(sample.names[count(sample.tag == 0) >= count(sample.tag == 1)]) if len(sample.rows) else set()


@dataclass
class ToxicityModel:
    """Weights of the words and stems that have one, and the intercept."""
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str) -> float:
        total = self.intercept + sum(self.weights[f] for f in features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _some_of_each(rows: DataFrame, group: Column, count: int) -> DataFrame:
    """doc_id and tag of at most count documents of each group, chosen by a hash of doc_id."""
    return first_of_each(chosen_by_hash(rows, group, count, "doc_id"), count).select("doc_id", "tag")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
                         training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Find stems, fit the vote model and the classifier on rows outside the held-out fold.

    Stems are found in at most labelled_rows labelled documents. All rows' votes are counted, with
    their label where there is one. The classifier is fitted on at most training_rows documents, weighted to
    stand for all. Documents are chosen by a hash of doc_id.
    """
    python_ready()
    known = (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
             .where(~held_out("doc_id") & F.col("doc_id").isNotNull()))
    marks = (labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("toxic").alias("tag")).where(~held_out("doc_id")))
    labelled = _sample(known, checkpoint(_some_of_each(marks, F.col("tag"), labelled_rows // 2)))
    stems = {stem: 1 << len(LEXICONS) + i % FOUND_VOTERS for i, stem in enumerate(telling_stems(labelled))}
    harmless = harmless_words(labelled)
    kinds = {word: bit for word, bit in KIND.items() if word not in harmless}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([votes(t.as_py(), kinds, stems) for t in batch.column(1)], pa.int32())],
                                             ["doc_id", "tag"])

    voted = checkpoint(known.mapInArrow(vote, "doc_id long, tag int"))
    counts = np.zeros((1 << VOTERS, 3))
    marks = marks.withColumnRenamed("tag", "toxic")
    for row in voted.join(marks, "doc_id", "left").groupBy("tag", "toxic").count().collect():
        counts[row.tag, 0 if row.toxic is None else int(row.toxic) + 1] = row["count"]
    posterior = label_posteriors(counts)

    sample = _sample(known, checkpoint(_some_of_each(voted, F.col("tag") != 0, training_rows // 2)))
    if not len(sample.rows):
        return ToxicityModel()
    any_vote, share = sample.tag != 0, counts.sum(axis=1)
    weight = np.where(any_vote, share[1:].sum() / max(any_vote.sum(), 1), share[0] / max((~any_vote).sum(), 1))
    toxic = posterior[sample.tag]
    fitted = train_ftrl([(r, np.ones(len(r))) for r in sample.rows], np.stack([1 - toxic, toxic], axis=1), len(sample.names),
                        weight / weight.mean(), rate=0.3, l1=3.0, l2=0.1)
    margin = fitted[:, 1] - fitted[:, 0]
    return ToxicityModel(float(margin[-1]), {str(sample.names[i]): float(margin[i]) for i in np.flatnonzero(margin[:-1])})


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    python_ready()

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its toxicity between 0 and 1, and whether that reaches the threshold.

    labels has columns doc_id and toxic; other values than 0 and 1 are ignored, and one toxic label outweighs
    clean ones for the same id. Null and empty texts are scored as texts without words. Without any row to
    learn from every score is 0.5. Repeated rows are scored alike. An empty table gives no rows. Other columns are ignored.
    """
    model = train_toxicity_model(docs, labels)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
