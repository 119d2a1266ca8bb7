"""Saved tree-ensemble models stored as node tables, and the operators that use them.

A node table has one row per node: (model_name, tree_id, node_id, feature,
threshold, left, right, missing_left, value, cover, gain). A row goes left
when its feature value is <= threshold; a null or NaN value goes left when
missing_left is true. The margin is the sum of the reached leaves' values and
the probability is the logistic of the margin.

Models of every size take the same way: the node table is read once as flat
arrays of about 50 bytes a node and broadcast, and Arrow batches of rows walk
down the trees together. A model's size does not grow with the rows it scores.

Incomplete node rows are read as follows, the same way by every operator: a
split without a threshold sends every row down its missing-value branch; a
split with a missing or unknown child sends every row to the other child; a
split without any child is a leaf; a null missing_left means right; a leaf
without a value adds 0, as does a tree without a root.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskdesk import schema as S
from riskdesk.functions.risk import sigmoid
from riskdesk.session import ship_package

NODE_KEY = ["model_name", "tree_id", "node_id"]


@dataclass
class Tree:
    """One tree as arrays over its nodes, the root first. Both children of a leaf are the leaf itself."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def values(self, x: np.ndarray) -> np.ndarray:
        """The value of the leaf that each feature row reaches; NaN marks a missing feature."""
        at, walking = np.zeros(len(x), np.int64), np.arange(len(x))
        while True:
            walking = walking[self.left[at[walking]] != at[walking]]
            if not len(walking):
                return self.value[at]
            node = at[walking]
            v, threshold = x[walking, self.feature[node]], self.threshold[node]
            goes_left = np.where(np.isnan(v) | np.isnan(threshold), self.missing_left[node], v <= threshold)
            at[walking] = np.where(goes_left, self.left[node], self.right[node])


def _tree(part: pa.Table) -> Tree | None:
    """The tree of one tree's node rows, sorted by node_id; None without a root."""
    column = lambda name, default: part[name].combine_chunks().fill_null(default).to_numpy(zero_copy_only=False)
    ids, own = column("node_id", -1), np.arange(part.num_rows)
    if 0 not in ids:
        return None

    def child(name: str) -> np.ndarray:
        wanted = column(name, -1)
        place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
        return np.where((wanted >= 0) & (ids[place] == wanted), place, -1)

    feature, left, right = column("feature", -1), child("left"), child("right")
    leaf = (feature < 0) | ((left < 0) & (right < 0))
    left, right = np.where(left < 0, right, left), np.where(right < 0, left, right)
    left, right = np.where(leaf, own, left), np.where(leaf, own, right)
    parents = np.bincount(np.concatenate([left[~leaf], right[~leaf & (left != right)]]), minlength=len(ids))
    if parents.max(initial=0) > 1 or parents[ids == 0].any():
        raise ValueError("a node is reached from several splits: not a tree")
    order = np.argsort(ids != 0, kind="stable")
    place = np.argsort(order)
    return Tree(np.maximum(feature, 0)[order], column("threshold", math.nan)[order], place[left[order]], place[right[order]],
                column("missing_left", False)[order], np.nan_to_num(column("value", 0.0))[order], column("cover", 0.0)[order])


def load_trees(nodes: DataFrame, models: list[str] | None = None) -> dict[str, list[Tree]]:
    """The trees of the given models, or of all, in tree order.

    Repeated node rows (the same model, tree and node) are copies and kept once.
    """
    selected = nodes if models is None else nodes.where(F.col("model_name").isin(models))
    table = (selected.dropDuplicates(NODE_KEY).where("node_id >= 0")
             .select("model_name", "tree_id", *[F.col(c).cast("long") for c in ("node_id", "feature", "left", "right")],
                     "missing_left", *[F.col(c).cast("double") for c in ("threshold", "value", "cover")])
             .toArrow().sort_by([(c, "ascending") for c in NODE_KEY]))
    names, ids = table["model_name"].to_numpy(), table["tree_id"].to_numpy()
    starts = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (ids[1:] != ids[:-1]))) if len(ids) else []
    found: dict[str, list[Tree]] = {name: [] for name in models or []}
    for start, end in zip(starts, np.append(starts[1:], len(ids))):
        trees = found.setdefault(names[start], [])
        if tree := _tree(table.slice(start, end - start)):
            trees.append(tree)
    return found


def _share(spark: SparkSession, models: dict[str, list[Tree]]) -> Broadcast:
    """Broadcast models as plain arrays, which executors can read without this package."""
    return spark.sparkContext.broadcast({name: [astuple(tree) for tree in trees] for name, trees in models.items()})


def _shared_models(shared: Broadcast) -> dict[str, list[Tree]]:
    return {name: [Tree(*arrays) for arrays in trees] for name, trees in shared.value.items()}


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------

def _feature_rows(features: DataFrame, keep: list[str], names: list[str]) -> DataFrame:
    """The kept columns, then the features as doubles."""
    return features.select(*keep, *[F.col(n).cast("double").alias(f"_f{i}") for i, n in enumerate(names)])


def _matrix(batch: pa.RecordBatch, kept: int) -> np.ndarray:
    """The feature columns that follow the kept ones; null becomes NaN."""
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[kept:]])


def score(features: DataFrame, nodes: DataFrame, model: str, feature_names: list[str] | None = None,
          keep: list[str] | None = None) -> DataFrame:
    """keep columns, model_name, margin and probability for every feature row."""
    return score_all(features, nodes, [model], keep, feature_names)


def score_all(features: DataFrame, nodes: DataFrame, models: list[str] | None = None,
              keep: list[str] | None = None, feature_names: list[str] | None = None) -> DataFrame:
    """Long table (keep..., model_name, margin, probability) for several models from one scan."""
    keep = keep or [S.KEY]
    ship_package()
    rows = _feature_rows(features, keep, feature_names or S.FEATURE_NAMES)
    shared = _share(features.sparkSession, load_trees(nodes, models))
    kept = len(keep)
    out = T.StructType(rows.schema.fields[:kept]).add("model_name", "string").add("margin", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _shared_models(shared)
        for batch in batches:
            x = _matrix(batch, kept)
            for name, trees in loaded.items():
                margin = sum((t.values(x) for t in trees), np.zeros(len(x)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:kept], pa.array([name] * len(x), pa.string()), pa.array(margin)], names=out.names)

    return rows.mapInArrow(run, out).withColumn("probability", sigmoid(F.col("margin")))


# ---------------------------------------------------------------------------
# Feature importance and per-round loss
# ---------------------------------------------------------------------------

def feature_importance(nodes: DataFrame, feature_names: list[str] | None = None, top_n: int = 20) -> DataFrame:
    """Split count, total gain and gain share per (model, feature); top ``top_n`` per model."""
    names = feature_names or S.FEATURE_NAMES
    splits = nodes.dropDuplicates(NODE_KEY).where(F.col("feature") >= 0)
    per_feature = splits.groupBy("model_name", "feature").agg(
        F.count(F.lit(1)).alias("splits"), F.sum(F.coalesce(F.col("gain"), F.lit(0.0))).alias("total_gain"))
    per_model = Window.partitionBy("model_name")
    ranked = per_feature.select(
        "model_name", "feature", "splits", "total_gain",
        F.try_divide(F.col("total_gain"), F.sum("total_gain").over(per_model)).alias("importance"))
    ranked = ranked.withColumn("rank", F.row_number().over(
        per_model.orderBy(F.col("importance").desc_nulls_last(), F.col("feature"))).cast("int"))
    label = F.array(*[F.lit(n) for n in names])
    feature_name = F.coalesce(F.element_at(label, F.col("feature") + 1),
                              F.concat(F.lit("emb_"), (F.col("feature") - len(names)).cast("string")))
    return ranked.where(F.col("rank") <= top_n).select(
        "model_name", feature_name.alias("feature"), F.col("splits").cast("long"), "total_gain",
        "importance", "rank")


def holdout_loss(features: DataFrame, nodes: DataFrame, label: str = S.LABEL, models: list[str] | None = None,
                 feature_names: list[str] | None = None) -> DataFrame:
    """Mean log-loss of each model after its first t trees, for every t from 1 to its number of trees.

    Every batch of rows gives one partial sum per model and t, so what is
    shuffled does not grow with the rows. Rows without a label are left out.
    """
    ship_package()
    rows = _feature_rows(features.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double")),
                         [label], feature_names or S.FEATURE_NAMES)
    shared = _share(features.sparkSession, load_trees(nodes, models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _shared_models(shared)
        for batch in batches:
            x, sign = _matrix(batch, 1), 1 - 2 * batch.column(0).to_numpy()
            for name, trees in loaded.items():
                margin, losses = np.zeros(len(x)), []
                for tree in trees:
                    margin += tree.values(x)
                    losses.append(np.logaddexp(0, sign * margin).sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(trees), pa.string()), pa.array(range(1, len(trees) + 1), pa.int32()),
                     pa.array(losses, pa.float64()), pa.array([len(x)] * len(trees), pa.int64())],
                    names=["model_name", "rounds", "loss", "n"])

    return (rows.mapInArrow(run, "model_name string, rounds int, loss double, n long").groupBy("model_name", "rounds")
            .agg(F.try_divide(F.sum("loss"), F.sum("n")).alias("log_loss")))


# ---------------------------------------------------------------------------
# Path-dependent Shapley contributions
# ---------------------------------------------------------------------------

#: Size in numbers up to which contributions are tabled for the leaves of one width; beyond it each row's are worked out.
MOST_TABLED = 8_000_000
#: Leaf tables and row comparisons held at once, in numbers.
WORK_SIZE = 4_000_000


@dataclass
class Leaves:
    """Leaves with equally many distinct features on their paths, one line each.

    A row follows the path on a feature when its value lies above low and at most at high, or, if it is
    missing, when missing says so. fraction is the share of training rows that follow it.
    """
    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    missing: np.ndarray
    fraction: np.ndarray


def leaves_by_width(trees: Iterable[Tree]) -> dict[int, Leaves]:
    """All leaves, grouped by the number of distinct features on their path."""
    found: dict[int, list[tuple]] = {}
    for tree in trees:
        ahead: list[tuple[int, dict[int, tuple]]] = [(0, {})]
        while ahead:
            node, path = ahead.pop()
            left, right, feature = int(tree.left[node]), int(tree.right[node]), int(tree.feature[node])
            if left == node:
                found.setdefault(len(path), []).append((float(tree.value[node]), list(path), *zip(*path.values())))
                continue
            if left == right:
                ahead.append((left, path))
                continue
            low, high, missing, fraction = path.get(feature, (-math.inf, math.inf, True, 1.0))
            threshold, missing_left = float(tree.threshold[node]), bool(tree.missing_left[node])
            for child, went_left in ((right, False), (left, True)):
                share = fraction * (tree.cover[child] / tree.cover[node] if tree.cover[node] else 0.0)
                if math.isnan(threshold):
                    # Every row takes the missing-value branch.
                    interval = (low, high) if missing_left == went_left else (math.inf, -math.inf)
                else:
                    interval = (low, min(high, threshold)) if went_left else (max(low, threshold), high)
                ahead.append((child, path | {feature: (*interval, missing and missing_left == went_left, share)}))
    kinds = (np.float64, np.int64, np.float64, np.float64, bool, np.float64)
    return {width: Leaves(*(np.array(column, kind) for column, kind in zip(zip(*leaves), kinds))) if width else Leaves(
        np.array([leaf[0] for leaf in leaves]), *[np.empty((len(leaves), 0), kind) for kind in kinds[1:]]) for width, leaves in found.items()}


def _shapley_weights(u: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(u - 1 - k) / math.factorial(u) for k in range(u)])


def path_contributions(followed: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf worth 1, for each feature (last axis) of its path.

    The leaf's share of v(S) is prod_j (o_j if j in S else z_j), a product game over the path's features with o_j
    whether the row follows the path on feature j and z_j the cover fraction. The Shapley value of feature i is then
    (o_i - z_i) sum_k w_k e_k, where e_k is the t^k coefficient of prod_{j != i} (z_j + o_j t).
    """
    width, found = followed.shape[-1], []
    for i in range(width):
        terms = [np.ones(np.broadcast_shapes(followed.shape, fraction.shape)[:-1])]
        for j in range(width):
            if j != i:
                z, o = fraction[..., j], followed[..., j]
                terms = [(terms[k] * z if k < len(terms) else 0) + (terms[k - 1] * o if k else 0) for k in range(len(terms) + 1)]
        found.append((followed[..., i] - fraction[..., i]) * sum(w * t for w, t in zip(_shapley_weights(width), terms)))
    return np.stack(found, axis=-1)


class Explainer:
    """Path-dependent Shapley values of a model's margin.

    Which of its path's features a row follows decides what a leaf contributes. All such patterns are worked out once
    for each leaf, so that a row only looks its own up.
    """

    def __init__(self, trees: Iterable[Tree]):
        self.groups = leaves_by_width(trees)
        self.base = sum(float((g.value * g.fraction.prod(axis=1)).sum()) for g in self.groups.values())
        self.tables = {width: self._table(width, leaves) for width, leaves in self.groups.items()
                       if 0 < leaves.feature.size * 2.0 ** width <= MOST_TABLED}

    @staticmethod
    def _table(width: int, leaves: Leaves) -> np.ndarray:
        patterns = (np.arange(2 ** width)[:, None] >> np.arange(width) & 1).astype(float)
        return path_contributions(patterns[None], leaves.fraction[:, None]) * leaves.value[:, None, None]

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Base values and contributions for a batch of feature rows; NaN marks a missing value."""
        found = np.zeros(x.shape)
        for width, leaves in self.groups.items():
            if not width:
                continue
            # Contributions to one feature stand side by side, so that they add up in one step.
            order = np.argsort(leaves.feature.ravel(), kind="stable")
            features, starts = np.unique(leaves.feature.ravel()[order], return_index=True)
            rows = max(1, WORK_SIZE // (leaves.feature.size * (1 if width in self.tables else width)))
            for start in range(0, len(x), rows):
                value = x[start:start + rows][:, leaves.feature]
                inside = ((value > leaves.low) | (leaves.low == -math.inf)) & (value <= leaves.high)
                followed = np.where(np.isnan(value), leaves.missing, inside)
                if width in self.tables:
                    added = self.tables[width][np.arange(len(leaves.value)), followed @ (1 << np.arange(width))]
                else:
                    added = path_contributions(followed.astype(float), leaves.fraction) * leaves.value[:, None]
                found[start:start + rows, features] += np.add.reduceat(added.reshape(len(value), -1)[:, order], starts, axis=1)
        return np.full(len(x), self.base), found


def shap_values(features: DataFrame, nodes: DataFrame, model: str, feature_names: list[str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """keep columns, base_value and the per-feature contributions (array in feature order)."""
    return explained_scores(features, nodes, model, feature_names, keep).drop("_margin")


def explained_scores(features: DataFrame, nodes: DataFrame, model: str, feature_names: list[str] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """keep columns, _margin, base_value and contributions, from one pass over the rows and one load of the model."""
    keep = keep or [S.KEY]
    ship_package()
    rows = _feature_rows(features, keep, feature_names or S.FEATURE_NAMES)
    shared = _share(features.sparkSession, load_trees(nodes, [model]))
    kept = len(keep)
    out = (T.StructType(rows.schema.fields[:kept]).add("_margin", "double").add("base_value", "double")
           .add("contributions", T.ArrayType(T.DoubleType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, explain = _shared_models(shared)[model], None
        for batch in batches:
            x = _matrix(batch, kept)
            n, width = x.shape
            margin = sum((t.values(x) for t in trees), np.zeros(n))
            explain = explain or Explainer(trees)
            base, phi = explain(x)
            ends = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(margin), pa.array(base), pa.ListArray.from_arrays(ends, pa.array(phi.reshape(-1)))],
                names=out.names)

    return rows.mapInArrow(run, out)
