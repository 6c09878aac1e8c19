"""Which features raised or lowered a score: credits along the paths through a model's trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lapselab.ml.training import FEATURES_COL, FamilyModel, vector_sources
from lapselab.sources.schemas import ALL_FEATURES

LOG_ODDS = 2.0  # the log-odds of a score are twice the weighted sum of the trees
LEAF = -1


@dataclass(frozen=True)
class TreeNodes:
    """All nodes of a model's trees in flat arrays; a leaf's children are the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    goes_left: dict[int, np.ndarray]  # categories that go left, of nodes that test a category
    depth: int

    @property
    def base(self) -> float:
        return float(self.value[self.roots].sum())

    def credits(self, vectors: np.ndarray) -> np.ndarray:
        """Sum of the changes of value at each feature, for each row of ``vectors``."""
        n, width = vectors.shape
        row = np.repeat(np.arange(n), len(self.roots))
        at = np.tile(self.roots, n)
        total = np.zeros(n * width)
        for _ in range(self.depth):
            inner = self.feature[at] != LEAF
            row, at = row[inner], at[inner]
            tested = self.feature[at]
            x = vectors[row, tested]
            left = x <= self.threshold[at]
            for node in np.intersect1d(at, list(self.goes_left)):
                here = at == node
                left[here] = np.isin(x[here], self.goes_left[node])
            after = np.where(left, self.left[at], self.right[at])
            total += np.bincount(row * width + tested, self.value[after] - self.value[at], n * width)
            at = after
        return total.reshape(n, width)


def tree_nodes(model: FamilyModel) -> TreeNodes:
    """The trees of a fitted model, each value as its share of the log-odds."""
    roots, rows, goes_left, depth = [], [], {}, 0
    for tree, weight in zip(model.trees.trees, model.trees.treeWeights):
        depth = max(depth, tree.depth)
        roots.append(len(rows))
        rows.append(None)
        todo = [(len(rows) - 1, tree._java_obj.rootNode())]
        while todo:
            i, node = todo.pop()
            value = LOG_ODDS * weight * node.prediction()
            if node.subtreeDepth() == 0:
                rows[i] = (LEAF, 0.0, i, i, value)
                continue
            test, first = node.split(), len(rows)
            rows += [None, None]
            todo += [(first, node.leftChild()), (first + 1, node.rightChild())]
            threshold = 0.0
            if test.getClass().getSimpleName() == "CategoricalSplit":
                goes_left[i] = np.array(list(test.leftCategories()))
            else:
                threshold = test.threshold()
            rows[i] = (test.featureIndex(), threshold, first, first + 1, value)
    feature, threshold, left, right, value = (np.array(c) for c in zip(*rows))
    return TreeNodes(np.array(roots), feature, threshold, left, right, value, goes_left, depth)


def credits_of(nodes: TreeNodes) -> Column:
    """The credits of a row's features, in the order of the learner's input."""

    def batch(vectors: pd.Series) -> pd.Series:
        found = nodes.credits(np.stack(vectors.to_numpy())) if len(vectors) else []
        return pd.Series(list(found), index=vectors.index, dtype=object)

    return F.pandas_udf(batch, ArrayType(DoubleType()))(vector_to_array(F.col(FEATURES_COL)))


def explained(model: FamilyModel, rows: DataFrame, keep: list[str], n_reasons: int = 3) -> DataFrame:
    """Scores of ``rows`` with ``base``, the ``contributions`` of all features and the greatest as ``reasons``.

    ``base`` and all contributions add up to the score's log-odds.  Reasons are features that
    raised the score, greatest first, equal ones in the order of the features.
    """
    nodes = tree_nodes(model)
    slots = {name: i for i, name in enumerate(vector_sources())}
    scored = model.score(rows, keep=keep, further=(credits_of(nodes).alias("credits"),))
    names = F.array(*[F.lit(n) for n in ALL_FEATURES])
    ordered = F.array(*[F.col("credits")[slots[n]] for n in ALL_FEATURES])
    ranked = F.transform("ordered", lambda v, i: F.struct((-v).alias("less"), i.alias("i")))
    raising = F.array_sort(F.filter(ranked, lambda r: r["less"] < 0))
    return scored.withColumn("ordered", ordered).select(
        *keep, "score", F.lit(nodes.base).alias("base"), F.map_from_arrays(names, F.col("ordered")).alias("contributions"),
        F.transform(F.slice(raising, 1, n_reasons), lambda r: F.get(names, r["i"])).alias("reasons"),
    )
