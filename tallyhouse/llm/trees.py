"""Compile fitted decision trees to SQL expressions.

A model's `transform` requires one row per item, and regrouping those rows by document would shuffle the text.
A SQL expression can score an array of items within the document's row, avoiding the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.session import new_scratch_path
from tallyhouse.sources.files import escape_glob


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted model as a SQL `expression` over an array named `features`. No other state needs to be persisted."""

    expression: str

    @classmethod
    def of_tree(
        cls, spark: SparkSession, model: DecisionTreeClassificationModel
    ) -> TreeEnsemble:
        """Compile a decision tree. The score is the predicted class."""
        return cls(
            _tree_to_sql({node.id: node for node in _extract_tree_nodes(spark, model)})
        )

    @classmethod
    def of_boosted(
        cls, spark: SparkSession, model: GBTClassificationModel
    ) -> TreeEnsemble:
        """Compile a GBT model. The score is the margin: the weighted sum of tree predictions, positive for class 1."""
        trees: list[dict[int, Row]] = [{} for _ in model.treeWeights]
        for row in _extract_tree_nodes(spark, model):
            trees[row.treeID][row.nodeData.id] = row.nodeData
        return cls(
            " + ".join(
                _tree_to_sql(nodes, weight)
                for nodes, weight in zip(trees, model.treeWeights)
            )
        )

    def score(self) -> Column:
        """Score each row using its `features` column."""
        return expr(self.expression)

    def score_each(self, array_column: str) -> Column:
        """Score each element in an array column of structs with a `features` field."""
        return expr(
            f"transform({array_column}.features, features -> {self.expression})"
        )


def _extract_tree_nodes(
    spark: SparkSession, model: DecisionTreeClassificationModel | GBTClassificationModel
) -> list[Row]:
    """Save the model and read back its nodes, which the Python API does not expose.

    The number of rows collected is bounded by the depth and number of trees.
    """
    model_path = new_scratch_path(spark, "trees")
    model.write().session(spark).save(model_path)
    return spark.read.parquet(escape_glob(f"{model_path}/data")).collect()


def _tree_to_sql(nodes: dict[int, Row], weight: float = 1.0, node_id: int = 0) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{weight * node.prediction!r}D"
    left, right = (
        _tree_to_sql(nodes, weight, child_id)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"if(features[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"
