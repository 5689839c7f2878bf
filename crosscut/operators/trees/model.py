"""Model that bundles a fitted vector indexer with the decision tree trained on its output."""

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut import storage
from crosscut.operators.trees.features import EmptyTrainingSetError, fit_vector_indexer
from crosscut.operators.trees.rules import Node

MAX_BINS = 32

# MLlib rejects training sets with fewer rows than a feature has categories. Replicating each row
# this many times with fractional weights produces the same tree.
_MIN_ROWS = 8


@dataclass(frozen=True)
class TreeModel:
    """An MLlib pipeline of a vector indexer and a decision tree. Rules use the original feature indices and values.

    If the features were reindexed, ``numbering`` maps each ``slot`` to its original 1-based ``index``.
    """

    pipeline: PipelineModel
    numbering: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        indexer: VectorIndexerModel | None = None,
        max_depth: int = 5,
    ) -> "TreeModel":
        """Train a decision tree on ``label`` and ``features`` using Gini impurity.

        Pass an ``indexer`` fitted on a larger dataset to ensure that dataset has no unseen categories.
        """
        if not (sample_size := len(df.select(F.lit(0)).take(_MIN_ROWS))):
            raise EmptyTrainingSetError("There is no training row")
        indexer = indexer or fit_vector_indexer(df)
        estimator = DecisionTreeClassifier(
            featuresCol="indexed_features", maxDepth=max_depth, maxBins=MAX_BINS, seed=0
        )
        encoded = indexer.transform(df).select("label", "indexed_features")
        if sample_size < _MIN_ROWS:
            encoded = encoded.withColumn(
                "weight", F.explode(F.array_repeat(F.lit(1 / _MIN_ROWS), _MIN_ROWS))
            )
            estimator.setWeightCol("weight")
        # Cache the input because MLlib scans it four times before building the tree.
        encoded.persist()
        try:
            return cls(PipelineModel([indexer, estimator.fit(encoded)]))
        finally:
            encoded.unpersist()

    @classmethod
    def load(cls, path: str) -> "TreeModel":
        spark = SparkSession.active()
        mapping_path = f"{path}/numbering"
        return cls(
            PipelineModel.load(path),
            (
                spark.read.parquet(mapping_path)
                if storage.exists(spark, mapping_path)
                else None
            ),
        )

    def save(self, path: str) -> None:
        self.pipeline.save(path)
        if self.numbering is not None:
            self.numbering.write.parquet(f"{path}/numbering")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``indexed_features``, ``prediction`` and ``confidence`` (the predicted class's leaf probability)."""
        confidence = F.array_max(vector_to_array("probability")).alias("confidence")
        return self.pipeline.transform(df).select(
            *df.columns, "indexed_features", "prediction", confidence
        )

    def importances(self) -> list[tuple[int, bool, float]]:
        """Return ``(slot, is_categorical, importance)`` for each position in the feature vector.

        Importance is the feature's fraction of the total impurity reduction.
        """
        indexer, tree = self.pipeline.stages
        categorical = set(indexer.categoryMaps)
        importances = tree.featureImportances.toArray().tolist()
        return [
            (index, index in categorical, importance)
            for index, importance in enumerate(importances)
        ]

    def _given_slots(self) -> dict[int, int]:
        """Map reindexed features to their original 0-based indices, collecting only the few used in splits."""
        if self.numbering is None:
            return {}
        used = self.numbering.filter(
            F.col("slot").isin(
                self.pipeline.stages[-1].featureImportances.indices.tolist()
            )
        )
        return {row.slot: int(row["index"]) - 1 for row in used.collect()}

    def rules(self) -> Node:
        """Convert the fitted tree to ``Node`` objects and return the root."""
        indexer, tree = self.pipeline.stages
        original_indices = self._given_slots()
        category_maps = indexer.categoryMaps

        def convert(java_node) -> Node:
            leaf = Node(
                java_node.prediction(),
                label_counts=tuple(java_node.impurityStats().stats()),
            )
            if not java_node.numDescendants():
                return leaf
            split = java_node.split()
            index = split.featureIndex()
            left = convert(java_node.leftChild())
            right = convert(java_node.rightChild())
            internal_node = replace(
                leaf, slot=original_indices.get(index, index), left=left, right=right
            )
            if index not in category_maps:
                return replace(internal_node, threshold=split.threshold())
            left_codes = set(split.leftCategories())
            left_values = sorted(
                value
                for value, code in category_maps[index].items()
                if code in left_codes
            )
            return replace(internal_node, left_values=tuple(left_values))

        # PySpark does not expose tree nodes, so read them from the underlying Java model.
        return convert(tree._java_obj.rootNode())
