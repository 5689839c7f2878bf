"""Feature preparation: validation, train/test splits and categorical indexing."""

from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.functions.numbers import (
    is_finite,
    numeric_array_literal,
    deterministic_uniform,
)

MAX_CLASSES = 100
MAX_CATEGORIES = 4


class EmptyTrainingSetError(ValueError):
    """Raised when there are no rows to fit a model on."""


def is_complete(features: Column, num_features: int) -> Column:
    """Check that an array contains exactly ``num_features`` finite numbers. The result is never null."""
    return (
        features.isNotNull()
        & (F.size(features) == num_features)
        & F.forall(features, is_finite)
    )


def is_class_label(label: Column) -> Column:
    """Check that a label is a non-negative integer less than ``MAX_CLASSES``."""
    return label.between(0, MAX_CLASSES - 1) & (label == F.rint(label))


def with_vectors(df: DataFrame) -> DataFrame:
    """Convert complete ``features`` arrays to vectors.

    Adding zero normalizes -0.0 so that it is not indexed as a separate category.
    """
    return df.withColumn(
        "features", array_to_vector(F.transform("features", lambda value: value + 0.0))
    )


def with_train_flag(
    df: DataFrame, key: str, fraction: float = 0.7, seed: int = 0
) -> DataFrame:
    """Add an ``is_train`` column that is true with probability ``fraction``.

    For a given seed, the flag depends only on the row's unique ``key``, so it is stable across retries
    and repartitioning.
    """
    return df.withColumn("is_train", deterministic_uniform(key, seed) < fraction)


def split_for_training(
    df: DataFrame, key: str, fraction: float = 0.7, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint training and test sets that cover every row, using ``with_train_flag``."""
    flagged = with_train_flag(df, key, fraction, seed)
    return flagged.filter("is_train"), flagged.filter("NOT is_train")


def fit_vector_indexer(
    df: DataFrame, input_col: str = "features"
) -> VectorIndexerModel:
    """Fit an indexer that treats features with at most ``MAX_CATEGORIES`` distinct values as categorical.

    Zero is indexed first, then the other values in ascending order. The model adds ``indexed_features``,
    mapping unseen values to the next unused index.
    """
    if df.isEmpty():
        raise EmptyTrainingSetError("There is no usable row")
    return VectorIndexer(
        maxCategories=MAX_CATEGORIES,
        inputCol=input_col,
        outputCol="indexed_features",
        handleInvalid="keep",
    ).fit(df)


def explode_indexed_features(
    df: DataFrame, key: str, indexer: VectorIndexerModel
) -> DataFrame:
    """Return ``(key, slot, indexed_value, categories)`` per row and feature. Continuous features have 0 categories."""
    category_maps = indexer.categoryMaps
    cardinalities = numeric_array_literal(
        (len(category_maps.get(i, ())) for i in range(indexer.numFeatures)), "int"
    )
    exploded = F.posexplode_outer(vector_to_array("indexed_features")).alias(
        "slot", "indexed_value"
    )
    return (
        indexer.transform(df)
        .select(key, exploded)
        .withColumn("categories", F.get(cardinalities, "slot"))
    )
