"""Decision tree evaluation metrics and cross-validation of tree depth."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.functions.numbers import deterministic_uniform
from crosscut.operators.trees.features import (
    EmptyTrainingSetError,
    fit_vector_indexer,
    with_vectors,
)
from crosscut.operators.trees.model import TreeModel
from crosscut.operators.trees.rules import Node


def _with_global_aggregates(counts: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregate columns to a small DataFrame with at most one row per pair of classes."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return counts.agg(F.collect_list(F.struct("*")).alias("rows"), *agg_exprs).select(
        F.inline("rows"), *aggregates
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return ``(label, prediction, row_count)`` per observed pair, with the overall ``accuracy`` and ``test_error``."""
    counts = predictions.groupBy("label", "prediction").agg(
        F.count("*").alias("row_count")
    )
    accuracy = F.expr("sum(IF(label = prediction, row_count, 0)) / sum(row_count)")
    return _with_global_aggregates(counts, accuracy=accuracy, test_error=1 - accuracy)


def compute_holdout_errors(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return total, test and misclassified row counts per ``label``, with the overall test error.

    A null ``prediction`` counts as misclassified.
    """
    error_flags = test_df.selectExpr(
        "label", "prediction IS DISTINCT FROM label AS is_wrong"
    )
    counts = (
        error_flags.unionByName(train_df.select("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.count("*").alias("row_count"),
            F.count("is_wrong").alias("test_count"),
            F.count_if("is_wrong").alias("wrong_count"),
        )
    )
    return _with_global_aggregates(
        counts, test_error=F.try_divide(F.sum("wrong_count"), F.sum("test_count"))
    )


def cross_validate_depths(
    df: DataFrame, key: str, max_depth: int, num_folds: int = 3, seed: int = 0
) -> DataFrame:
    """Cross-validate depths 1 to ``max_depth``, returning ``(max_depth, scored_rows, accuracy, is_best)`` for each.

    ``features`` must be an array column. Truncating a greedy tree gives the tree for any smaller depth, so one
    tree per fold covers all depths and a single scan scores them all. If a fold has an empty training set,
    its rows count as misclassified.
    """
    folds_df = df.withColumn(
        "fold", F.floor(deterministic_uniform(key, seed) * num_folds)
    )
    vectors = with_vectors(folds_df)
    indexer = fit_vector_indexer(vectors)

    @inheritable_thread_target(df.sparkSession)
    def fit_fold(holdout_fold: int) -> Node:
        try:
            return TreeModel.fit(
                vectors.filter(F.col("fold") != holdout_fold), indexer, max_depth
            ).rules()
        except EmptyTrainingSetError:
            return Node(prediction=None)

    with ThreadPoolExecutor(num_folds) as pool:
        trees = list(pool.map(fit_fold, range(num_folds)))

    def count_correct(depth: int) -> Column:
        fold_predictions = (
            F.when(F.col("fold") == fold, tree.predict(depth))
            for fold, tree in enumerate(trees)
        )
        return F.count_if(F.coalesce(*fold_predictions) == F.col("label"))

    correct_counts = F.array(*map(count_correct, range(1, max_depth + 1)))
    totals = folds_df.agg(
        F.count("*").alias("scored_rows"), correct_counts.alias("all_hits")
    )
    return totals.selectExpr("*", "posexplode(all_hits) AS (index, hits)").selectExpr(
        "index + 1 AS max_depth",
        "scored_rows",
        "hits / scored_rows AS accuracy",
        "index + 1 = array_position(all_hits, array_max(all_hits)) AS is_best",
    )
