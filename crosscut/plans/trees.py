"""Decision tree jobs for the dense ``labeled_points`` and sparse ``libsvm_lines`` tables."""

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.operators.partitioning import ensure_min_parallelism
from crosscut.operators.trees import evaluation, features, splits
from crosscut.operators.trees.model import TreeModel
from crosscut.operators.trees.rules import RULES_SCHEMA, Node
from crosscut.sources.libsvm import (
    parse_libsvm,
    parse_libsvm_reindexed,
    explode_sparse_vectors,
)
from crosscut.sources.tables import from_records, load_table, store_table
from crosscut.storage import new_scratch_path

Job = Callable[[SparkSession, str], DataFrame]

NUM_FEATURES = 16

# Hand-written baseline that trained trees should outperform.
EXAMPLE_TREE = Node(
    slot=4,
    threshold=0.5,
    left=Node(slot=5, threshold=40, left=Node(0), right=Node(1)),
    right=Node(slot=2, left_values=(20, 40), left=Node(2), right=Node(1)),
)


def _empty_without_training_rows(schema: str) -> Callable[[Job], Job]:
    """Decorate a job to return an empty DataFrame with ``schema`` when the training set is empty."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return job(spark, data_dir)
            except features.EmptyTrainingSetError:
                return from_records(spark, [], schema)

        return wrapper

    return decorator


def _load_complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labeled_points").filter(
        features.is_complete(F.col("features"), NUM_FEATURES)
    )


def load_usable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points usable for training: those with complete features and a valid class label."""
    return _load_complete_points(spark, data_dir).filter(
        features.is_class_label(F.col("label"))
    )


def _load_usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_vectors(load_usable_points(spark, data_dir))


def _load_unlabeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_vectors(
        _load_complete_points(spark, data_dir).filter("label IS NULL")
    )


def _with_null_predictions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(("prediction", "confidence"), F.lit(None).cast("double"))
    )


def classify_libsvm_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Train a tree on 70% of the lines in LIBSVM files and report per-label errors on the holdout set.

    Writes the ``model``, its human-readable ``rules``, the ``held_out`` rows with predictions and a ``quarantine``
    of invalid lines to ``output_dir``. Vectors have one slot per observed feature index, as recorded in the model's
    ``numbering``. If the split leaves the training set empty, no model is saved and predictions are null.
    """
    validation_result, index_mapping = parse_libsvm_reindexed(
        spark.read.text(input_path).toDF("line"), features.is_class_label
    )
    valid_df = validation_result.quarantine(f"{output_dir}/quarantine")
    train_df, test_df = features.split_for_training(valid_df, "line_key")
    try:
        model = replace(
            TreeModel.fit(train_df, features.fit_vector_indexer(valid_df)),
            numbering=index_mapping,
        )
    except features.EmptyTrainingSetError:
        predictions = _with_null_predictions(test_df).withColumn(
            "indexed_features", F.col("features")
        )
    else:
        model.save(f"{output_dir}/model")
        from_records(spark, [(str(model.rules()),)], "rules string").write.text(
            f"{output_dir}/rules"
        )
        predictions = model.predict(test_df)
    holdout_df = store_table(
        predictions.select("prediction", "label", "features", "indexed_features"),
        f"{output_dir}/held_out",
    )
    return evaluation.compute_holdout_errors(train_df, holdout_df).withColumnRenamed(
        "row_count", "line_count"
    )


def tree_classify_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``libsvm_lines`` as text files and run ``classify_libsvm_files`` on them."""
    scratch_dir = new_scratch_path(spark, "libsvm-tree")
    load_table(spark, data_dir, "libsvm_lines").select("line").write.text(
        f"{scratch_dir}/input"
    )
    return classify_libsvm_files(spark, f"{scratch_dir}/input", scratch_dir)


def libsvm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid lines as labeled vectors, quarantine malformed lines and return the stored vector entries."""
    lines = ensure_min_parallelism(load_table(spark, data_dir, "libsvm_lines"))
    entries = explode_sparse_vectors(
        parse_libsvm(lines).quarantine(new_scratch_path(spark, "libsvm-quarantine"))
    )
    return entries.select("line_id", "slot", "label", "feature_value", "vector_size")


@_empty_without_training_rows(
    "point_id bigint, slot int, is_categorical boolean, indexed_value double"
)
def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per usable point and feature, encoding low-cardinality features as categories."""
    vectors_df = _load_usable_vectors(spark, data_dir)
    indexed_df = features.explode_indexed_features(
        vectors_df, "point_id", features.fit_vector_indexer(vectors_df)
    )
    return indexed_df.selectExpr(
        "point_id", "slot", "categories > 0 AS is_categorical", "indexed_value"
    )


@_empty_without_training_rows(
    "point_id bigint, slot int, category_code int, is_unseen boolean"
)
def feature_index_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of unlabeled points, flagging values not seen in the usable points."""
    indexer = features.fit_vector_indexer(_load_usable_vectors(spark, data_dir))
    indexed_df = features.explode_indexed_features(
        _load_unlabeled_vectors(spark, data_dir), "point_id", indexer
    ).filter("categories > 0")
    return indexed_df.selectExpr(
        "point_id",
        "slot",
        "int(indexed_value) AS category_code",
        "indexed_value = categories AS is_unseen",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points with an ``is_train`` flag from a 70/30 train/test split."""
    train_df, test_df = features.split_for_training(
        load_table(spark, data_dir, "labeled_points"), "point_id"
    )
    return train_df.unionByName(test_df).select("point_id", "label", "is_train")


def best_split_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label impurity after the best single-threshold split on each feature."""
    return splits.find_best_splits(load_usable_points(spark, data_dir))


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 thresholds that divide each continuous feature into equal-frequency bins."""
    return splits.compute_split_candidates(
        ensure_min_parallelism(load_usable_points(spark, data_dir))
    )


@_empty_without_training_rows(RULES_SCHEMA)
def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on all usable points and return its nodes."""
    return TreeModel.fit(_load_usable_vectors(spark, data_dir)).rules().as_table(spark)


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 70% of the usable points and score them all. Predictions are null if the training split is empty."""
    vectors_df = features.with_train_flag(
        _load_usable_vectors(spark, data_dir), "point_id"
    )
    try:
        predictions = TreeModel.fit(
            vectors_df.filter("is_train"), features.fit_vector_indexer(vectors_df)
        ).predict(vectors_df)
    except features.EmptyTrainingSetError:
        predictions = _with_null_predictions(vectors_df)
    return predictions.select("point_id", "label", "is_train", "prediction")


def tree_score_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a tree, then score the unlabeled points. Predictions are null without training data."""
    model_path = new_scratch_path(spark, "tree-model")
    unlabeled_df = _load_unlabeled_vectors(spark, data_dir)
    try:
        TreeModel.fit(_load_usable_vectors(spark, data_dir)).save(model_path)
        predictions = TreeModel.load(model_path).predict(unlabeled_df)
    except features.EmptyTrainingSetError:
        predictions = _with_null_predictions(unlabeled_df)
    return predictions.select("point_id", "prediction", "confidence")


def tree_evaluate_given(
    spark: SparkSession, data_dir: str, tree: Node = EXAMPLE_TREE
) -> DataFrame:
    """Compute the confusion matrix, accuracy and error rate of ``tree`` on the usable points."""
    return evaluation.compute_confusion_matrix(
        load_usable_points(spark, data_dir).withColumn("prediction", tree.predict())
    )


@_empty_without_training_rows(
    "max_depth int, scored_rows bigint, accuracy double, is_best boolean"
)
def tree_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of tree depths 1 to 6 with three-fold cross-validation."""
    return evaluation.cross_validate_depths(
        load_usable_points(spark, data_dir), "point_id", max_depth=6
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a tree trained on all usable points."""
    try:
        importances = TreeModel.fit(_load_usable_vectors(spark, data_dir)).importances()
    except features.EmptyTrainingSetError:
        importances = [(slot, True, 0.0) for slot in range(NUM_FEATURES)]
    return from_records(
        spark, importances, "slot int, is_categorical boolean, importance double"
    )
