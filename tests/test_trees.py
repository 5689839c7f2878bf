"""Test the decision tree jobs against an exact greedy NumPy tree that evaluates every possible threshold."""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pytest

from crosscut.operators.trees.features import is_class_label
from crosscut.operators.trees.model import TreeModel
from crosscut.plans import streams, trees
from crosscut.sources import libsvm
from tests.helpers import to_multiset, settings, read_stored_rows, write_tables


class Points(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    features: np.ndarray


def load_complete_points(data_dir: str, allowed_labels) -> Points:
    rows = [
        (point_id, int(label or 0), features)
        for point_id, label, features in sorted(
            read_stored_rows(data_dir, "labeled_points")
        )
        if label in allowed_labels
        and len(features or ()) == 16
        and np.isfinite(np.array(features, float)).all()
    ]
    return Points(*map(np.array, zip(*rows)))


@pytest.fixture(scope="module")
def usable(medium_dir) -> Points:
    return load_complete_points(medium_dir, range(100))


def gini(counts: np.ndarray) -> np.ndarray:
    return 1 - ((counts / counts.sum(-1, keepdims=True)) ** 2).sum(-1)


def impurity_by_threshold(values: np.ndarray, labels: np.ndarray) -> dict[float, float]:
    order = np.argsort(values)
    cumulative_counts = np.eye(labels.max() + 1)[labels[order]].cumsum(0)
    split_indices = np.flatnonzero(np.diff(values[order]))
    left = cumulative_counts[split_indices]
    right = cumulative_counts[-1] - cumulative_counts[split_indices]
    return dict(
        zip(
            values[order][split_indices],
            (left.sum(1) * gini(left) + right.sum(1) * gini(right)) / len(labels),
        )
    )


def fit_predict_greedy_tree(
    features, labels, test_features, max_depth: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a greedy tree and return its predictions for ``test_features`` and the total gain per feature."""
    counts = np.bincount(labels)
    gains = np.zeros(features.shape[1])
    predictions = np.full(len(test_features), counts.argmax())
    if max_depth and gini(counts) and np.ptp(features, axis=0).any():
        impurity, slot, threshold = min(
            (impurity, slot, threshold)
            for slot, values in enumerate(features.T)
            for threshold, impurity in impurity_by_threshold(values, labels).items()
        )
        gains[slot] = len(labels) * (gini(counts) - impurity)
        for compare in (np.less_equal, np.greater):
            train_mask = compare(features[:, slot], threshold)
            test_mask = compare(test_features[:, slot], threshold)
            predictions[test_mask], subtree_gains = fit_predict_greedy_tree(
                features[train_mask],
                labels[train_mask],
                test_features[test_mask],
                max_depth - 1,
            )
            gains += subtree_gains
    return predictions, gains


def assert_proportion_close(flags, expected: float) -> None:
    assert abs(np.mean(flags) - expected) <= 2 / math.sqrt(len(flags))


def test_split_is_complete_unbiased_and_independent_of_partitioning(spark, medium_dir):
    rows = sorted(trees.train_test_split(spark, medium_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        read_stored_rows(medium_dir, "labeled_points", "point_id", "label")
    )
    rows_by_label = (
        [row for row in rows if row.label == label]
        for label in {row.label for row in rows}
    )
    for subset in (
        rows,
        rows[: len(rows) // 2],
        rows[len(rows) // 2 :],
        *rows_by_label,
    ):
        assert_proportion_close([row.is_train for row in subset], 0.7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert to_multiset(trees.train_test_split(spark, medium_dir)) == to_multiset(
            rows
        )


def test_best_splits_are_exact(spark, medium_dir, usable):
    actual = trees.best_split_per_slot(spark, medium_dir).collect()
    assert sorted(row.slot for row in actual) == list(
        np.flatnonzero(np.ptp(usable.features, axis=0))
    )
    for row in actual:
        impurities = impurity_by_threshold(usable.features[:, row.slot], usable.labels)
        assert row.distinct_values == len(impurities) + 1
        assert (
            impurities[row.threshold]
            == pytest.approx(row.impurity_after, abs=1e-12)
            == min(impurities.values())
        )


def test_split_candidates_are_near_their_quantiles(spark, medium_dir, usable):
    actual = sorted(trees.approx_split_candidates(spark, medium_dir).collect())
    continuous_slots = [
        slot for slot, values in enumerate(usable.features.T) if len(set(values)) > 4
    ]
    assert [row[:2] for row in actual] == [
        (slot, cut_no) for slot in continuous_slots for cut_no in range(1, 32)
    ]
    assert actual == sorted(actual, key=lambda row: (row.slot, row.cut_value))
    for slot, cut_no, threshold in actual:
        values = usable.features[:, slot]
        assert (
            threshold in values
            and np.mean(values < threshold) - 0.005
            <= cut_no / 32
            <= np.mean(values <= threshold) + 0.005
        )


def test_rule_statistics_match_rows_at_each_node(spark, medium_dir, usable):
    nodes = {
        row.node_path: row for row in trees.tree_rules(spark, medium_dir).collect()
    }

    def count_correct_in_subtree(path: str, node_mask: np.ndarray) -> int:
        node = nodes.pop(path)
        counts = np.bincount(usable.labels[node_mask])
        assert (
            len(path) <= 6
            and node.row_count == counts.sum()
            and counts[int(node.prediction)] == counts.max()
        )
        assert node.impurity == pytest.approx(gini(counts))
        if node.slot is None:
            assert node.threshold is None and node.left_values is None
            return counts.max()
        values = usable.features[:, node.slot]
        left_mask = (
            np.isin(values, np.array(node.left_values.split(","), float))
            if node.left_values
            else values <= node.threshold
        )
        return count_correct_in_subtree(
            f"{path}L", node_mask & left_mask
        ) + count_correct_in_subtree(f"{path}R", node_mask & ~left_mask)

    accuracy = count_correct_in_subtree("T", np.full(len(usable.ids), True)) / len(
        usable.ids
    )
    assert not nodes
    assert (
        accuracy
        >= np.mean(
            fit_predict_greedy_tree(usable.features, usable.labels, usable.features)[0]
            == usable.labels
        )
        - 0.05
    )


def test_held_out_accuracy(spark, medium_dir, usable):
    ids, labels, is_train, predictions = map(
        np.array, zip(*sorted(trees.tree_predict(spark, medium_dir).collect()))
    )
    assert list(ids) == list(usable.ids) and list(labels) == list(usable.labels)
    assert_proportion_close(is_train, 0.7)
    reference_predictions = fit_predict_greedy_tree(
        usable.features[is_train], usable.labels[is_train], usable.features
    )[0]
    assert np.mean((predictions == labels)[~is_train]) == pytest.approx(
        np.mean((reference_predictions == labels)[~is_train]), abs=0.05
    )


def test_reloaded_model_scores_all_unlabeled_rows(spark, medium_dir, usable):
    unlabeled = load_complete_points(medium_dir, [None])
    ids, predictions, confidences = map(
        np.array, zip(*sorted(trees.tree_score_unlabeled(spark, medium_dir).collect()))
    )
    assert (
        list(ids) == list(unlabeled.ids)
        and ((confidences > 0) & (confidences <= 1)).all()
    )
    assert (
        np.mean(
            predictions
            == fit_predict_greedy_tree(
                usable.features, usable.labels, unlabeled.features
            )[0]
        )
        >= 0.9
    )


def test_feature_importances(spark, medium_dir, usable):
    slots, is_categorical, importances = zip(
        *trees.tree_feature_importance(spark, medium_dir).collect()
    )
    gains = fit_predict_greedy_tree(usable.features, usable.labels, usable.features)[1]
    assert slots == tuple(range(16)) and list(is_categorical) == [
        len(set(values)) <= 4 for values in usable.features.T
    ]
    assert sum(importances) == pytest.approx(1) and importances == pytest.approx(
        gains / gains.sum(), abs=0.08
    )


def test_depth_selection(spark, medium_dir, usable):
    actual = trees.tree_depth_selection(spark, medium_dir).collect()
    assert [row[:2] for row in actual] == [
        (depth, len(usable.ids)) for depth in range(1, 7)
    ]
    best = max(actual, key=lambda row: row.accuracy)
    assert [row for row in actual if row.is_best] == [best]
    test_mask = usable.ids % 3 == 0
    reference_predictions = fit_predict_greedy_tree(
        usable.features[~test_mask],
        usable.labels[~test_mask],
        usable.features[test_mask],
    )[0]
    assert best.accuracy == pytest.approx(
        np.mean(reference_predictions == usable.labels[test_mask]), abs=0.05
    )


def test_stream_scoring(spark, medium_dir, usable):
    actual = streams.stream_tree_scoring(spark, medium_dir).collect()
    assert to_multiset(row[:1] for row in actual) == to_multiset(
        read_stored_rows(medium_dir, "labeled_points", "point_id")
    )
    assert all(row.is_complete == (row.prediction is not None) for row in actual)
    predictions = {row.point_id: row.prediction for row in actual if row.is_complete}
    assert sorted(predictions) == list(
        load_complete_points(medium_dir, [None, *range(-1, 100)]).ids
    )
    reference_predictions = fit_predict_greedy_tree(
        usable.features, usable.labels, usable.features
    )[0]
    assert (
        np.mean([predictions[point_id] for point_id in usable.ids] == usable.labels)
        >= np.mean(reference_predictions == usable.labels) - 0.05
    )


def test_libsvm_report(spark, medium_dir):
    labels, line_counts, test_counts, error_counts, error_rates = zip(
        *sorted(trees.tree_classify_libsvm(spark, medium_dir).collect())
    )
    loaded_df = (
        trees.libsvm_load(spark, medium_dir).select("line_id", "label").distinct()
    )
    assert to_multiset(zip(labels, line_counts)) == to_multiset(
        loaded_df.groupBy("label").count()
    )
    assert_proportion_close(np.arange(sum(line_counts)) < sum(test_counts), 0.3)
    assert (
        set(error_rates) == {sum(error_counts) / sum(test_counts)}
        and error_rates[0] < 0.13
    )


def test_libsvm_job_writes_model_rules_predictions_and_quarantine(spark, tmp_path):
    lines = [
        f"{int(number % 3 == 1)} 2:{number % 7} 2000000000:{number % 3 - 1}"
        for number in range(200)
    ]
    (tmp_path / "input.txt").write_text(
        "\n".join([*lines, "# skipped", "0.5 1:1", "1 2:x"])
    )
    report = trees.classify_libsvm_files(
        spark, f"{tmp_path}/input.txt", str(tmp_path)
    ).collect()
    assert sum(row.line_count for row in report) == 200 and report[0].test_error == 0
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line")
    ) == to_multiset([("0.5 1:1",), ("1 2:x",)])
    held_out_df = spark.read.parquet(f"{tmp_path}/held_out")
    assert held_out_df.columns == [
        "prediction",
        "label",
        "features",
        "indexed_features",
    ]
    assert held_out_df.count() == sum(row.test_count for row in report)
    expected_rules = (
        "if features[1999999999] in (-1.0, 1.0):\n  predict 0.0\nelse:\n  predict 1.0"
    )
    assert str(TreeModel.load(f"{tmp_path}/model").rules()) == expected_rules
    assert (
        spark.read.text(f"{tmp_path}/rules", wholetext=True).first().value.strip()
        == expected_rules
    )


@pytest.mark.parametrize(
    ("lines", "line_counts"),
    [
        (["0", "1"] * 25, {0: 25, 1: 25}),
        (
            ["7 3000000000:1", f"8 9:1 +010:1 {10**40}:2", "9 10:1 9:1", "9 1:1 01:2"]
            * 10,
            {7: 10, 8: 10},
        ),
        (["1 1:1"], {1: 1}),
        ([], {}),
    ],
    ids=["labels alone", "wide indexes", "one line", "no line"],
)
def test_every_valid_line_is_reported(spark, tmp_path, small_dir, lines, line_counts):
    report_df = trees.tree_classify_libsvm(
        spark, write_tables(tmp_path, small_dir, libsvm_lines=list(enumerate(lines)))
    )
    assert {row.label: row.line_count for row in report_df.collect()} == line_counts


def test_line_keys_are_unique_and_independent_of_order_and_partitioning(
    spark, monkeypatch
):
    def collect_line_keys(df) -> Counter:
        return to_multiset(
            libsvm.parse_libsvm_reindexed(df, is_class_label)[0].accepted.select(
                "line_key", "label"
            )
        )

    lines_df = spark.range(300, numPartitions=2).selectExpr(
        "concat(id % 3, ' 1:', id % 10) AS line"
    )
    baseline_keys = collect_line_keys(lines_df)
    monkeypatch.setattr(libsvm, "_COPIES_PER_ROW", 3)
    assert (
        len(baseline_keys) == 300
        and collect_line_keys(lines_df.repartition(8)) == baseline_keys
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_jobs_handle_empty_and_tiny_training_sets(spark, tmp_path, small_dir, size):
    points = [
        (point_id, float(point_id % 2), [float(point_id)] * 16)
        for point_id in range(size)
    ] + [(9, None, [5.0] * 16)]
    data_dir = write_tables(tmp_path, small_dir, labeled_points=points)
    assert [row.row_count for row in trees.tree_rules(spark, data_dir).collect()][
        :1
    ] == [size][:size]
    assert [
        row.prediction is None
        for row in trees.tree_score_unlabeled(spark, data_dir).collect()
    ] == [size == 0]
    assert trees.tree_predict(spark, data_dir).count() == size
    depth_results = trees.tree_depth_selection(spark, data_dir).collect()
    assert len(depth_results) == 6 * bool(size) and (
        size != 1 or {row.accuracy for row in depth_results} == {0}
    )
    scored_df = streams.stream_tree_scoring(spark, data_dir).selectExpr(
        "is_complete", "prediction IS NULL"
    )
    assert to_multiset(scored_df) == {(True, size == 0): size + 1}
    assert trees.tree_feature_importance(spark, data_dir).count() == 16
