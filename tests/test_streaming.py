"""Test streaming jobs across restarts, including a crash between writing a batch and Spark's checkpoint commit."""

from datetime import date, datetime
from pathlib import Path

import pytest

from crosscut.operators.trees.features import with_vectors
from crosscut.operators.trees.model import TreeModel
from crosscut.plans import streams
from crosscut.sources.delimited import split_by_status
from crosscut.sources.tables import from_records
from crosscut.streaming.inclusion import InclusionMonitor
from crosscut.streaming.job import replay_as_stream
from crosscut.streaming.scoring import TreeScorer
from crosscut.streaming.substrings import BestMatchTracker
from crosscut.streaming.tables import ValidatedIngest, VersionedUpsert, RunningAggregate
from tests.brute_force import CORPORA, assert_best_matches
from tests.helpers import to_multiset, read_stored_rows


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source directory and returns a streaming DataFrame over it."""

    def append_rows(rows: list[tuple], schema: str):
        from_records(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        return spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")

    return append_rows


def delete_last_commit(job_dir: str) -> None:
    last_commit = max(Path(job_dir, "checkpoint", "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_replay_emits_all_rows_across_micro_batches(spark, tmp_path, folder):
    stream = replay_as_stream(
        spark.range(90, numPartitions=1).selectExpr("nullif(id, id) AS key", "id"),
        f"{tmp_path}/inbox",
        3,
    )
    job = VersionedUpsert(spark, folder, stream.schema, ["key"], ["id"])
    job.catch_up(stream)
    assert to_multiset(
        job.quarantine.read().groupBy("batch").count().select("count")
    ) == {(30,): 3}


def test_ingest_validates_rows_and_writes_exactly_once(spark, tmp_path, folder):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    for name, content in (
        ("a.csv", "Name,Age\nAda,1\nBad,x\n"),
        ("b.csv", "Name,Age\nAda,1\n"),
    ):
        (source_dir / name).write_text(content)
        lines_df = ValidatedIngest(spark, folder, "name string, age int").catch_up(
            spark.readStream.text(str(source_dir))
        )
        delete_last_commit(folder)
    accepted_df, rejected_df = split_by_status(lines_df)
    assert to_multiset(accepted_df) == {("Ada", 1): 2} and to_multiset(rejected_df) == {
        ("a.csv", "Bad,x", "invalid age"): 1
    }


def test_late_row_does_not_overwrite_newer_version(spark, folder, deliver):
    schema = "id string, version int, credits string"
    for rows in (
        [("a", 2, "10"), ("b", None, "1"), (None, 1, "x")],
        [("a", 1, "99"), ("a", 2, "9"), ("b", 0, None)],
    ):
        job = VersionedUpsert(spark, folder, schema, ["id"], ["version", "credits"])
        job.catch_up(deliver(rows, schema))
        delete_last_commit(folder)
    assert to_multiset(job.result()) == to_multiset([("a", 2, "9"), ("b", 0, None)])
    assert to_multiset(job.quarantine.read().drop("batch")) == to_multiset(
        [(None, 1, "x")]
    )


def test_daily_aggregate_includes_arbitrarily_late_rows(spark, folder, deliver):
    courses_df = from_records(spark, [("KV",), ("KV",), (None,)], "id string")
    january = datetime(2024, 1, 1)
    june = datetime(2024, 6, 1)
    for rows in (
        [("KV", january, january), ("KV", june, None)],
        [(None, january, june)],
    ):
        stream = deliver(
            rows,
            "course_id string, enrolled_at timestamp_ntz, received_at timestamp_ntz",
        )
        daily_df = streams.daily_enrollments(stream, courses_df)
        job = RunningAggregate(spark, folder, daily_df.schema, ["enrolled_on"])
        job.catch_up(daily_df)
        delete_last_commit(folder)
    assert to_multiset(job.result()) == to_multiset(
        [(date(2024, 1, 1), 2, 1, 1), (date(2024, 6, 1), 1, 0, 0)]
    )
    assert job.table.log.latest().count() == 1


def test_violated_dependency_is_restored_when_missing_values_arrive(
    spark, folder, deliver
):
    steps = [
        ([(0, "a"), (1, "a"), (1, "b")], [(0, 1, 1)]),
        ([(0, "c"), (0, "a")], []),
        ([(1, "c"), (0, "b"), (2, "b")], [(0, 1, 3), (1, 0, 3), (2, 0, 1), (2, 1, 1)]),
    ]
    for cells, expected_inds in steps:
        assert to_multiset(
            InclusionMonitor(spark, folder).catch_up(
                deliver(cells, "column_id int, value string")
            )
        ) == to_multiset(expected_inds)
        delete_last_commit(folder)


def test_matches_are_exact_after_every_batch(spark, folder, deliver):
    rows = CORPORA["unicode"]
    for start, end in ((0, 1), (1, 8), (8, 30), (30, 32), (32, len(rows))):
        matches_df = BestMatchTracker(spark, folder).catch_up(
            deliver(rows[start:end], "id string, text string")
        )
        assert_best_matches(matches_df.collect(), rows[:end])
        delete_last_commit(folder)


def test_streaming_gene_job_finds_best_matches(spark, small_dir):
    rows = [
        row
        for row in read_stored_rows(small_dir, "student_genes", "id", "gene")
        if all(row)
    ]
    assert_best_matches(streams.stream_lcs_best_match(spark, small_dir).collect(), rows)


def test_scoring_resumes_with_saved_model(spark, folder, deliver):
    def train() -> TreeModel:
        rows = [(float(number >= 10), [float(number)]) for number in range(20)]
        return TreeModel.fit(
            with_vectors(
                from_records(spark, rows, "label double, features array<double>")
            )
        )

    schema = "point_id long, features array<double>"
    TreeScorer(spark, folder, 1, train).catch_up(
        deliver([(1, [0.0]), (2, None)], schema)
    )
    delete_last_commit(folder)
    resumed_scorer = TreeScorer(
        spark, folder, 1, train=lambda: pytest.fail("trained again")
    )
    scored_df = resumed_scorer.catch_up(deliver([(3, [99.0])], schema))
    assert to_multiset(scored_df) == to_multiset(
        [(1, True, 0.0), (2, False, None), (3, True, 1.0)]
    )
