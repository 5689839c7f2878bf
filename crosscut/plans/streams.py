"""Streaming jobs, each backfilled by replaying a stored table in a few micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.operators.aggregates import max_valid, argmax_valid
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.joins import broadcast_if_small
from crosscut.operators.substrings.corpus import usable_texts
from crosscut.operators.trees.features import with_vectors
from crosscut.operators.trees.model import TreeModel
from crosscut.plans.campus import ENROLLMENT_KEY, ENROLLMENT_VERSION
from crosscut.plans.profiling import (
    IND_POSITION_COLUMNS,
    load_export_headers,
    resolve_column_pairs,
)
from crosscut.plans.staff import STAFF_SCHEMA, restore_staff_files
from crosscut.plans.trees import NUM_FEATURES, load_usable_points
from crosscut.sources.lines import with_original_names
from crosscut.sources.tables import load_table
from crosscut.storage import new_scratch_path
from crosscut.streaming.inclusion import InclusionMonitor
from crosscut.streaming.job import build_stream_reader, replay_as_stream
from crosscut.streaming.scoring import TreeScorer
from crosscut.streaming.substrings import BestMatchTracker
from crosscut.streaming.tables import ValidatedIngest, VersionedUpsert, RunningAggregate

NUM_REPLAY_BATCHES = 3


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_as_stream(
        load_table(spark, data_dir, table_name),
        new_scratch_path(spark, f"{table_name}-replay"),
        NUM_REPLAY_BATCHES,
    )


def aggregate_company_stats(employees: DataFrame) -> DataFrame:
    """Compute the employee count and top earner per company. Supports batch and streaming input."""
    return employees.groupBy("company").agg(
        F.count("*").alias("employee_count"),
        argmax_valid("name", "salary").alias("name"),
        max_valid("salary").alias("salary"),
    )


def daily_enrollments(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Count total, unknown-course and late (over 24 hours) enrollments per day. Supports batch and streaming input."""
    course_ids = broadcast_if_small(courses.select("id").distinct())
    return (
        enrollments.filter("enrolled_at IS NOT NULL")
        .join(course_ids, F.col("course_id") == F.col("id"), "left")
        .groupBy(F.col("enrolled_at").cast("date").alias("enrolled_on"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(id IS NULL) AS unknown_course_rows"),
            F.expr(
                "count_if(received_at > enrolled_at + INTERVAL 24 HOURS) AS late_rows"
            ),
        )
    )


def stream_employee_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest staff files as they arrive and report accepted and rejected line counts per file."""
    input_dir = restore_staff_files(spark, data_dir)
    ingest = ValidatedIngest(
        spark, new_scratch_path(spark, "staff-ingest"), STAFF_SCHEMA
    )
    lines = with_original_names(
        ingest.catch_up(
            build_stream_reader(spark, input_dir, NUM_REPLAY_BATCHES).text(input_dir)
        )
    )
    return lines.groupBy("file_name").agg(
        F.expr("count_if(status = 'accepted') AS accepted_rows"),
        F.expr("count_if(status = 'rejected') AS rejected_rows"),
        max_valid("salary").alias("top_salary"),
    )


def stream_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ``aggregate_company_stats`` incrementally over a stream of employees."""
    company_stats = aggregate_company_stats(_replay_table(spark, data_dir, "employees"))
    return RunningAggregate(
        spark, new_scratch_path(spark, "top-earners"), company_stats.schema, ["company"]
    ).catch_up(company_stats)


def stream_enrollment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert enrollments and their corrections, keeping the latest row per student and course."""
    stream = _replay_table(spark, data_dir, "enrollments")
    job = VersionedUpsert(
        spark,
        new_scratch_path(spark, "enrollments"),
        stream.schema,
        ENROLLMENT_KEY,
        ENROLLMENT_VERSION,
    )
    return job.catch_up(stream).select(
        "student_id", "course_id", "credits", "received_at"
    )


def stream_daily_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ``daily_enrollments`` incrementally over a stream, with no cutoff for late-arriving rows."""
    daily_counts = daily_enrollments(
        _replay_table(spark, data_dir, "enrollments"),
        load_table(spark, data_dir, "courses"),
    )
    return RunningAggregate(
        spark,
        new_scratch_path(spark, "daily-enrollments"),
        daily_counts.schema,
        ["enrolled_on"],
    ).catch_up(daily_counts)


def stream_ind_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the export's inclusion dependencies incrementally as its lines stream in."""
    tables = TableSet.from_lines(
        load_export_headers(spark, data_dir),
        _replay_table(spark, data_dir, "export_lines"),
    )
    valid_inds = InclusionMonitor(
        spark, new_scratch_path(spark, "inclusion-monitor")
    ).catch_up(tables.cells())
    return resolve_column_pairs(tables, valid_inds).select(
        *IND_POSITION_COLUMNS, "dep_values"
    )


def stream_lcs_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each student's longest common substring incrementally as genes arrive."""
    genes = usable_texts(_replay_table(spark, data_dir, "student_genes"), "id", "gene")
    return BestMatchTracker(spark, new_scratch_path(spark, "best-matches")).catch_up(
        genes
    )


def stream_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on the usable points and save it, then score all points as a stream."""

    def train_model() -> TreeModel:
        return TreeModel.fit(with_vectors(load_usable_points(spark, data_dir)))

    scorer = TreeScorer(
        spark, new_scratch_path(spark, "tree-scoring"), NUM_FEATURES, train_model
    )
    return scorer.catch_up(_replay_table(spark, data_dir, "labeled_points"))
