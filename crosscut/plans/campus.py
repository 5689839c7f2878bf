"""Ingestion, validation and reporting jobs for the campus tables: ``students``, ``courses`` and ``enrollments``."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut import storage
from crosscut.functions.parsing import empty_to_null, parse_int
from crosscut.functions.text import pseudonym
from crosscut.operators import joins, sets
from crosscut.operators.aggregates import (
    observe_condition_counts,
    deduplicate_by_key,
    concat_sorted_by_key,
)
from crosscut.operators.inclusion.incremental import IncrementalValueStore
from crosscut.operators.inclusion.sketches import estimate_distinct
from crosscut.operators.inclusion.unary import find_violations
from crosscut.operators.schema import (
    conform_to_schema,
    with_null_columns,
    with_load_timestamp,
)
from crosscut.sources import database
from crosscut.sources.delimited import round_trip_headerless
from crosscut.sources.sinks import FolderSink, for_each_row
from crosscut.sources.tables import from_records, load_table
from crosscut.storage import materialize, new_scratch_path

FILE_COLUMNS = {
    "students": ("id", "name", "semester", "supervisor"),
    "enrollments": ("student_id", "course_id", "credits"),
    "courses": ("id", "title", "teacher", "topic"),
}

# Foreign keys as (dependent table, dependent column, referenced table). The referenced column is always ``id``.
DECLARED_DEPENDENCIES = (
    ("enrollments", "student_id", "students"),
    ("enrollments", "course_id", "courses"),
    ("student_genes", "id", "students"),
)

# Enrollments are identified by ENROLLMENT_KEY; the row with the highest ENROLLMENT_VERSION is the current one.
ENROLLMENT_KEY = ("student_id", "course_id")
ENROLLMENT_VERSION = ("received_at", "credits")


def _is_senior(semester: Column) -> Column:
    return semester > 3


def campus_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the three tables through headerless CSV and union them as columns ``field_1`` to ``field_4``."""
    scratch_dir = new_scratch_path(spark, "campus-files")

    def round_trip_table(table: str) -> DataFrame:
        source_df = load_table(spark, data_dir, table).select(*FILE_COLUMNS[table])
        reloaded_df = round_trip_headerless(source_df, f"{scratch_dir}/{table}")
        fields = (
            F.col(name).alias(f"field_{position}")
            for position, name in enumerate(reloaded_df.columns, 1)
        )
        return reloaded_df.select(F.lit(table).alias("table_name"), *fields)

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(round_trip_table, FILE_COLUMNS),
    )


def conform_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform ``students`` to a schema with numeric ids and terms, quarantining rows that fail to cast."""
    schema = "student_no bigint, full_name string, term int, mentor string"
    return conform_to_schema(
        load_table(spark, data_dir, "students"), schema
    ).quarantine(new_scratch_path(spark, "student-quarantine"))


def student_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(hashed_name, supervisor)`` for students past their third semester, quarantining invalid semesters."""
    scratch_dir = new_scratch_path(spark, "register")
    students = round_trip_headerless(
        load_table(spark, data_dir, "students"), f"{scratch_dir}/input"
    )
    conformed = conform_to_schema(
        students, "id string, name string, semester int, supervisor string"
    )
    seniors = conformed.quarantine(f"{scratch_dir}/quarantine").filter(
        _is_senior(F.col("semester"))
    )
    return seniors.select(pseudonym(F.col("name")).alias("hashed_name"), "supervisor")


def add_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student ids and names with the load date, load timestamp and a null ``note`` column."""
    students = with_load_timestamp(
        load_table(spark, data_dir, "students").select("id", "name"),
        "date_today",
        "stamp_now",
    )
    return with_null_columns(students, note="string")


def dates_fill_and_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null enrollment credits and add a follow-up date. The string fill value does not apply to timestamps."""
    enrollments = load_table(spark, data_dir, "enrollments")
    return enrollments.fillna(
        "no_null_value", ["credits", "enrolled_at", "received_at"]
    ).select(
        "student_id",
        "course_id",
        "credits",
        F.date_add(F.col("enrolled_at").cast("date"), 7).alias("date_next_week"),
        F.isnull("credits").alias("credits_is_null"),
        F.isnull("received_at").alias("received_is_null"),
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` enrollments, scanning only as much of the table as needed."""
    return load_table(spark, data_dir, "enrollments").limit(count)


def database_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``courses`` to an embedded database and read it back in four partitions. Requires a local session."""
    with database.embedded_database(spark) as temp_db:
        database.write_table(load_table(spark, data_dir, "courses"), temp_db, "courses")
        # Derby stores strings as CLOBs, which must be cast before they can be compared.
        return materialize(
            database.read_table(
                spark, temp_db, "courses", 'CAST("id" AS VARCHAR(100))', slices=4
            )
        )


def write_students_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each student row to a sink on the executors and return the rows the sink recorded."""
    students = load_table(spark, data_dir, "students")
    sink = FolderSink(spark, new_scratch_path(spark, "student-sink"), students.schema)
    return sink.recorded(spark, expected_rows=for_each_row(students, sink))


def enrollment_load_counters(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write valid enrollments with integer credits to ``output_path``; count written rows and rejects by reason.

    The counts are collected as observed metrics during the write pass, and task retries do not inflate them.
    """
    credits = parse_int(F.col("credits"))
    reject_rules = {
        "no_student": empty_to_null(F.col("student_id")).isNull(),
        "no_course": empty_to_null(F.col("course_id")).isNull(),
        "bad_credits": credits.isNull(),
    }
    is_valid = ~reduce(or_, reject_rules.values())
    df, observation = observe_condition_counts(
        load_table(spark, data_dir, "enrollments"), reject_rules | {"written": is_valid}
    )
    df.filter(is_valid).withColumn("credits", credits).write.parquet(
        output_path or new_scratch_path(spark, "enrollment-load")
    )
    return from_records(
        spark, observation.get.items(), "counter_name string, row_count bigint"
    )


def student_topic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join students with the distinct course topics to build a planning grid."""
    topics = load_table(spark, data_dir, "courses").select("topic").dropna().distinct()
    return joins.tiled_cross_join(
        load_table(spark, data_dir, "students").select("id", "name"), topics
    )


def supervisor_peer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of distinct students who share a supervisor."""
    students = (
        load_table(spark, data_dir, "students")
        .filter("id != '' AND supervisor != ''")
        .select("supervisor", "id")
    )
    pairs = joins.both_directions(
        joins.generate_pairs_within_groups(students.distinct(), "supervisor", "id")
    )
    return pairs.toDF("supervisor", "left_id", "right_id")


def known_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose ``course_id`` exists in ``courses``."""
    course_ids = load_table(spark, data_dir, "courses").select("id")
    return joins.semi_join_keys(
        load_table(spark, data_dir, "enrollments"), "course_id", course_ids
    )


def unknown_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose ``course_id`` is null or missing from ``courses``."""
    course_ids = load_table(spark, data_dir, "courses").select("id")
    return joins.anti_join_keys(
        load_table(spark, data_dir, "enrollments"), "course_id", course_ids
    )


def student_course_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each student's course ids into a sorted, comma-separated string."""
    enrollments = load_table(spark, data_dir, "enrollments").filter(
        "student_id IS NOT NULL"
    )
    return concat_sorted_by_key(enrollments, ["student_id"], "course_id").toDF(
        "student_id", "course_list", "entry_count"
    )


def student_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known courses and sum their credits per registered student, using the latest version of each enrollment."""
    enrollments = known_course_enrollments(spark, data_dir).select(
        *ENROLLMENT_KEY, *ENROLLMENT_VERSION
    )
    totals = (
        deduplicate_by_key(enrollments, ENROLLMENT_KEY, ENROLLMENT_VERSION)
        .groupBy(F.col("student_id").alias("id"))
        .agg(
            F.count("*").alias("course_count"),
            F.sum(parse_int(F.col("credits"))).alias("total_credits"),
        )
    )
    return (
        load_table(spark, data_dir, "students")
        .select("id")
        .dropna()
        .distinct()
        .join(totals, "id", "left")
        .fillna(0)
    )


def teacher_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct registered students per teacher, and how many of them are past their third semester."""
    students = (
        load_table(spark, data_dir, "students")
        .groupBy(F.col("id").alias("student_id"))
        .agg(F.bool_or(_is_senior(parse_int(F.col("semester")))).alias("is_senior"))
    )
    courses = (
        load_table(spark, data_dir, "courses")
        .selectExpr("id AS course_id", "teacher")
        .dropna(subset="teacher")
    )
    teacher_enrollments = joins.lookup_join(
        load_table(spark, data_dir, "enrollments"), courses.distinct(), "course_id"
    )
    student_counts = (
        joins.lookup_join(
            teacher_enrollments.select("teacher", "student_id").distinct(),
            students,
            "student_id",
        )
        .groupBy("teacher")
        .agg(
            F.count("*").alias("student_count"),
            F.count_if("is_senior").alias("senior_count"),
        )
    )
    return (
        courses.select("teacher")
        .distinct()
        .join(student_counts, "teacher", "left")
        .fillna(0)
    )


def course_top_co_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each course, find the other course that shares the most students with it."""
    enrollments = load_table(spark, data_dir, "enrollments").select(
        "course_id", "student_id"
    )
    return sets.find_closest_sets(enrollments).toDF(
        "course_id", "student_count", "companion_id", "shared_students"
    )


def course_inclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implied prerequisites: course pairs where every student in the first is also enrolled in the second."""
    enrollments = load_table(spark, data_dir, "enrollments").select(
        "course_id", "student_id"
    )
    return sets.find_subsets(enrollments).toDF(
        "dep_course", "ref_course", "dep_students", "ref_students"
    )


def ind_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign key values that violate ``DECLARED_DEPENDENCIES``, with a row count for each."""

    def check_dependency(dep_table: str, dep_column: str, ref_table: str) -> DataFrame:
        dependent = load_table(spark, data_dir, dep_table).select(dep_column)
        violations = find_violations(
            dependent, load_table(spark, data_dir, ref_table).select("id")
        )
        return violations.select(
            F.lit(dep_table).alias("dep_table"),
            F.lit(dep_column).alias("dep_column"),
            "*",
        )

    return reduce(
        DataFrame.union,
        (check_dependency(*dependency) for dependency in DECLARED_DEPENDENCIES),
    )


def ind_incremental(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge enrollments in monthly batches and report which inclusion dependencies hold after each batch.

    Pass the ``state_dir`` of an interrupted run to resume after the last completed month.
    """
    store = IncrementalValueStore(
        spark,
        state_dir or new_scratch_path(spark, "enrollment-ledger"),
        FILE_COLUMNS["enrollments"],
    )
    month = F.expr("ifnull(left(string(received_at), 7), 'unknown') AS delivery")
    enrollments = load_table(spark, data_dir, "enrollments").select(
        *store.columns, month
    )
    staging_dir = new_scratch_path(spark, "enrollment-deliveries")
    enrollments.filter(~F.col("delivery").isin(store.merged())).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    for partition_path in storage.glob_paths(spark, staging_dir, "delivery=*"):
        store.merge(
            partition_path.rpartition("=")[2],
            spark.read.schema(enrollments.schema).parquet(partition_path),
        )
    return store.history(
        {table: load_table(spark, data_dir, table) for table in ("students", "courses")}
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column, for sizing an inclusion dependency search."""
    estimates = (
        estimate_distinct(load_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("students", "courses", "enrollments", "student_genes")
    )
    return reduce(DataFrame.union, estimates)
