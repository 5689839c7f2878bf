"""Ingestion and reporting jobs for staff data: the ``employees`` table and the raw files in ``employee_lines``."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.functions.columns import get_column_by_position
from crosscut.functions.numbers import is_known, scale_and_shift
from crosscut.functions.text import format_record, sentence
from crosscut.operators import hooks, ranking
from crosscut.operators.aggregates import count_by_condition, max_valid, argmax_valid
from crosscut.operators.filters import is_in_list, query_view, stack_selections
from crosscut.operators.joins import broadcast_if_small, lookup_join
from crosscut.operators.partitioning import ensure_min_parallelism
from crosscut.operators.schema import with_constants
from crosscut.sources import delimited, lines
from crosscut.sources.files import TextFiles
from crosscut.sources.tables import from_records, load_table, store_table
from crosscut.storage import materialize, new_scratch_path

STAFF_SCHEMA = "name string, age int, salary double, company string"

SENIOR_EMPLOYEES_SQL = "SELECT * FROM employee WHERE age > 95"
WATCHLIST_NAMES = ("Orveth", "Kaluna", "Dresmi")
WATCHLIST_COMPANIES = ("Quorvane Works", "Belmarix Labs")

# Fixed text for labels and greetings, and the literal columns added by ``widen_with_constants``.
NUMBER_LABEL = "This is a number: "
GREETING = " says hello"
COMPLIMENT = " is cute"
CONSTANT_COLUMNS = {"tag": "nonce", "factor": 3.1415, "flag": True}


class Person(NamedTuple):
    name: str
    surname: str
    age: int


WATCHLIST_PEOPLE = (
    Person("Orveth", "Tannoku", 40),
    Person("Kaluna", "Mirevosh", 51),
    Person("Dresmi", "Ulvarek", 33),
)


def _load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "employees")


def load_staff_files(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Load the valid, typed rows of the staff files in ``folder``, writing them and rejected lines to ``output_path``."""
    return delimited.load_validated(
        TextFiles.in_folder(spark, folder).marked_lines(), STAFF_SCHEMA, output_path
    ).accepted


def restore_staff_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the original files from ``employee_lines`` into a new folder and return the folder."""
    employee_lines = _load_employee_lines(spark, data_dir)
    folder = new_scratch_path(spark, "staff-files")
    lines.restore_files(
        employee_lines.filter("NOT is_header"),
        folder,
        headers=employee_lines.filter("is_header"),
    )
    return folder


def employee_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore ``employee_lines`` as files and run ``load_staff_files`` on them."""
    return load_staff_files(
        spark,
        restore_staff_files(spark, data_dir),
        new_scratch_path(spark, "staff-load"),
    )


def _load_employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    employee_lines = load_table(spark, data_dir, "employee_lines")
    first_lines = employee_lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line_no")
    )
    joined = lookup_join(
        ensure_min_parallelism(employee_lines),
        broadcast_if_small(first_lines),
        "file_name",
    )
    return joined.withColumn("is_header", F.col("line_no") == F.col("first_line_no"))


def employee_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by file and reason, with an example line to report to the file's sender."""
    validated = delimited.validate_lines(
        _load_employee_lines(spark, data_dir), STAFF_SCHEMA
    )
    rejected = delimited.split_by_status(validated).rejected
    return rejected.groupBy("file_name", "problem").agg(
        F.count("*").alias("line_count"), F.min("line").alias("example")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to identify files that violate the schema."""
    return delimited.infer_types(_load_employee_lines(spark, data_dir))


def formats_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``employees`` as JSON Lines and Parquet, then read back and union both copies."""
    employees = _load_employees(spark, data_dir)
    folder = new_scratch_path(spark, "staff-copies")
    json_df, parquet_df = (
        store_table(employees, f"{folder}/{fmt}", fmt).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in ("json", "parquet")
    )
    return json_df.unionByName(parquet_df)


def senior_top_salaries(
    spark: SparkSession, data_dir: str, selection: str = SENIOR_EMPLOYEES_SQL
) -> DataFrame:
    """Run the SQL query ``selection`` on the ``employee`` view and return the ten highest-paid employees it selects."""
    selected = query_view(
        _load_employees(spark, data_dir), "employee", selection
    ).filter(is_known("salary"))
    return ranking.get_top_rows(
        selected, [F.desc("salary"), "name", "age", "company"], 10, place="place"
    )


def company_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top earner, sorted and ranked by descending salary."""
    employees_with_salary = _load_employees(spark, data_dir).filter(is_known("salary"))
    top_earners = employees_with_salary.groupBy("company").agg(
        argmax_valid("name", "salary").alias("name"),
        max_valid("salary").alias("salary"),
    )
    return ranking.with_global_rank(
        materialize(top_earners), "salary", "salary_rank"
    ).select(*top_earners.columns, "salary_rank")


def company_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-paid employees per company, including ties."""
    top_earners = ranking.get_top_per_group(
        _load_employees(spark, data_dir), "company", "salary", 3, "salary_rank"
    )
    return top_earners.select("company", "salary_rank", "name", "age", "salary")


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank all employees by descending salary, with null and NaN salaries last."""
    return ranking.with_global_rank(
        _load_employees(spark, data_dir), "salary", "salary_rank"
    )


def name_list_screening(
    spark: SparkSession, data_dir: str, names: Sequence[str] = WATCHLIST_NAMES
) -> DataFrame:
    """Label employees as ``listed`` or ``unlisted`` in ``names``, adding a ``second`` row if they match ``names[1]``."""
    is_listed = is_in_list(F.col("name"), names)
    selections = {
        "listed": is_listed,
        "unlisted": ~is_listed,
        "second": is_in_list(F.col("name"), names[1:2]),
    }
    return stack_selections(_load_employees(spark, data_dir), selections, "selection")


def company_counters(
    spark: SparkSession, data_dir: str, companies: Sequence[str] = WATCHLIST_COMPANIES
) -> DataFrame:
    """Count the employees of each company in ``companies`` in a single pass."""
    conditions = {company: F.col("company") == company for company in companies}
    return count_by_condition(_load_employees(spark, data_dir), conditions).toDF(
        "company", "employee_count"
    )


def records_as_table(
    spark: SparkSession, data_dir: str, people: Iterable[Person] = WATCHLIST_PEOPLE
) -> DataFrame:
    """Count the employees with the same name and age as each person in ``people``."""
    people_df = from_records(spark, people, "name string, surname string, age int")
    match_counts = (
        _load_employees(spark, data_dir)
        .join(people_df, ["name", "age"], "left_semi")
        .groupBy("name", "age")
        .count()
    )
    joined = people_df.join(match_counts, ["name", "age"], "left")
    return joined.select(
        *people_df.columns, F.zeroifnull("count").alias("employee_count")
    )


def widen_with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's name with constant columns, the age cast to string and a rescaled age."""
    employees = with_constants(_load_employees(spark, data_dir), **CONSTANT_COLUMNS)
    return employees.select(
        F.col("name").alias("employee"),
        "tag",
        "factor",
        "flag",
        get_column_by_position(employees, 1).cast("string").alias("age_text"),
        scale_and_shift(F.col("age"), 2, 0.5).alias("age_scaled"),
    )


def number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one numbered label per employee and keep those that contain the digit 1."""
    numbers = spark.range(_load_employees(spark, data_dir).count()).toDF("number")
    labels = numbers.withColumn("sentence", sentence(NUMBER_LABEL, F.col("number")))
    return labels.filter(F.col("sentence").contains("1"))


def record_greetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a greeting from each person in ``pet_owners`` and a compliment for their pet."""
    person, pet = F.col("person"), F.col("pet")
    return load_table(spark, data_dir, "pet_owners").select(
        "record_id",
        F.when(person.isNotNull(), sentence(person["name"], GREETING)).alias(
            "greeting"
        ),
        F.concat(format_record(pet, "Pet", ["name", "age"]), F.lit(COMPLIMENT)).alias(
            "compliment"
        ),
    )


def company_pay_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's head count, median salary and top-two salary gap with a Python group function."""
    salary = F.when(is_known("salary"), F.col("salary")).alias("salary")
    schema = "company string, head_count bigint, median_salary double, lead_over_second double"
    return hooks.map_groups(
        _load_employees(spark, data_dir).select("company", salary),
        "company",
        _summarize_salaries,
        schema,
    )


def _summarize_salaries(company: str | None, staff: hooks.Group) -> hooks.Record:
    """Summarize one company's sorted salaries in a single pass.

    Nulls sort first, so the indices of the two middle and two highest salaries are known by the first
    non-null row. Only those salaries are kept in memory.
    """
    non_null_count, offset, salary_by_index = len(staff), 0, {}
    for row, row_count in staff.counted():
        if row["salary"] is None:
            non_null_count -= row_count
            continue
        target_indices = (
            (non_null_count - 1) // 2,
            non_null_count // 2,
            non_null_count - 2,
            non_null_count - 1,
        )
        salary_by_index |= {
            index: row["salary"]
            for index in target_indices
            if offset <= index < offset + row_count
        }
        offset += row_count
    return {
        "company": company,
        "head_count": len(staff),
        "median_salary": (
            (
                salary_by_index[(non_null_count - 1) // 2]
                + salary_by_index[non_null_count // 2]
            )
            / 2
            if non_null_count
            else None
        ),
        "lead_over_second": (
            salary_by_index[non_null_count - 1] - salary_by_index[non_null_count - 2]
            if non_null_count > 1
            else None
        ),
    }
