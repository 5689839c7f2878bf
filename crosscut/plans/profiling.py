"""Profiling jobs for databases without declared keys: a folder of exported files and a typed order warehouse."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.functions.parsing import join_fields
from crosscut.operators.inclusion import (
    composite,
    foreign_keys,
    profile,
    sketches,
    unary,
)
from crosscut.operators.inclusion.conditional import find_conditional_inclusions
from crosscut.operators.inclusion.table_set import TableSet
from crosscut.operators.joins import semi_join_keys
from crosscut.operators.partitioning import ensure_min_parallelism
from crosscut.plans.campus import FILE_COLUMNS
from crosscut.sources.delimited import read_inferred_tables
from crosscut.sources.files import TextFiles
from crosscut.sources.lines import original_name, restore_files
from crosscut.sources.tables import from_records, load_table
from crosscut.storage import base_name, list_files, new_scratch_path

WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

PARTIAL_CONTAINMENT_THRESHOLD = Fraction(9, 10)

IND_POSITION_COLUMNS = ("dep_file", "dep_position", "ref_file", "ref_position")
IND_NAMED_COLUMNS = (
    "dep_file",
    "dep_position",
    "dep_column",
    "ref_file",
    "ref_position",
    "ref_column",
)

TYPED_CELLS_SCHEMA = """file_name string, column_position int, column_name string, column_type string,
                 integer_value bigint, double_value double, text_value string"""


def load_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the header of each exported file as ``(file_name, line)``."""
    return load_table(spark, data_dir, "export_files").selectExpr(
        "file_name", "header_line AS line"
    )


def resolve_column_pairs(tables: TableSet, pairs: DataFrame) -> DataFrame:
    """Resolve pairs of column ids to their file, position and name."""
    return tables.locate(pairs).withColumnsRenamed(
        {"dep_table": "dep_file", "ref_table": "ref_file"}
    )


def _load_export_tables(spark: SparkSession, data_dir: str) -> TableSet:
    lines = ensure_min_parallelism(load_table(spark, data_dir, "export_lines"))
    return TableSet.from_lines(load_export_headers(spark, data_dir), lines)


def _restore_export_files(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark, "export")
    headers = load_export_headers(spark, data_dir)
    lines = semi_join_keys(
        load_table(spark, data_dir, "export_lines"),
        "file_name",
        headers.select("file_name"),
    )
    restore_files(lines, folder, headers)
    return folder


def _restore_campus_files(spark: SparkSession, data_dir: str) -> str:
    """Write the campus tables as CSV files with headers and return their folder."""
    folder = new_scratch_path(spark, "campus")
    file_names = {table: f"{table}.csv" for table in FILE_COLUMNS}

    def build_csv_lines(table: str) -> DataFrame:
        line = join_fields(map(F.col, FILE_COLUMNS[table]), ",")
        return load_table(spark, data_dir, table).select(
            F.lit(file_names[table]), F.monotonically_increasing_id(), line
        )

    headers = [
        (file_names[table], ",".join(columns))
        for table, columns in FILE_COLUMNS.items()
    ]
    lines = reduce(DataFrame.union, map(build_csv_lines, FILE_COLUMNS)).toDF(
        "file_name", "line_no", "line"
    )
    restore_files(
        lines, folder, from_records(spark, headers, "file_name string, line string")
    )
    return folder


def discover_inds_in_folder(
    spark: SparkSession,
    folder: str,
    table_name: Callable[[str], str] = str,
    separator: str = ";",
) -> DataFrame:
    """Find all unary inclusion dependencies (INDs) among the files in ``folder``, which must have headers."""
    tables = TableSet.from_folder(spark, folder, separator, table_name)
    return resolve_column_pairs(tables, unary.find_exact_inclusions(tables)).select(
        *IND_NAMED_COLUMNS
    )


def discover_inds_in_files(
    spark: SparkSession,
    paths: Sequence[str],
    separators: str | Sequence[str] = ";",
    **options,
) -> DataFrame:
    """Find all unary INDs among the files in ``paths``, using a shared separator or one per file.

    ``options`` are passed to ``TableSet.from_files``.
    """
    tables = TableSet.from_files(spark, paths, separators, **options)
    return resolve_column_pairs(tables, unary.find_exact_inclusions(tables)).select(
        *IND_NAMED_COLUMNS
    )


def profile_folder(
    spark: SparkSession,
    folder: str,
    table_name: Callable[[str], str] = str,
    separator: str = ";",
) -> DataFrame:
    """Count the columns, rows, ragged rows and empty cells of each file in ``folder``. Files must have headers."""
    tables = TableSet.from_folder(spark, folder, separator, table_name)
    return profile.profile_tables(tables).withColumnRenamed("table", "file_name")


def ind_discover_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the export as files and run ``discover_inds_in_folder`` on them."""
    return discover_inds_in_folder(
        spark, _restore_export_files(spark, data_dir), original_name
    )


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the export as files and run ``profile_folder`` on them."""
    return profile_folder(spark, _restore_export_files(spark, data_dir), original_name)


def ind_discover_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs within and across two sources: the campus files and the export's ``.csv`` files."""
    table_names, separators = {}, []
    for source, restore_fn, separator in (
        ("campus", _restore_campus_files, ","),
        ("export", _restore_export_files, ";"),
    ):
        for path in list_files(spark, restore_fn(spark, data_dir)):
            if (file_name := original_name(base_name(path))).endswith(".csv"):
                table_names[path] = f"{source}/{file_name}"
                separators.append(separator)
    return discover_inds_in_files(
        spark,
        list(table_names),
        separators,
        table_name=table_names.get,
        escaped_breaks=True,
    )


def csv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the export as files, load each with an inferred schema, and unpivot to one row per cell."""
    files = TextFiles.in_folder(
        spark, _restore_export_files(spark, data_dir), original_name
    )
    cell_dfs = (
        _unpivot_typed_cells(file_name, df)
        for file_name, df in read_inferred_tables(files, ";").items()
    )
    return reduce(
        DataFrame.union, cell_dfs, from_records(spark, [], TYPED_CELLS_SCHEMA)
    )


def _unpivot_typed_cells(file_name: str, df: DataFrame) -> DataFrame:
    def build_cell_struct(position: int, name: str, dtype: str) -> Column:
        value_exprs = (
            f"field_{position}" if dtype in dtypes else "NULL"
            for dtypes in (("int", "bigint"), ("double",), ("string",))
        )
        cast_exprs = map("{}({})".format, ("bigint", "double", "string"), value_exprs)
        return F.struct(
            F.lit(position),
            F.lit(name or None).cast("string"),
            F.lit(dtype),
            *map(F.expr, cast_exprs),
        )

    cells = F.array(
        *(
            build_cell_struct(position, *column)
            for position, column in enumerate(df.dtypes, 1)
        )
    )
    positional_df = df.toDF(
        *(f"field_{position}" for position in range(1, len(df.columns) + 1))
    )
    return positional_df.select(F.lit(file_name), F.inline(cells))


def ind_discover_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all unary INDs in the warehouse, regardless of column type."""
    dfs_by_name = {name: load_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    tables = TableSet.from_frames(dfs_by_name, columnar=True)
    return tables.locate(unary.find_exact_inclusions(tables)).select(
        "dep_table", "dep_column", "ref_table", "ref_column"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each exported column: null count, distinct count, value range and whether it is a candidate key."""
    profiles = profile.profile_columns(_load_export_tables(spark, data_dir)).drop(
        "column_id"
    )
    return profiles.withColumnsRenamed(
        {"table": "file_name", "position": "column_position", "name": "column_name"}
    )


def ind_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs that hold for at least 90% of a column's distinct values, to also detect dirty foreign keys."""
    tables = _load_export_tables(spark, data_dir)
    partial_inds = unary.find_partial_inclusions(tables, PARTIAL_CONTAINMENT_THRESHOLD)
    return resolve_column_pairs(tables, partial_inds).select(
        *IND_POSITION_COLUMNS, "dep_values", "shared_values", "containment"
    )


def ind_counterexamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate each IND from ``ind_partial``, for data cleanup."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(
        tables, unary.find_counterexamples(tables, PARTIAL_CONTAINMENT_THRESHOLD)
    ).select(*IND_POSITION_COLUMNS, "missing_value", "row_count")


def ind_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs that hold when padding, case and leading zeros are ignored."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(
        tables, unary.find_normalized_inclusions(tables)
    ).select(*IND_POSITION_COLUMNS, "holds_exactly")


def ind_nary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal n-ary INDs between pairs of files, such as composite foreign keys."""
    return composite.find_composite_inclusions(
        _load_export_tables(spark, data_dir)
    ).selectExpr(
        "dep_table AS dep_file",
        "array_join(dep_positions, ',') AS dep_positions",
        "ref_table AS ref_file",
        "array_join(ref_positions, ',') AS ref_positions",
        "arity",
    )


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's minimal unique column combinations, which are the possible foreign key targets."""
    return composite.find_minimal_keys(_load_export_tables(spark, data_dir)).selectExpr(
        "table AS file_name",
        "array_join(positions, ',') AS key_positions",
        "size(positions) AS arity",
        "distinct_rows",
    )


def ind_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs that hold only for rows matching a condition, such as polymorphic foreign keys."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(tables, find_conditional_inclusions(tables)).select(
        "dep_file",
        "dep_position",
        "condition_position",
        "condition_value",
        "ref_file",
        "ref_position",
        "dep_values",
    )


def ind_minimal_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal set of INDs that implies all the others."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(
        tables, unary.compute_minimal_cover(unary.find_exact_inclusions(tables))
    ).select(*IND_POSITION_COLUMNS, "link_kind")


def ind_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all INDs without shuffling the data. The result may include a few false positives that nearly hold."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(tables, sketches.screen_inclusions(tables)).select(
        *IND_POSITION_COLUMNS
    )


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs that reference a key column, ranking each dependent column's targets by coverage."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(
        tables, foreign_keys.rank_referenced_keys(tables)
    ).select(*IND_POSITION_COLUMNS, "coverage", "target_rank")


def foreign_key_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key candidates with their evidence. Rows flagged ``is_foreign_key`` form the proposed join graph."""
    tables = _load_export_tables(spark, data_dir)
    return resolve_column_pairs(tables, foreign_keys.select_foreign_keys(tables))


def approx_column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value similarity of each pair of columns from different files to suggest join keys."""
    tables = _load_export_tables(spark, data_dir)
    pairs = tables.describe(sketches.estimate_similarity(tables), "left_id", "one")
    return tables.describe(pairs, "right_id", "other").selectExpr(
        "one.table AS left_file",
        "one.position AS left_position",
        "other.table AS right_file",
        "other.position AS right_position",
        "similarity",
    )


def text_line_search(
    spark: SparkSession, data_dir: str, literal: str = "; see memo"
) -> DataFrame:
    """Restore the export's lines as plain text files and return the lines that contain ``literal``."""
    folder = new_scratch_path(spark, "export-text")
    restore_files(load_table(spark, data_dir, "export_lines"), folder)
    return (
        TextFiles.in_folder(spark, folder, original_name)
        .lines()
        .filter(F.col("line").contains(literal))
    )
