"""Represent any number of tables with arbitrary schemas as a single DataFrame of string fields."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, FractionalType

from crosscut.functions.columns import get_column_by_position
from crosscut.functions.parsing import is_blank, split_fields
from crosscut.functions.text import to_canonical_string
from crosscut.operators.joins import measure_for_broadcast
from crosscut.sources.files import TextFiles
from crosscut.sources.tables import from_records

_ROW_COLUMNS = ("first_id", "width", "fields")


@dataclass(frozen=True)
class TableSet:
    """A set of tables whose columns have consecutive ids, ordered by table name and column position.

    Attributes:
        layout: One row per table, with its ``file_name``, column ``names`` and first column id (``first_id``).
        column_count: The total number of columns across all tables.
        rows: The rows of all tables. ``first_id`` and ``width`` identify the source table. ``fields`` holds
            the values as an array of strings, which may be shorter or longer than ``width``.
        distinct_values: If set, the distinct values of each column, as rows of width 1.
    """

    layout: DataFrame
    column_count: int
    rows: DataFrame
    distinct_values: DataFrame | None = None

    @classmethod
    def from_frames(
        cls, dfs_by_name: Mapping[str, DataFrame], columnar: bool = False
    ) -> "TableSet":
        """Build a table set from typed DataFrames, comparing values as strings. Nested columns are excluded.

        Set ``columnar`` for sources such as Parquet or ORC. ``cells`` then scans each column separately and
        deduplicates its values before converting them to strings, which roughly halves the work.
        """
        flat_dfs = {
            name: frame
            for name in sorted(dfs_by_name)
            if (frame := _select_atomic_columns(dfs_by_name[name])).columns
        }
        if not flat_dfs:
            raise ValueError("There is no column to compare")
        column_names = [frame.columns for frame in flat_dfs.values()]
        first_ids = list(accumulate(map(len, column_names), initial=0))
        indexed_dfs = [
            frame.toDF(*map(str, range(*ids)))
            for frame, *ids in zip(flat_dfs.values(), first_ids, first_ids[1:])
        ]
        rows = reduce(DataFrame.union, map(_to_text_rows, indexed_dfs))
        schema = "file_name string, names array<string>, first_id int"
        layout = from_records(
            rows.sparkSession, zip(flat_dfs, column_names, first_ids), schema
        )
        return cls(
            layout,
            first_ids[-1],
            rows,
            _distinct_values(indexed_dfs) if columnar else None,
        )

    @classmethod
    def from_lines(
        cls, headers: DataFrame, lines: DataFrame, separator: str = ";"
    ) -> "TableSet":
        """Parse delimited files from their headers and data lines, both given as ``(file_name, line)`` rows."""
        return cls._parse([(headers, lines, split_fields(F.col("line"), separator))])

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        separator: str = ";",
        table_name: Callable[[str], str] = str,
    ) -> "TableSet":
        """Read each regular file directly in ``folder`` as a table with a header.

        Files that ``table_name`` maps to the same name form one table. A missing folder yields no tables.
        """
        return cls._read({separator: TextFiles.in_folder(spark, folder, table_name)})

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        separators: str | Sequence[str] = ";",
        table_name: Callable[[str], str] = str,
        escaped_breaks: bool = False,
    ) -> "TableSet":
        """Read the files at ``paths``, using either a shared separator or one per file.

        ``table_name`` maps each path to a table name, so same-named files in different folders stay separate.
        ``escaped_breaks`` is passed to ``split_fields``.
        """
        names_by_separator: dict[str, dict[str, str]] = {}
        separators = (
            [separators] * len(paths) if isinstance(separators, str) else separators
        )
        for path, separator in zip(paths, separators, strict=True):
            names_by_separator.setdefault(separator, {})[path] = table_name(path)
        files = {
            separator: TextFiles.open(spark, names)
            for separator, names in (names_by_separator or {";": {}}).items()
        }
        return cls._read(files, escaped_breaks)

    @classmethod
    def _read(
        cls, files_by_separator: Mapping[str, TextFiles], escaped_breaks: bool = False
    ) -> "TableSet":
        return cls._parse(
            (
                files.headers,
                files.marked_lines().filter("NOT is_header"),
                split_fields(F.col("line"), separator, escaped_breaks),
            )
            for separator, files in files_by_separator.items()
        )

    @classmethod
    def _parse(
        cls, sources: Iterable[tuple[DataFrame, DataFrame, Column]]
    ) -> "TableSet":
        """Parse ``(headers, lines, fields)`` sources, where ``fields`` splits a header or data ``line``."""
        sources = list(sources)
        headers = (
            headers.select("file_name", fields.alias("names"))
            for headers, _, fields in sources
        )
        mismatch_error = F.raise_error(
            F.concat(
                F.lit("The parts of this table differ in their header: "), "file_name"
            )
        )
        # This unpartitioned window sees only one row per table, regardless of the file and row counts.
        first_id = F.sum(F.size("names")).over(Window.orderBy("file_name")) - F.size(
            "names"
        )
        layout, metrics = measure_for_broadcast(
            reduce(DataFrame.union, headers)
            .groupBy("file_name")
            .agg(
                F.when(F.min("names") == F.max("names"), F.min("names"))
                .otherwise(mismatch_error)
                .alias("names")
            )
            .withColumn("first_id", first_id.cast("int")),
            column_count=F.zeroifnull(F.sum(F.size("names"))),
        )
        widths = layout.select("file_name", "first_id", F.size("names").alias("width"))
        row_dfs = (
            lines.filter(~is_blank(F.col("line")))
            .join(widths, "file_name")
            .select("first_id", "width", fields)
            for _, lines, fields in sources
        )
        return cls(
            layout,
            metrics["column_count"],
            reduce(DataFrame.union, row_dfs).toDF(*_ROW_COLUMNS),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def columns(self) -> DataFrame:
        """Column metadata as ``(column_id, first_id, table, position, name)``. Positions are 1-based."""
        return self.layout.selectExpr(
            "*", "posexplode(names) AS (index, name)"
        ).selectExpr(
            "first_id + index AS column_id",
            "first_id",
            "file_name AS table",
            "index + 1 AS position",
            "nullif(name, '') AS name",
        )

    def value_counts(self) -> DataFrame:
        """Return ``(column_id, value, count)``, counting empty and missing fields as null."""
        return (
            self.rows.selectExpr(
                "first_id", "fields", "explode(sequence(0, width - 1)) AS index"
            )
            .groupBy(
                F.expr("first_id + index AS column_id"),
                F.expr("nullif(get(fields, index), '') AS value"),
            )
            .count()
        )

    def cells(self) -> DataFrame:
        """Return ``(column_id, value)`` for every non-null, non-empty value. May contain duplicates."""
        rows = self.rows if self.distinct_values is None else self.distinct_values
        # With a plain explode, Spark would add a filter for empty arrays that splits every line again.
        return (
            rows.selectExpr(
                "first_id", "width", "posexplode_outer(fields) AS (index, value)"
            )
            .filter("index < width AND value != ''")
            .selectExpr("first_id + index AS column_id", "value")
        )

    def describe(self, df: DataFrame, id_col: str, alias: str) -> DataFrame:
        """Join the ``columns`` metadata to ``df`` on ``id_col``, as a struct named ``alias``."""
        return df.join(
            self.columns.select("column_id", F.struct("*")).toDF(id_col, alias), id_col
        )

    def locate(self, pairs: DataFrame) -> DataFrame:
        """Replace ``dep_id`` and ``ref_id`` with ``<side>_table``, ``<side>_position`` and ``<side>_column``."""
        location_exprs = [
            f"{side}.{field} AS {side}_{suffix}"
            for side in ("dep", "ref")
            for field, suffix in (
                ("table", "table"),
                ("position", "position"),
                ("name", "column"),
            )
        ]
        enriched_df = self.describe(
            self.describe(pairs, "dep_id", "dep"), "ref_id", "ref"
        )
        return enriched_df.selectExpr(
            *location_exprs, "* EXCEPT (dep, ref, dep_id, ref_id)"
        )


def _select_atomic_columns(frame: DataFrame) -> DataFrame:
    positions = (
        index
        for index, field in enumerate(frame.schema)
        if isinstance(field.dataType, AtomicType)
    )
    return frame.select(
        [get_column_by_position(frame, position) for position in positions]
    )


def _to_text_rows(frame: DataFrame) -> DataFrame:
    """Convert a DataFrame whose column names are column ids to the ``TableSet.rows`` schema."""
    string_cols = [
        to_canonical_string(F.col(field.name), field.dataType) for field in frame.schema
    ]
    return frame.select(
        F.lit(int(frame.columns[0])), F.lit(len(string_cols)), F.array(*string_cols)
    ).toDF(*_ROW_COLUMNS)


def _distinct_values(dfs: list[DataFrame]) -> DataFrame:
    """Build ``TableSet.distinct_values`` from DataFrames whose column names are column ids.

    Columns of the same type are deduplicated in a single shuffle.
    """
    dfs_by_type = defaultdict(list)
    for frame in dfs:
        for field in frame.schema:
            dfs_by_type[field.dataType].append(
                frame.selectExpr(
                    f"{field.name} AS first_id", f"`{field.name}` AS value"
                )
            )

    def deduplicate_values(data_type: DataType) -> DataFrame:
        # ``distinct`` treats 0.0 and -0.0 as equal, but their string representations differ.
        signed_zero_expr = (
            "IF(value = 0, string(value), NULL)"
            if isinstance(data_type, FractionalType)
            else "NULL"
        )
        values = (
            reduce(DataFrame.union, dfs_by_type[data_type])
            .withColumn("zero", F.expr(signed_zero_expr))
            .distinct()
        )
        return values.select(
            "first_id",
            F.lit(1),
            F.array(F.coalesce("zero", to_canonical_string(F.col("value"), data_type))),
        )

    return reduce(DataFrame.union, map(deduplicate_values, dfs_by_type)).toDF(
        *_ROW_COLUMNS
    )
