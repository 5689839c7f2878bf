"""Parser for sparse training data in LIBSVM text format, ``label index:value ...``.

Spark's built-in reader fails the whole job on a single malformed line. This parser quarantines such lines instead.
"""

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosscut.functions.numbers import is_finite
from crosscut.functions.parsing import DECIMAL_PATTERN, is_full_match
from crosscut.functions.text import fingerprint
from crosscut.operators.joins import lookup_join, measure_for_broadcast
from crosscut.operators.partitioning import get_shuffle_partition_count
from crosscut.operators.schema import ValidationResult
from crosscut.storage import materialize, materialize_with_metrics, new_scratch_path

_INDEX_PATTERN = r"\+?0*+([1-9][0-9]*+)"
_COPIES_PER_ROW = 100_000


def parse_libsvm(lines: DataFrame) -> ValidationResult:
    """Parse the ``line`` column into ``label`` and a sparse ``features`` vector, preserving other columns.

    Blank lines and ``#`` comments are skipped. A line is rejected unless its label and values are finite and its
    indexes are one-based, strictly ascending 32-bit integers. The vector size is the highest valid index.
    """
    slots = F.transform(
        F.col("indexes").try_cast("array<int>"), lambda index: index - 1
    )
    parsed_df, metrics = materialize_with_metrics(
        _parse_lines(lines, is_finite)
        .withColumn("slots", slots)
        .withColumn("is_valid", F.col("is_valid") & F.forall("slots", F.isnotnull)),
        size=F.expr("max(IF(is_valid, array_max(slots) + 1, NULL))"),
    )
    passthrough_columns = [column for column in lines.columns if column != "line"]
    valid_df = parsed_df.filter("is_valid").select(
        *passthrough_columns, "label", "slots", "values"
    )
    return ValidationResult(
        _with_vectors(valid_df, metrics["size"] or 0),
        parsed_df.filter("NOT is_valid").select(lines.columns),
    )


def parse_libsvm_reindexed(
    lines: DataFrame, is_valid_label: Callable[[Column], Column]
) -> tuple[ValidationResult, DataFrame]:
    """Parse like ``parse_libsvm``, but remap arbitrarily large indexes to consecutive vector slots (at least one).

    Also returns the ``(slot, index)`` mapping; indexes are strings, assigned slots in numeric order. Accepted rows
    have ``label``, ``features`` and a ``line_key``. The key distinguishes duplicate lines and is independent of
    input order, file layout and partitioning.
    """
    first_copy = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_ROW))
    )
    copy_no = F.explode(
        F.sequence(
            "first_copy", F.least(F.col("first_copy") + _COPIES_PER_ROW, "count") - 1
        )
    )
    chunks_df = lines.groupBy("line").count().withColumn("first_copy", first_copy)
    parsed_df = materialize(
        _parse_lines(
            chunks_df.repartition(
                get_shuffle_partition_count(lines.sparkSession), "line", "first_copy"
            ),
            is_valid_label,
        )
    )
    valid_df = parsed_df.filter("is_valid").withColumn("digest", fingerprint("line"))
    # A single-partition window is acceptable here: every training task holds more data per distinct index.
    slot = F.row_number().over(Window.orderBy(F.length("index"), "index")) - 1
    distinct_indexes_df = valid_df.select(
        F.explode("indexes").alias("index")
    ).distinct()
    slot_mapping_df, metrics = measure_for_broadcast(
        distinct_indexes_df.select(slot.alias("slot"), "index"), slots=F.count("*")
    )
    group_keys = ["digest", "first_copy", "count", "label"]
    entries_df = valid_df.select(
        *group_keys,
        F.inline_outer(F.arrays_zip("indexes", "values")).alias("index", "value"),
    )
    reindexed_df = (
        lookup_join(entries_df, slot_mapping_df, "index", "left")
        .groupBy(group_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.isnotnull("slot"), F.struct("slot", "value")))
            ).alias("entries")
        )
        .withColumn("copy_no", copy_no)
        .withColumn("line_key", F.xxhash64("digest", "copy_no"))
        .selectExpr(
            "line_key", "label", "entries.slot AS slots", "entries.value AS values"
        )
    )
    rejected_df = (
        parsed_df.filter("NOT is_valid").withColumn("copy_no", copy_no).select("line")
    )
    return (
        ValidationResult(
            _with_vectors(reindexed_df, max(1, metrics["slots"])), rejected_df
        ),
        slot_mapping_df,
    )


def _parse_lines(
    lines: DataFrame, is_valid_label: Callable[[Column], Column]
) -> DataFrame:
    """Drop blank and comment lines, and add ``label``, ``indexes`` (digit strings), ``values`` and ``is_valid``."""
    line = F.col("line")
    sort_keys = F.transform("indexes", lambda index: F.struct(F.length(index), index))
    is_valid = (
        is_full_match(
            line, f" *+{DECIMAL_PATTERN}(?: ++{_INDEX_PATTERN}:{DECIMAL_PATTERN})*+ *+"
        )
        & is_valid_label(F.col("label"))
        & F.forall("values", is_finite)
        & (sort_keys == F.sort_array(sort_keys))
        & (F.size(F.array_distinct("indexes")) == F.size("indexes"))
    )
    parsed_columns = {
        "label": F.substring_index(F.ltrim(line), " ", 1).try_cast("double") + 0,
        "indexes": F.regexp_extract_all(line, F.lit(f" {_INDEX_PATTERN}:")),
        "values": F.regexp_extract_all(line, F.lit(":([^ ]++)")).try_cast(
            "array<double>"
        ),
    }
    data_lines_df = lines.filter(~line.rlike(r"\A *+(#|\z)"))
    return data_lines_df.withColumns(parsed_columns).withColumn(
        "is_valid", F.ifnull(is_valid, F.lit(False))
    )


def _with_vectors(df: DataFrame, size: int) -> DataFrame:
    """Replace ``slots`` and ``values`` with a sparse ``features`` vector via a Parquet round trip.

    Spark SQL has no sparse vector constructor, but can read vectors from Parquet structs with the same layout.
    """
    vector_type = F.lit(0).cast("tinyint").alias("type")
    scratch_path = new_scratch_path(df.sparkSession, "vectors")
    vector_struct = F.struct(
        vector_type,
        F.lit(size).alias("size"),
        F.col("slots").alias("indices"),
        "values",
    )
    passthrough_df = df.drop("slots", "values")
    df.select(*passthrough_df.columns, vector_struct.alias("features")).write.parquet(
        scratch_path
    )
    return df.sparkSession.read.schema(
        StructType(list(passthrough_df.schema)).add("features", VectorUDT())
    ).parquet(scratch_path)


def explode_sparse_vectors(df: DataFrame) -> DataFrame:
    """Explode sparse ``features`` into ``(slot, feature_value, vector_size)`` rows, at least one per input row."""
    return df.withColumn("features", F.unwrap_udt("features")).selectExpr(
        "* EXCEPT (features)",
        "inline_outer(arrays_zip(features.indices, features.values)) AS (slot, feature_value)",
        "features.size AS vector_size",
    )
