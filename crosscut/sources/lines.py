"""Restore text files from archived ``(file_name, line_no, line)`` rows."""

from typing import Any
from urllib.parse import unquote, unquote_plus

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut import storage
from crosscut.operators.partitioning import get_shuffle_partition_count
from crosscut.sources.files import SPECIAL_EXTENSIONS
from crosscut.sources.sinks import for_each_row

MIN_VOLUME_LINES = 20_000


def restore_files(
    lines: DataFrame,
    output_dir: str,
    headers: DataFrame | None = None,
    volume_lines: int | None = None,
) -> None:
    """Write ``(file_name, line_no, line)`` rows as named text files directly under a new ``output_dir``.

    Each file is written by a single task, so files longer than ``volume_lines`` (by default, one task's share of
    all lines) are split into additional volumes named ``1~name``, ``2~name`` and so on. Each volume starts with the
    file's header from ``headers`` (``file_name, line``), if given. Names are percent-encoded where a file system or
    Spark would misinterpret them; ``original_name`` strips the volume prefix and decodes the name.
    """
    spark = lines.sparkSession
    extents_df = _compute_file_extents(lines, volume_lines)
    volume_expr = "greatest(0, least(floor((double(line_no) - first_no) / span * volumes), volumes - 1)) AS volume"
    output_df = lines.join(extents_df, "file_name").selectExpr(
        "file_name", volume_expr, "line_no", "line"
    )
    if headers is not None:
        volume_headers_df = headers.join(extents_df, "file_name", "left").selectExpr(
            "file_name",
            "explode(sequence(0, ifnull(volumes, 1) - 1)) AS volume",
            "line",
        )
        output_df = output_df.unionByName(volume_headers_df, allowMissingColumns=True)

    staging_dir = f"{output_dir}/~staging"
    (
        output_df.select(
            _encode_file_name(F.col("file_name"), F.col("volume")).alias("name"),
            "line_no",
            "line",
        )
        .repartition("name")
        .sortWithinPartitions("name", F.asc_nulls_first("line_no"))
        .select("name", "line")
        .write.partitionBy("name")
        .text(staging_dir, compression="none")
    )
    output_uri = storage.prepare_arrow_folder(spark, output_dir)

    def commit_file(part_file: dict[str, Any]) -> None:
        (file_system, root), path_segments = (
            FileSystem.from_uri(output_uri),
            part_file["path"].split("/")[-3:],
        )
        final_path = f"{root}/{unquote(path_segments[1].removeprefix('name='))}"
        if not file_system.get_file_info(final_path).is_file:
            file_system.move("/".join([root, *path_segments]), final_path)

    for_each_row(
        spark.read.load(staging_dir, "binaryFile", recursiveFileLookup=True).select(
            "path"
        ),
        commit_file,
    )


def _compute_file_extents(lines: DataFrame, volume_lines: int | None) -> DataFrame:
    """Compute each file's first line number (``first_no``), line number ``span`` and number of ``volumes``."""
    file_stats_df, metrics = storage.materialize_with_metrics(
        lines.groupBy("file_name").agg(
            F.count("*").alias("size"),
            F.min("line_no").alias("first_no"),
            F.expr("double(max(line_no)) - min(line_no) + 1 AS span"),
        ),
        lines=F.zeroifnull(F.sum("size")),
    )
    volume_lines = volume_lines or max(
        metrics["lines"] // get_shuffle_partition_count(lines.sparkSession),
        MIN_VOLUME_LINES,
    )
    return file_stats_df.withColumn("volumes", F.ceil(F.col("size") / volume_lines))


def _encode_file_name(file_name: Column, volume: Column) -> Column:
    extension_dot_pattern = rf"(?i)\.(?=(?:{'|'.join(SPECIAL_EXTENSIONS)})\z)"
    encoded_name = F.regexp_replace(
        F.regexp_replace(F.url_encode(file_name), r"\*", "%2A"),
        extension_dot_pattern,
        "%2E",
    )
    can_omit_prefix = (volume == 0) & file_name.rlike(r"\A[^_.]")
    return F.when(can_omit_prefix, encoded_name).otherwise(
        F.concat_ws("~", volume, encoded_name)
    )


def original_name(stored_name: str) -> str:
    """Return the original ``file_name`` of a file that ``restore_files`` wrote as ``stored_name``."""
    return unquote_plus(stored_name.rpartition("~")[2])


def with_original_names(lines: DataFrame) -> DataFrame:
    """Apply ``original_name`` to the ``file_name`` column."""
    return lines.withColumn(
        "file_name", F.url_decode(F.substring_index("file_name", "~", -1))
    )
