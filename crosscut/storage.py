"""Shared cluster storage, and file system operations that the DataFrame API lacks.

All intermediate data is stored under ``spark.checkpoint.dir``, which survives executor loss.
Paths are resolved by Hadoop, so every scheme that Spark can read is supported.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Hadoop schemes that PyArrow can access from a task, mapped to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_HADOOP_METADATA_PATTERN = re.compile(r"_SUCCESS|\..+\.crc")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="crosscut-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return qualify_path(spark, root).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory for large intermediate files, and delete it on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, truncating its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *, free_shuffles: bool = False, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named aggregates in the same pass.

    With ``free_shuffles``, this pass's shuffle files are removed immediately instead of at a later garbage collection.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    materialized_df = materialize(observed_df)
    metrics = observation.get
    if free_shuffles:
        observed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df, metrics


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and authority of the file system that Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def prepare_arrow_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it is missing, and return its PyArrow-compatible URI.

    Mount tables are resolved. Raises ``ValueError`` if PyArrow does not support the file system.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
    scheme, scheme_specific_part = (
        file_system.resolvePath(hadoop_path).toUri().toASCIIString().split(":", 1)
    )
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {folder}: its scheme {scheme} is none of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{scheme_specific_part}"


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of regular files directly under ``folder``, or an empty list if it is missing.

    Only Hadoop's ``_SUCCESS`` markers and checksum files are excluded.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    paths = (
        status.getPath().toString()
        for status in file_system.listStatus(hadoop_path)
        if status.isFile()
    )
    return sorted(
        path
        for path in paths
        if not _HADOOP_METADATA_PATTERN.fullmatch(base_name(path))
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()
