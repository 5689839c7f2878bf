"""Typed tables backed by Parquet files, JSON files or in-memory records."""

import dataclasses
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscut.storage import new_scratch_path


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store_table(
    df: DataFrame, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to a new directory and read it back with the same schema."""
    df.write.format(file_format).save(output_dir)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(output_dir)


def stage_table(df: DataFrame, path_prefix: str) -> DataFrame:
    """Materialize ``df`` as a staging table in the shared directory.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer its actual size.
    """
    return store_table(df, new_scratch_path(df.sparkSession, path_prefix))


def stage_table_with_count(df: DataFrame, path_prefix: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` with ``stage_table`` and count its rows in the same pass."""
    observation = Observation()
    return (
        stage_table(df.observe(observation, F.count("*").alias("rows")), path_prefix),
        observation.get["rows"],
    )


def from_records(
    spark: SparkSession, records: Iterable[Any], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, mappings or dataclass instances.

    The records are converted through Arrow, so Spark knows their size when deciding whether to broadcast them.
    """
    struct_type = as_struct(schema)

    def to_mapping(record: Any) -> Mapping[str, Any]:
        if dataclasses.is_dataclass(record):
            return dataclasses.asdict(record)
        return (
            record
            if isinstance(record, Mapping)
            else dict(zip(struct_type.names, record, strict=True))
        )

    arrow_table = pa.Table.from_pylist(
        [to_mapping(record) for record in records], to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(arrow_table, struct_type)
