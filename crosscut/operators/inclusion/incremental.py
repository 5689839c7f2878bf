"""Incremental inclusion dependency tracking for a table that is loaded in batches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscut.functions.columns import get_column_by_position
from crosscut.operators.inclusion.signatures import Signatures
from crosscut.sources.batch_log import BatchLog
from crosscut.sources.tables import from_records

_CELLS_SCHEMA = "column string, value string"


class IncrementalValueStore:
    """Stores each distinct value of the dependent columns once, under the batch in which it first appeared.

    Each batch is read once, when it is merged. Batches must be merged in name order.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.columns = list(columns)
        self._log = BatchLog(spark, path, _CELLS_SCHEMA)

    def merged(self) -> list[str]:
        """Return the names of the committed batches."""
        return list(self._log.batches())

    def merge(self, batch_name: str, rows: DataFrame) -> None:
        """Append the previously unseen values in ``rows``. Merging an already committed batch is a no-op."""
        committed_batches = self._log.batches()
        if batch_name in committed_batches:
            return
        if any(name > batch_name for name in committed_batches):
            raise ValueError(
                f"Delivery {batch_name} is older than {max(committed_batches)}, which is already merged"
            )
        known_values = self._log.scan(list(committed_batches.values())).selectExpr(
            "column", "value", "true AS is_known"
        )
        cells = known_values.union(
            _unpivot_to_cells(rows.select(self.columns)).withColumn(
                "is_known", F.lit(False)
            )
        )
        # Avoid a join: Spark would underestimate the size of the compressed log and broadcast it for every batch.
        distinct_values = cells.groupBy("column", "value").agg(
            F.bool_or("is_known").alias("is_known")
        )
        new_values = distinct_values.filter("NOT is_known").drop("is_known")
        # Write a null marker per column so the batch is recorded even if it has no new values.
        marker_rows = from_records(
            rows.sparkSession,
            [(column, None) for column in self.columns],
            _CELLS_SCHEMA,
        )
        self._log.append(batch_name, new_values.union(marker_rows.coalesce(1)))

    def history(self, ref_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the inclusion status of every pair of dependent and referenced columns after each batch."""
        ref_columns = [
            (table, column)
            for table, rows in ref_tables.items()
            for column in rows.columns
        ]
        signatures = Signatures(len(ref_columns))

        def unpivot_with_column_ids(table: str) -> DataFrame:
            column_ids = (
                str(column_id)
                for column_id, ref_column in enumerate(ref_columns)
                if ref_column[0] == table
            )
            return _unpivot_to_cells(ref_tables[table].toDF(*column_ids))

        cells = reduce(DataFrame.union, map(unpivot_with_column_ids, ref_tables))
        value_signatures = cells.groupBy("value").agg(
            signatures.aggregate("int(column)").alias("signature")
        )
        cumulative_window = Window.partitionBy("dep_column", "ref").orderBy("batch")
        return (
            self._log.read()
            .withColumnRenamed("column", "dep_column")
            .join(value_signatures, "value", "left")
            .groupBy("batch", "dep_column", "signature")
            .agg(F.count("value").alias("new"))
            .select("*", signatures.members().alias("holders"))
            .select(
                "*",
                F.posexplode(
                    F.lit([list(ref_column) for ref_column in ref_columns])
                ).alias("ref_id", "ref"),
            )
            .groupBy("batch", "dep_column", "ref")
            .agg(
                F.sum("new").alias("new"),
                F.expr("sum(IF(array_contains(holders, ref_id), 0, new)) AS missing"),
            )
            .select(
                F.col("batch").alias("delivery"),
                "dep_column",
                F.col("ref")[0].alias("ref_table"),
                F.col("ref")[1].alias("ref_column"),
                F.sum("new").over(cumulative_window).alias("dep_values"),
                F.sum("missing").over(cumulative_window).alias("missing_values"),
            )
            .withColumn("holds", F.expr("dep_values > 0 AND missing_values = 0"))
        )


def _unpivot_to_cells(df: DataFrame) -> DataFrame:
    string_df = df.select(
        [
            get_column_by_position(df, index).cast("string").alias(name)
            for index, name in enumerate(df.columns)
        ]
    )
    return string_df.unpivot([], None, "column", "value")
