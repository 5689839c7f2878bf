"""Helpers for joining filter and deduplication results back to their source rows.

Operators work on narrow projections to avoid shuffling text. Because ``doc_id`` may be null or duplicated, results
identify documents by the composite key ``(doc_id, text_hash)``. The caller's columns are nested in a single
struct to avoid name collisions with an operator's columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscut.operators.joins import lookup_join
from crosscut.sources.tables import stage_table_with_count


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and ``text_hash`` that sorts null ids last.

    The type is fixed because keys that differ in nullability would be cast in a join, causing an extra shuffle.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    return key.cast("struct<unnamed: boolean, doc_id: long, text_hash: long>").alias(
        "key"
    )


def materialize_with_row_ids(df: DataFrame, stage_name: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` with a unique ``row_no`` that is stable across retries. Return it with its row count."""
    return stage_table_with_count(
        df.withColumn("row_no", F.monotonically_increasing_id()), stage_name
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``(doc_id, text_hash)`` is not in ``rejected``."""
    return lookup_join(
        _with_document_key(docs),
        rejected.select(document_key()).distinct(),
        "key",
        "left_anti",
    ).select("row.*")


def select_unique_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``(doc_id, text_hash)`` in ``selected``, shuffling the texts only once."""
    key_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    unique_docs = (
        _with_document_key(docs)
        .withColumn("place", F.row_number().over(key_window))
        .filter("place = 1")
    )
    # Use an inner join: Spark would push a semi-join below the window and shuffle every duplicate row.
    return unique_docs.join(selected.select(document_key()).distinct(), "key").select(
        "row.*"
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), "doc_id", text_hash()).select(
        "row", document_key()
    )
