"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
input table directory. All stages but the last preserve the columns of ``docs``, including any extra columns. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.llm.exact_dedup import DigestIndex
from crosscut.llm.kneser_ney import KneserNey
from crosscut.llm.language import fit_dictionaries, filter_by_language_confidence
from crosscut.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from crosscut.llm.quality import filter_by_perplexity, select_trusted_documents
from crosscut.llm.simhash import drop_near_duplicates
from crosscut.operators.partitioning import ensure_min_parallelism
from crosscut.sources.tables import load_table, stage_table
from crosscut.storage import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language. Drop texts that are null, have no letters or have low confidence."""
    return filter_by_language_confidence(
        ensure_min_parallelism(docs), fit_dictionaries(docs)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and high-perplexity texts, using a model fit on the documents marked good in ``labels``."""
    docs = ensure_min_parallelism(docs)
    return filter_by_perplexity(
        docs,
        KneserNey.fit(
            select_trusted_documents(docs, load_table(spark, sf_dir, "labels"))
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null as empty. Keep the longest, then the lowest id."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster (4-word shingles, Hamming distance at most 4)."""
    return drop_near_duplicates(
        ensure_min_parallelism(docs), shingle_words=4, max_distance=4
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4,096-token sequence."""
    pieces = tokenize_into_pieces(ensure_min_parallelism(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
    return assign_pieces_to_sequences(pieces).select(*columns)


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
