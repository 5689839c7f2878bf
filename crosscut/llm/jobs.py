"""Jobs that apply each operator to a full table in ``data_dir``. Large outputs are reported as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.llm import bpe
from crosscut.llm.chat import audit_examples, expand_conversations
from crosscut.llm.exact_dedup import DigestIndex
from crosscut.llm.kneser_ney import KneserNey
from crosscut.llm.language import fit_dictionaries, identify_language
from crosscut.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from crosscut.llm.quality import evaluate_quality, select_trusted_documents
from crosscut.llm.simhash import find_near_duplicates
from crosscut.llm.top_k import quantize, top_k
from crosscut.llm.url_filter import Rule, classify_urls
from crosscut.llm.warc import WebArchive
from crosscut.operators.joins import lookup_join
from crosscut.operators.partitioning import ensure_min_parallelism
from crosscut.sources.tables import load_table, stage_table
from crosscut.storage import new_scratch_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(load_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout set for measuring model accuracy. Null ids are never held out."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(_load_documents(spark, data_dir))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document for its text, using a new digest index."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return index.add(_load_documents(spark, data_dir)).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries fit without the ``held_out`` documents."""
    docs = _load_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out().alias("held_out")
    )
    predictions = identify_language(docs, fit_dictionaries(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _load_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate cluster."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(_load_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the top 10 of all embeddings by inner product."""
    vectors = quantize(load_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using ``URL_RULES`` or the models trained from them."""
    return classify_urls(
        load_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and report each record's type, payload size and digest, and revisit target."""
    archive = WebArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.write(ensure_min_parallelism(load_table(spark, data_dir, "pages")))
    payload_size = F.length("payload").cast("long").alias("size")
    columns = (
        "page_id",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    records = stage_table(archive.read().select(*columns, payload_size), "records")
    responses = (
        records.filter("record_type = 'response'")
        .select("record_id", "page_id", "size")
        .distinct()
    )
    keyed = records.withColumn("response", F.ifnull("refers_to_record", "record_id"))
    return lookup_join(
        keyed,
        responses.toDF("response", "response_page", "payload_bytes"),
        "response",
        "left",
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
            "refers_to"
        ),
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples, including unanswered turns, and return their audit metrics."""
    return audit_examples(expand_conversations(turns, keep_unanswered=True))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter decision, using a model fit on all documents labeled good."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text", "lang")
    model = KneserNey.fit(
        select_trusted_documents(docs, load_table(spark, data_dir, "labels"))
    )
    return evaluate_quality(docs, model).drop("text_hash")
