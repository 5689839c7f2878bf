"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of the words with the highest document frequency. A text is
compressed with every dictionary and assigned the language with the smallest output. It is rejected if the margin
over the second-best language is too small. Texts are never shuffled, and the dictionaries have a fixed size.
"""

from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscut.llm.batches import cache_per_worker
from crosscut.llm.frames import text_or_empty

UNDETERMINED = "und"
SAMPLE_DOCS = 2_000
DICTIONARY_BYTES = 2**17
MIN_MARGIN = 0.02

_VOCABULARY_SHARDS = 256
# Compress in blocks; otherwise back-references within a long text would outweigh dictionary matches.
_BLOCK_BYTES = 4096
# zstandard stores very short inputs uncompressed and does not search for matches in an input's last bytes.
_PADDING = bytes(32)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def fit_dictionaries(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a compression dictionary of at most ``dictionary_bytes`` for each ``lang``.

    Each dictionary is built from a deduplicated, hash-based sample of about ``sample_docs`` full texts. Languages
    are ordered by distinct text count, descending. Rows with a null ``lang`` or no words contribute nothing.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    doc_counts = dict(
        labelled_docs.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    if not doc_counts:
        return {}
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    sample = labelled_docs.filter(
        F.pmod(F.xxhash64("text"), doc_count) < sample_docs
    ).distinct()

    @F.arrow_udf("array<binary>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(_tokenize_words(text))) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    # Give each vocabulary shard an equal byte budget, so no single task has to rank a language's full vocabulary.
    shard_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("word"), F.lit(_VOCABULARY_SHARDS))
    )
    top_words = (
        sample.select("lang", F.explode(distinct_words("text")).alias("word"))
        .filter(F.length("word") < dictionary_bytes // _VOCABULARY_SHARDS)
        .groupBy("lang", "word")
        .count()
        .withColumn(
            "filled",
            F.sum(F.length("word") + 1).over(
                shard_window.orderBy(F.desc("count"), F.xxhash64("word"))
            ),
        )
        .filter(F.col("filled") <= dictionary_bytes // _VOCABULARY_SHARDS)
        .groupBy("lang", "count")
        .agg(F.array_sort(F.collect_list("word")).alias("words"))
    )
    dictionaries = {
        lang: b""
        for lang in sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    }
    # Put the most frequent words last, where back-references to them are cheapest to encode.
    for lang, _, words in sorted(top_words.collect()):
        dictionaries[lang] += b" ".join(words) + b" "
    return {lang: content for lang, content in dictionaries.items() if content}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns to ``docs``, based only on the full ``text``.

    ``score`` is ``1 - best / second_best`` in compressed size. It ranges from 0 to 1 and is 1 if there is only one
    language. A text is ``accepted`` if its score is at least ``min_margin``. Ties go to the first language listed,
    with score 0. If the text is null or has no letters, or there are no dictionaries, the row is labelled ``und``
    and not accepted. All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    output_row = F.col("row")
    for name in ("lang_pred", "score", "accepted"):
        output_row = output_row.withField(name, F.col(name))
    return (
        _predict_languages(docs, dictionaries, min_margin)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def filter_by_language_confidence(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the input rows accepted by ``identify_language``, with ``lang`` set to the predicted language."""
    accepted_docs = _predict_languages(docs, dictionaries, min_margin).filter(
        "accepted"
    )
    return accepted_docs.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


class CompressionClassifier:
    """Predicts the language of a single text by comparing compressed sizes."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._letter = regex.compile(r"\p{L}")

    def __call__(self, text: str) -> tuple[str, float]:
        if not self._compressors or not self._letter.search(text):
            return UNDETERMINED, 0.0
        normalized = b" ".join([b"", *_tokenize_words(text), b""])
        blocks = [
            normalized[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(normalized), _BLOCK_BYTES)
        ]
        sizes = {
            lang: sum(len(zstd.compress(block)) for block in blocks)
            for lang, zstd in self._compressors.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        return best_lang, (
            1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
        )


def _predict_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> DataFrame:
    get_classifier = cache_per_worker(
        docs.sparkSession, CompressionClassifier, dict(dictionaries)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        classify = get_classifier()
        prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([classify(text.as_py()) for text in texts], prediction_type)

    # Mark the UDF nondeterministic so Spark does not evaluate it twice, once in a filter and once in the projection.
    prediction = predict_language.asNondeterministic()(text_or_empty())
    return (
        docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))
        .select("row", "verdict.*")
        .withColumn(
            "accepted",
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_margin),
        )
    )


def _tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation, which are common to all languages."""
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_BLOCK_BYTES,
        dict_size=max(len(content), DICTIONARY_BYTES),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
