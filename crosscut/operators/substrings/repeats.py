"""Substrings of a given length shared across ids, reported as motifs, id pairs or connected components."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscut.functions.text import fingerprint
from crosscut.operators.components import connected_components
from crosscut.operators.joins import generate_pairs_within_groups, lookup_join
from crosscut.operators.substrings.blocks import EDGE, MATCH, SEED, Block, recurring
from crosscut.operators.substrings.corpus import DEFAULT_SIZES, Corpus, TaskSizes
from crosscut.operators.substrings.keys import motifs_at, openings_near
from crosscut.operators.substrings.pairwise import longest_common_substring
from crosscut.operators.substrings.pieces import LEAST_SHARED_BYTES
from crosscut.operators.substrings.search import pile_up, scan_suffixes
from crosscut.operators.substrings.suffixes import KEY_BYTES, MAX_WINDOW, SuffixCutter
from crosscut.storage import materialize


def find_frequent_motifs(
    texts: DataFrame, length: int, min_ids: int, sizes: TaskSizes = DEFAULT_SIZES
) -> DataFrame:
    """Return ``(motif, id_count, occurrence_count)`` for substrings of ``length`` in at least ``min_ids`` ids.

    Sorting the suffixes makes equal substrings adjacent, so nearly all are counted in that pass. Only those
    that reach a block boundary or exceed the key size in bytes need another shuffle.
    """
    corpus = Corpus.of(texts.distinct(), F.col("id"), sizes)
    key_bytes = min(length, KEY_BYTES)
    suffix_cutter = SuffixCutter(
        key_bytes, shared_bytes=key_bytes if key_bytes >= LEAST_SHARED_BYTES else 0
    )
    scan_block = partial(Block.crowds, length=length, holders=min_ids)
    prefilter = partial(recurring, count=min_ids)
    results_by_kind = pile_up(
        scan_suffixes(corpus, scan_block, suffix_cutter, sieve=prefilter)
    )
    partial_counts = results_by_kind[EDGE].rows.selectExpr(
        "holder", "string(key) AS motif", "places"
    )
    if results_by_kind[SEED].size:
        starts = results_by_kind[SEED].rows.select("text_no", "start")
        extract_motifs = partial(motifs_at, length=length)
        motifs = corpus.narrowed_to(starts).at_places(
            starts, extract_motifs, "holder long, motif string"
        )
        partial_counts = partial_counts.unionByName(
            motifs.withColumn("places", F.lit(1))
        )
    return (
        partial_counts.groupBy("motif")
        .agg(
            F.count_distinct("holder").alias("id_count"),
            F.sum("places").alias("occurrence_count"),
        )
        .filter(F.col("id_count") >= min_ids)
        .union(
            results_by_kind[MATCH].rows.selectExpr(
                "string(key)", "min_support", "places"
            )
        )
    )


def _deduplicate_texts(
    texts: DataFrame, min_length: int, sizes: TaskSizes
) -> tuple[Corpus, DataFrame]:
    """Deduplicate texts of at least ``min_length`` characters, keeping the smallest ``id`` for each.

    Return the corpus and an ``(id, text_no, least_id)`` mapping from the original ids to those texts.
    """
    long_texts = texts.filter(F.length("text") >= min_length).withColumn(
        "digest", fingerprint("text")
    )
    corpus = Corpus.of(
        long_texts.groupBy("digest", "text").agg(F.min("id").alias("id")),
        F.col("digest"),
        sizes,
    )
    digest_lookup = corpus.texts.selectExpr("digest", "text_no", "id AS least_id")
    return corpus, long_texts.select("id", "digest").distinct().join(
        digest_lookup, "digest"
    ).drop("digest")


def _find_candidate_match_starts(corpus: Corpus, length: int) -> DataFrame:
    """Return ``(text_no, opening, before)`` candidates covering both starts of every match of at least ``length``.

    ``opening`` is the fingerprint of the first ``length`` characters, and ``before`` is the preceding
    character, if any. Only minimizers need to be sorted, since every match starts shortly before one.
    """
    if length < 2:
        raise ValueError("The least length of a match must be 2 or more")
    window_size = max(1, min(length - KEY_BYTES + 1, MAX_WINDOW))
    seeds = scan_suffixes(
        corpus,
        Block.ties,
        SuffixCutter(min(length - window_size, KEY_BYTES), window_size),
    )
    match_starts = corpus.at_places(
        seeds.select("text_no", "start", "depth", "rest"),
        partial(openings_near, length=length, window=window_size),
        "text_no long, opening binary, before string",
    )
    return materialize(match_starts.distinct())


def find_pairs_by_match_length(
    texts: DataFrame, min_length: int, sizes: TaskSizes = DEFAULT_SIZES
) -> DataFrame:
    """Return ``(left_id, right_id, match_length)`` for id pairs sharing a substring of at least ``min_length``.

    Candidate pairs are generated at the start of a match rather than at every position in it, and only
    those pairs are compared.
    """
    corpus, id_mapping = _deduplicate_texts(texts, min_length, sizes)
    text_pairs = generate_pairs_within_groups(
        _find_candidate_match_starts(corpus, min_length),
        "opening",
        "text_no",
        unlike="before",
    )
    match_lengths = (
        text_pairs.select("left", "right")
        .distinct()
        .join(corpus.texts.selectExpr("text_no AS left", "text AS left_text"), "left")
        .join(
            corpus.texts.selectExpr("text_no AS right", "text AS right_text"), "right"
        )
        .repartition(corpus.tasks)
        .select(
            "left",
            "right",
            F.length(longest_common_substring("left_text", "right_text")).alias(
                "length"
            ),
        )
    )
    cross_text_pairs = (
        match_lengths.join(
            id_mapping.selectExpr("text_no AS left", "id AS one"), "left"
        )
        .join(id_mapping.selectExpr("text_no AS right", "id AS another"), "right")
        .filter("one != another")
        .selectExpr(
            "least(one, another) AS left", "greatest(one, another) AS right", "length"
        )
    )
    text_lengths = corpus.texts.selectExpr("text_no", "length(text) AS length")
    duplicate_pairs = (
        generate_pairs_within_groups(id_mapping, "text_no", "id")
        .join(text_lengths, "text_no")
        .drop("text_no")
    )
    return (
        cross_text_pairs.unionByName(duplicate_pairs)
        .groupBy(F.col("left").alias("left_id"), F.col("right").alias("right_id"))
        .agg(F.max("length").alias("match_length"))
    )


def families(
    texts: DataFrame, min_length: int, sizes: TaskSizes = DEFAULT_SIZES
) -> DataFrame:
    """Group ids into connected components and return ``(id, family_id, family_size)``.

    Ids are connected if they share a substring of at least ``min_length`` characters. Each gets an edge to
    the smallest id with that substring, which avoids generating every pair.
    """
    corpus, id_mapping = _deduplicate_texts(texts, min_length, sizes)
    match_starts = _find_candidate_match_starts(corpus, min_length).join(
        corpus.texts.select("text_no", "id"), "text_no"
    )
    min_id_lookup = match_starts.groupBy("opening").agg(F.min("id").alias("least_id"))
    edges = (
        lookup_join(match_starts, min_id_lookup, "opening")
        .select("id", "least_id")
        .union(id_mapping.select("id", "least_id"))
    )
    return connected_components(edges.union(texts.select("id", "id"))).toDF(
        "id", "family_id", "family_size"
    )
