"""Common-substring jobs over student gene sequences and long documents."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.operators import hooks
from crosscut.operators.aggregates import longest
from crosscut.operators.partitioning import repartition_evenly, ensure_min_parallelism
from crosscut.operators.substrings import matches, repeats
from crosscut.operators.substrings.corpus import usable_texts
from crosscut.operators.substrings.groups import best_match_in_groups
from crosscut.operators.substrings.pairwise import longest_common_substring
from crosscut.operators.substrings.store import MatchStore
from crosscut.operators.substrings.support import find_longest_by_support
from crosscut.sources.delimited import read_headerless, write_headerless
from crosscut.sources.tables import load_table
from crosscut.storage import new_scratch_path

GENE_FILE_COLUMNS = ("id", "name", "password", "gene")

# Unrelated genes share substrings of roughly 12-24 bases by chance; a match this long indicates related genes.
MIN_RELATED_MATCH_LENGTH = 40

_COMPLEMENTS = str.maketrans("ATCG", "TAGC")


def _load_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_texts(load_table(spark, data_dir, "student_genes"), "id", "gene")


def best_match_in_files(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Find each student's longest substring shared with another in headerless ``id,name,password,gene`` files."""
    genes = usable_texts(
        read_headerless(spark, path, GENE_FILE_COLUMNS, multi_line), "id", "gene"
    )
    return matches.best_match(genes).select("id", "shared_text", "match_length")


def lcs_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``student_genes`` as gene files and run ``best_match_in_files`` on them."""
    folder = new_scratch_path(spark, "gene-files")
    write_headerless(load_table(spark, data_dir, "student_genes"), folder)
    return best_match_in_files(spark, folder, multi_line=True)


def lcs_batch_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``student_genes`` with their best matches, merge in ``new_genes``, and flag new or changed matches."""
    store = MatchStore(spark, new_scratch_path(spark, "gene-store"))
    store.merge(_load_genes(spark, data_dir))
    previous_matches = store.matches().selectExpr(
        "id", "match_length AS previous_length"
    )
    store.merge(usable_texts(load_table(spark, data_dir, "new_genes"), "id", "gene"))
    is_changed = F.expr("ifnull(previous_length < match_length, true)")
    return (
        store.matches()
        .join(previous_matches, "id", "left")
        .withColumn("is_changed", is_changed)
    )


def lcs_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a common substring per student, at least 80% as long as the best match if a related gene exists."""
    approx_matches = matches.approximate_best_match(
        _load_genes(spark, data_dir), MIN_RELATED_MATCH_LENGTH, Fraction(4, 5)
    )
    return approx_matches.select("id", "partner_id", "shared_text", "match_length")


def lcs_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's top three matching students, ranked by longest common substring."""
    top_matches = matches.top_partners(_load_genes(spark, data_dir), 3)
    return top_matches.select(
        "id", "partner_rank", "partner_id", "shared_text", "match_length"
    )


def lcs_within_supervisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's longest substring shared with another student of the same supervisor."""
    student_supervisors = (
        load_table(spark, data_dir, "students")
        .filter("supervisor != ''")
        .select("id", "supervisor")
    )
    return best_match_in_groups(
        _load_genes(spark, data_dir), student_supervisors
    ).withColumnRenamed("group", "supervisor")


def lcs_probe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching student and longest common substring for the first gene of each submitted pair."""
    probes = (
        load_table(spark, data_dir, "gene_pairs")
        .selectExpr("pair_id AS id", "first_gene AS text")
        .dropna()
    )
    probe_matches = matches.probe(probes, _load_genes(spark, data_dir))
    return probe_matches.selectExpr(
        "id AS pair_id", "partner_id", "shared_text", "match_length"
    )


def lcs_long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start position and length of each document's longest substring shared with another document."""
    documents = (
        load_table(spark, data_dir, "documents")
        .selectExpr("doc_id AS id", "text")
        .dropna()
    )
    return matches.best_match(documents).selectExpr(
        "id AS doc_id", "match_start", "match_length"
    )


def lcs_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest substrings common to at least 2, 5, 10, 100 and 1,000 students."""
    return find_longest_by_support(_load_genes(spark, data_dir), [2, 5, 10, 100, 1000])


def lcs_threshold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of students with related genes and the length of their longest common substring."""
    return repeats.find_pairs_by_match_length(
        _load_genes(spark, data_dir), MIN_RELATED_MATCH_LENGTH
    )


def gene_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into families: connected components of related genes, each labeled by its minimum id."""
    return repeats.families(_load_genes(spark, data_dir), MIN_RELATED_MATCH_LENGTH)


def shared_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20-base motifs shared by at least five students, which account for many of their matches."""
    return repeats.find_frequent_motifs(
        _load_genes(spark, data_dir), length=20, min_ids=5
    )


def lcs_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each submitted pair's longest common substring, breaking ties by earliest position in the second gene."""
    pairs = ensure_min_parallelism(load_table(spark, data_dir, "gene_pairs"))
    pair_matches = pairs.select(
        "pair_id",
        longest_common_substring("first_gene", "second_gene").alias("shared_text"),
    )
    return pair_matches.withColumn("match_length", F.length("shared_text"))


def longest_gene_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's longest gene, its length and the number of sequencing results."""
    return (
        load_table(spark, data_dir, "student_genes")
        .filter("id IS NOT NULL AND gene IS NOT NULL")
        .groupBy("id")
        .agg(
            longest("gene").alias("gene"),
            F.max(F.length("gene")).alias("gene_length"),
            F.count("*").alias("row_count"),
        )
    )


def spread_genes(
    spark: SparkSession, data_dir: str, num_partitions: int = 32
) -> DataFrame:
    """Repartition the gene records evenly into ``num_partitions`` ahead of expensive per-row processing."""
    return repartition_evenly(
        load_table(spark, data_dir, "student_genes").select("id", "gene"),
        num_partitions,
    )


def reverse_complements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reverse complement of every gene with a Python row function."""

    def reverse_complement(row: hooks.Record) -> hooks.Record:
        return {
            "id": row["id"],
            "mapped_gene": row["gene"] and row["gene"][::-1].translate(_COMPLEMENTS),
        }

    genes = load_table(spark, data_dir, "student_genes").select("id", "gene")
    return hooks.map_rows(genes, reverse_complement, "id string, mapped_gene string")


def gc_rich_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to genes with GC content above 55% using a Python predicate."""

    def is_gc_rich(row: hooks.Record) -> bool:
        gene = row["gene"] or ""
        return 100 * (gene.count("G") + gene.count("C")) > 55 * len(gene)

    return hooks.filter_rows(
        load_table(spark, data_dir, "student_genes").select("id", "name", "gene"),
        is_gc_rich,
    )


def gene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alphabet, total length and maximum length of all genes with a Python fold."""

    def merge_summaries(left: hooks.Record, right: hooks.Record) -> hooks.Record:
        return {
            "alphabet": "".join(sorted(set(left["alphabet"]).union(right["alphabet"]))),
            "total_length": left["total_length"] + right["total_length"],
            "max_length": max(left["max_length"], right["max_length"]),
        }

    genes = load_table(spark, data_dir, "student_genes").filter("gene IS NOT NULL")
    summaries = genes.selectExpr(
        "gene AS alphabet",
        "bigint(length(gene)) AS total_length",
        "length(gene) AS max_length",
    )
    return hooks.fold(
        summaries,
        merge_summaries,
        initial={"alphabet": "", "total_length": 0, "max_length": 0},
    )
