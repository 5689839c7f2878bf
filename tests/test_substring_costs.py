"""Test the shuffle volume of the substring operators on synthetic genes."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crosscut.operators.substrings import repeats
from crosscut.operators.substrings.groups import best_match_in_groups
from crosscut.operators.substrings.support import find_longest_by_support
from crosscut.plans import genes
from crosscut.sources.tables import from_records
from crosscut.storage import materialize_with_metrics
from tests.helpers import measure_shuffle_bytes

GENES = [
    (str(seed), "".join(random.Random(seed).choices("ACGT", k=2_000)))
    for seed in range(100)
]
TOTAL_CHARACTERS = 200_000

# Shuffling one row per suffix would cost over 30 bytes per character.
SHUFFLE_BUDGET_BYTES = 20 * TOTAL_CHARACTERS

# An encoded key over a four-letter alphabet takes 8 bytes, plus about 3 for its position.
ENCODED_SHUFFLE_BUDGET_BYTES = 11.5 * TOTAL_CHARACTERS


def make_texts_df(spark, rows=GENES):
    return from_records(spark, rows, "id string, text string")


def test_materialize_can_free_its_shuffle(spark):
    def get_latest_shuffle_id() -> int:
        shuffle_ids = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .mapOutputTracker()
            .shuffleStatuses()
            .keySet()
        )
        return max(map(int, shuffle_ids.mkString(" ").split()), default=-1)

    previous_shuffle_id = get_latest_shuffle_id()
    materialized_df, metrics = materialize_with_metrics(
        spark.range(100).repartition(3), free_shuffles=True, size=F.count("*")
    )
    assert (
        get_latest_shuffle_id() <= previous_shuffle_id
        and len(materialized_df.collect()) == metrics["size"] == 100
    )


def test_gene_file_search_stays_within_shuffle_budget(spark, tmp_path):
    (tmp_path / "genes.csv").write_text(
        "".join(f'"{gene_id}","","","{gene}"\n' for gene_id, gene in GENES)
    )
    assert (
        sum(
            measure_shuffle_bytes(
                lambda: genes.best_match_in_files(spark, str(tmp_path))
            )
        )
        < SHUFFLE_BUDGET_BYTES
    )


def test_support_search_stays_within_shuffle_budget(spark):
    assert (
        sum(
            measure_shuffle_bytes(
                lambda: find_longest_by_support(make_texts_df(spark), [2, 5, 10])
            )
        )
        < SHUFFLE_BUDGET_BYTES
    )


def test_motif_search_stays_within_shuffle_budget(spark):
    with_motif_df = make_texts_df(
        spark, [(gene_id, gene[20:] + "GATTACAGGC" * 2) for gene_id, gene in GENES]
    )
    assert (
        sum(
            measure_shuffle_bytes(
                lambda: repeats.find_frequent_motifs(with_motif_df, 20, 5)
            )
        )
        < SHUFFLE_BUDGET_BYTES
    )


def test_grouped_matching_stays_within_shuffle_budget(spark):
    memberships_df = make_texts_df(spark).selectExpr("id", "int(id) % 3 AS team")
    assert (
        sum(
            measure_shuffle_bytes(
                lambda: best_match_in_groups(make_texts_df(spark), memberships_df)
            )
        )
        < SHUFFLE_BUDGET_BYTES
    )


def test_gene_file_search_shuffles_encoded_keys(spark, tmp_path):
    (tmp_path / "genes.csv").write_text(
        "".join(f'"{gene_id}","","","{gene}"\n' for gene_id, gene in GENES)
    )
    assert (
        max(
            measure_shuffle_bytes(
                lambda: genes.best_match_in_files(spark, str(tmp_path))
            )
        )
        < ENCODED_SHUFFLE_BUDGET_BYTES
    )


def test_support_search_shuffles_encoded_keys(spark):
    assert (
        max(
            measure_shuffle_bytes(
                lambda: find_longest_by_support(make_texts_df(spark), [2, 5, 10])
            )
        )
        < ENCODED_SHUFFLE_BUDGET_BYTES
    )


def test_motif_search_shuffles_short_encoded_keys(spark):
    with_motif_df = make_texts_df(
        spark, [(gene_id, gene[20:] + "GATTACAGGC" * 2) for gene_id, gene in GENES]
    )
    # An encoded 20-character motif is 3 bytes smaller than a full-length key.
    assert (
        max(
            measure_shuffle_bytes(
                lambda: repeats.find_frequent_motifs(with_motif_df, 20, 5)
            )
        )
        < ENCODED_SHUFFLE_BUDGET_BYTES - 3 * TOTAL_CHARACTERS
    )
