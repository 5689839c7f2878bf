"""Shuffle size tests for searches that shuffle text chunks instead of individual suffixes, using synthetic genes."""

import random
from dataclasses import replace

import numpy as np
import pytest

from crosscut.operators.substrings import repeats
from crosscut.operators.substrings.support import find_longest_by_support
from crosscut.storage import materialize_with_metrics
from tests.helpers import measure_shuffle_bytes
from tests.test_substring_costs import TOTAL_CHARACTERS, GENES, make_texts_df

# Give all genes a common motif to simulate the overlap that occurs by chance in a large dataset.
RELATED_GENES = [
    (owner, gene[:1_000] + GENES[0][1][:60] + gene[1_060:]) for owner, gene in GENES
]

# For comparison, shuffling suffixes individually costs about ten bytes each.
PIECE_SHUFFLE_BUDGET_BYTES = 4 * TOTAL_CHARACTERS


def test_support_search_stays_within_shuffle_budget(spark):
    assert (
        max(
            measure_shuffle_bytes(
                lambda: find_longest_by_support(
                    make_texts_df(spark, RELATED_GENES), [2, 5, 10, 1000]
                )
            )
        )
        < PIECE_SHUFFLE_BUDGET_BYTES
    )


def test_motif_search_total_shuffle_stays_within_budget(spark):
    texts_df = make_texts_df(
        spark,
        [(f"{owner}/{copy}", gene) for owner, gene in GENES[:20] for copy in range(5)],
    )
    assert (
        sum(
            measure_shuffle_bytes(lambda: repeats.find_frequent_motifs(texts_df, 20, 5))
        )
        < PIECE_SHUFFLE_BUDGET_BYTES
    )
