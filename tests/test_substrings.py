"""Test the substring operators against a brute-force, all-pairs comparison."""

import random
import re
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosscut.operators.substrings import pairwise
from crosscut.plans import genes
from crosscut.sources.tables import from_records
from tests.brute_force import (
    CORPORA,
    assert_best_matches,
    assert_approximate_matches,
    assert_probe_matches,
    assert_lcs_by_support,
    assert_top_partners,
    common_length,
    compute_pairwise_lcs_lengths,
)
from tests.helpers import collect_rows, read_stored_rows, parametrize_concurrently

parametrize_corpora = parametrize_concurrently("rows", CORPORA)


def make_texts_df(spark, rows):
    return from_records(spark, rows, "id string, text string")


@settings(deadline=None, database=None)
@given(
    *[
        st.lists(
            st.sampled_from(["A", "C", "\0", "\U0001d6d9", "ACCAACACCCAACCA"]),
            max_size=15,
        ).map("".join)
    ]
    * 2
)
def test_both_pairwise_methods_find_earliest_longest_match(first, second):
    match = SequenceMatcher(None, second, first, autojunk=False).find_longest_match()
    assert (
        pairwise.by_searching(first, second)
        == pairwise.by_ranking(first, second)
        == (match.a, match.size)
    )


def test_pairwise_column(spark):
    cases = [
        ("GATTACA", "TTACG", "TTAC"),
        ("ABxCD", "CDyAB", "CD"),
        ("CDyAB", "ABxCD", "AB"),
        ("acgt", "ACGT", ""),
        ("", "ACGT", ""),
        ("ACGT", "ACGT", "ACGT"),
        ("GT", "ACGT", "GT"),
        ("ACGT", "CG", "CG"),
        ("café noir", "thé noir", "é noir"),
        ("AC" * 2000, "G" + "CA" * 1000, "CA" * 1000),
        (None, "ACGT", None),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "first string, second string"
    )
    assert (
        collect_rows(
            pairs_df.withColumn(
                "shared", pairwise.longest_common_substring("first", "second")
            )
        )
        == cases
    )


class TestJobs:
    @pytest.fixture
    def rows(self, small_dir):
        return [
            row
            for row in read_stored_rows(small_dir, "student_genes", "id", "gene")
            if all(row)
        ]

    def test_best_match(self, spark, small_dir, rows):
        assert_best_matches(genes.lcs_best_match(spark, small_dir).collect(), rows)

    def test_batch_update(self, spark, small_dir, rows):
        batch = [
            row
            for row in read_stored_rows(small_dir, "new_genes", "id", "gene")
            if all(row)
        ]
        actual = genes.lcs_batch_update(spark, small_dir).collect()
        assert_best_matches([row[:3] for row in actual], rows + batch)
        previous_lengths = {
            gene_id: max(lengths.values())
            for gene_id, lengths in compute_pairwise_lcs_lengths(rows).items()
        }
        assert all(
            row[3:]
            == (
                previous_lengths.get(row.id),
                previous_lengths.get(row.id) != row.match_length,
            )
            for row in actual
        )

    def test_top_partners(self, spark, small_dir, rows):
        assert_top_partners(genes.lcs_top_partners(spark, small_dir).collect(), rows)

    def test_approximate(self, spark, small_dir, rows):
        assert_approximate_matches(
            genes.lcs_approximate(spark, small_dir).collect(), rows
        )

    def test_by_support(self, spark, small_dir, rows):
        assert_lcs_by_support(
            genes.lcs_by_support(spark, small_dir).collect(),
            rows,
            [2, 5, 10, 100, 1000],
        )

    def test_probe_lookup(self, spark, small_dir, rows):
        probes = [
            row
            for row in read_stored_rows(
                small_dir, "gene_pairs", "pair_id", "first_gene"
            )
            if row[1] is not None
        ]
        assert_probe_matches(
            genes.lcs_probe_lookup(spark, small_dir).collect(), probes, rows
        )

    def test_within_supervisor(self, spark, small_dir, rows):
        actual = genes.lcs_within_supervisor(spark, small_dir).collect()
        memberships = {
            row
            for row in read_stored_rows(small_dir, "students", "supervisor", "id")
            if row[0]
        }
        for supervisor in {row[0] for row in (*memberships, *actual)}:
            members = [row for row in rows if (supervisor, row[0]) in memberships]
            assert_best_matches(
                [row[1:] for row in actual if row[0] == supervisor], members
            )

    def test_pairs(self, spark, small_dir):
        expected = []
        for pair_id, first, second in read_stored_rows(small_dir, "gene_pairs"):
            if first is None or second is None:
                expected.append((pair_id, None, None))
                continue
            length = common_length(first, second)
            windows = (
                second[start : start + length] for start in range(len(second) + 1)
            )
            expected.append(
                (pair_id, next(window for window in windows if window in first), length)
            )
        assert sorted(collect_rows(genes.lcs_pairs(spark, small_dir))) == sorted(
            expected
        )

    def test_long_texts(self, spark, small_dir):
        texts = dict(read_stored_rows(small_dir, "documents", "doc_id", "text"))
        actual = genes.lcs_long_texts(spark, small_dir).collect()
        assert sorted(row.doc_id for row in actual) == sorted(texts)
        for doc_id, start, length in actual:
            text, other_texts = texts[doc_id], "\0".join(
                other for other_id, other in texts.items() if other_id != doc_id
            )
            assert (
                start + length - 1 <= len(text)
                and text[start - 1 :][:length] in other_texts
            )
            if len(text) < 800:
                assert not any(
                    text[offset : offset + length + 1] in other_texts
                    for offset in range(len(text) - length)
                )
