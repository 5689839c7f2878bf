from hashlib import sha256

import pyarrow.parquet as pq

from crosscut.llm import jobs, jobs_sql
from crosscut.llm.exact_dedup import DigestIndex
from crosscut.llm.frames import select_unique_documents, text_hash
from crosscut.sources.tables import load_table, store_table
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    settings,
    write_tables,
)
from tests.llm.samples import documents, make_edge_case_documents


def delivery(spark, *rows):
    return documents(spark, [(*row, None) for row in rows])


def verdicts(result_df) -> dict:
    return to_multiset(result_df.select("doc_id", "keep_id", "group_size", "kept"))


def test_exact_duplicates_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, medium_dir), jobs_sql.EXACT_DUPLICATES, medium_dir
    )


def test_exact_duplicates_job_handles_edge_cases_and_ties(spark, tmp_path, small_dir):
    ties = [
        (3, "a b", None),
        (2, "a\x0bb", None),
        (1, "ab", None),
        (4, "a\xa0b", None),
        (5, "A b", None),
    ]
    data_dir = write_tables(
        tmp_path,
        small_dir,
        documents=[(*row, None, None) for row in make_edge_case_documents() + ties],
    )
    assert_matches_sql(
        jobs.exact_duplicates(spark, data_dir), jobs_sql.EXACT_DUPLICATES, data_dir
    )


def test_index_persists_across_sessions_and_batch_replay_is_idempotent(spark, tmp_path):
    index_dir = f"{tmp_path}/it's an index"
    first_result_df = DigestIndex(spark, index_dir, buckets=3).add(
        delivery(spark, (5, "old text"), (6, "other")), "monday"
    )
    new_session = spark.newSession()
    second_batch_df = delivery(
        new_session, (1, " old  text "), (5, "old text"), (7, "new"), (8, "n e w")
    )
    for _ in range(2):
        second_result_df = DigestIndex(new_session, index_dir).add(
            second_batch_df, "tuesday"
        )
        assert verdicts(second_result_df) == to_multiset(
            [(1, 5, 2, False), (5, 5, 2, False), (7, 8, 2, False), (8, 8, 2, True)]
        )
    assert verdicts(first_result_df) == to_multiset([(5, 5, 1, True), (6, 6, 1, True)])
    expected = [
        (b"oldtext", 5, "monday"),
        (b"other", 6, "monday"),
        (b"new", 8, "tuesday"),
    ]
    assert to_multiset(DigestIndex(new_session, index_dir).entries()) == to_multiset(
        (sha256(text).digest(), *rest) for text, *rest in expected
    )
    assert not new_session.catalog.listTables(pattern="crosscut*")


def test_index_buckets_are_sorted_and_not_shuffled_on_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=8)
    index.add(spark.range(500).selectExpr("id AS doc_id", "string(id) AS text"))
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("*/*.parquet")
    ]
    assert len(buckets) == 8 and all(digests == sorted(digests) for digests in buckets)
    unseen_df = index.unseen(
        spark.range(490, 510).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    )
    plan = get_physical_plan(unseen_df)
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
    assert unseen_df.count() == 10


def test_deduplicate_keeps_one_row_per_text_and_preserves_columns(spark, tmp_path):
    docs_df = delivery(
        spark,
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (3, " "),
        (None, "b"),
    )
    deduplicated_df = DigestIndex(spark, str(tmp_path)).deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a"), (1, "b"), (None, "c"), (3, " ")]
    assert to_multiset(deduplicated_df.select("doc_id", "text", "key")) == to_multiset(
        (*row, "mine") for row in expected
    )


def test_select_unique_documents_shuffles_texts_once(spark, tmp_path, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        docs_df = load_table(spark, small_dir, "documents")
        selected_keys_df = store_table(
            docs_df.select("doc_id", text_hash()), f"{tmp_path}/chosen"
        )
        assert (
            get_physical_plan(select_unique_documents(docs_df, selected_keys_df)).count(
                "Exchange"
            )
            == 2
        )


def test_add_handles_empty_input(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).add(delivery(spark)).isEmpty()


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), 2)
    rows = [(i, f"text {i}", None) for i in range(61)]
    for batch in (rows[:30], rows[20:60]):
        index.add(documents(spark, batch))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "new"), buckets=3)
    assert len(list((tmp_path / "new").rglob("*.parquet"))) == 3
    assert to_multiset(compacted_index.entries()) == to_multiset(index.entries())
    assert to_multiset(
        compacted_index.deduplicate(documents(spark, rows)).select("doc_id")
    ) == to_multiset([(60,)])
