"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosscut.llm import bpe, jobs, tokens
from crosscut.sources.tables import from_records
from tests.helpers import to_multiset, get_physical_plan, read_stored_rows
from tests.llm.samples import documents, make_edge_case_documents, generate_text

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'LL",
    "it",
    "Word",
    "ΟΔΟΣ",
    "İ",
]
FRAGMENTS += [
    "e\u0301",
    "\u0338",
    "É",
    "ß",
    "12",
    "½",
    "...",
    "<",
    "|",
    "<|endoftext|>",
    "<|startoftext|>",
    "日本",
    "😀",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tools(name: str):
    definition = tokens.read_tokenizer_definition(get_tokenizer_path(name))
    encoders = bpe.queue_encoder(definition), tokens.TextEncoder(definition)
    return Tokenizer.from_str(definition), encoders, bpe.Vocabulary(definition)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    reference_tokenizer, encoders, vocabulary = tools(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    for encoder in encoders:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected
    decoded = vocabulary.decode(pa.array([[5], *expected], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        reference_tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_matches_reference_on_latin_characters_and_stale_queue_entries(name):
    latin_texts = [
        f"{chr(code_point)}a a{chr(code_point)}" for code_point in range(0x250)
    ]
    assert_matches_reference_tokenizer(
        name, [*latin_texts, "a" * 20_001, "ab" * 5_000, "!" * 777]
    )


def test_full_word_cache_does_not_affect_results(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 8)
    assert_matches_reference_tokenizer(
        VOCABULARIES[0],
        [generate_text("south", 500, 1), generate_text("south", 500, 2)],
    )


def test_rejects_tokenizer_without_per_word_encoding():
    definition = json.loads(
        tokens.read_tokenizer_definition(get_tokenizer_path(VOCABULARIES[1]))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="word by word"):
        tokens.TextEncoder(json.dumps(definition))


def test_byte_level_round_trip_handles_edge_cases_without_shuffle(spark):
    rows = make_edge_case_documents()
    path = get_tokenizer_path(VOCABULARIES[1])
    result_df = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert to_multiset(result_df.select("doc_id", "decoded", "score")) == to_multiset(
        (doc_id, text or "", "mine") for doc_id, text, _ in rows
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        bpe.encode_and_decode(documents(spark, rows), path).collect()
        == result_df.collect()
    )
    assert bpe.encode_and_decode(documents(spark, [])).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = from_records(
        spark, [(None,), ([],), ([0, None, -4, 10**6, 1],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in bpe.decode(token_ids_df).collect()] == [
        "",
        "",
        '! "',
    ]


def test_token_round_trip_job_matches_reference(spark, small_dir, library_tokenizer):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert to_multiset(jobs.token_round_trip(spark, small_dir)) == to_multiset(expected)
