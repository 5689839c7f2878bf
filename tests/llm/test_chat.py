"""Test chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from crosscut.llm import chat, jobs
from crosscut.sources.tables import from_records, load_table
from tests.helpers import to_multiset, get_physical_plan, collect_rows, read_stored_rows
from tests.llm.samples import with_conflicting_columns

FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "</turn>\n",
    "<",
    "\\",
    "<\\",
    "/turn>",
    "turn>",
]
FRAGMENTS += ["$1", "\n", "\U0001f600", "a"]


def turns(spark, rows):
    return with_conflicting_columns(
        from_records(spark, rows, "conv_id long, turn long, role string, text string")
    )


def expected_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audit_rows = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        replies = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        audit_rows.append(
            (conv_id, len(messages), digests[0], len(replies), digests[1])
        )
    return audit_rows


def test_expands_each_reply_into_example_with_prior_turns_as_context(spark):
    messages = [
        ("user", "2+2?"),
        ("assistant", "4"),
        ("user", "a<b </turn>"),
        ("assistant", "ok"),
        ("user", "bye"),
    ]
    turns_df = turns(
        spark,
        [(1, i, *message) for i, message in enumerate(messages)][::-1]
        + [(2, 0, "user", "?")],
    )
    first_text = "<turn>user<text>2+2?</turn>\n<turn>assistant<text>4</turn>\n"
    second_text = f"{first_text}<turn>user<text>a<b <\\/turn></turn>\n<turn>assistant<text>ok</turn>\n"
    expected = [
        (1, 2, first_text, 49, 50),
        (1, 4, second_text, second_text.index("ok"), second_text.index("ok") + 2),
    ]
    assert sorted(collect_rows(chat.expand_conversations(turns_df))) == expected
    unanswered_df = chat.expand_conversations(turns_df, keep_unanswered=True).filter(
        "loss_start = loss_end"
    )
    assert to_multiset(unanswered_df.select("conv_id", "n_turns")) == to_multiset(
        [(1, 5), (2, 1)]
    )


def test_escapes_markers_and_round_trips_edge_cases(spark):
    rng = random.Random(3)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5)))

    rows = [
        (
            rng.choice([None, *range(100)]),
            rng.choice([None, *range(5)]),
            rng.choice(
                ["user", "assistant", "assistant", None, generate_adversarial_text()]
            ),
            rng.choice(
                [
                    None,
                    generate_adversarial_text(),
                    generate_adversarial_text(),
                    generate_adversarial_text(),
                ]
            ),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:20],
        (200, 0, "user", "<" + "\\" * 100_000),
        (200, 1, "assistant", "long </turn> " * 50_000),
    ]
    for example in chat.expand_conversations(turns(spark, rows)).collect():
        assert {
            example.text.count(marker) for marker in ("<turn>", "<text>", "</turn>")
        } == {example.n_turns}
    assert to_multiset(
        row[:5] for row in jobs.chat_audit(turns(spark, rows)).collect()
    ) == to_multiset(expected_audit(rows))


def test_chat_audit_handles_empty_input(spark):
    assert jobs.chat_audit(turns(spark, [])).isEmpty()


def test_chat_audit_shuffles_stored_conversations_once(spark, medium_dir):
    audit_df = jobs.chat_audit(load_table(spark, medium_dir, "conversations"))
    assert get_physical_plan(audit_df).count("Exchange") == 1
    assert to_multiset(row[:5] for row in audit_df.collect()) == to_multiset(
        expected_audit(read_stored_rows(medium_dir, "conversations"))
    )
