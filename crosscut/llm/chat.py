r"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

A turn is formatted as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text contains one of these
three markers, it is escaped with a backslash after its ``<``; already escaped markers get one more backslash. This
prevents turn injection, is reversible, and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscut.llm.frames import text_or_empty

ASSISTANT = "assistant"
TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(\\*(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def expand_conversations(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one training example per assistant turn.

    The output schema is ``(conv_id, n_turns, text, loss_start, loss_end)``. ``text`` contains the first ``n_turns``
    turns and ends with the reply. The loss mask covers only the reply text: the zero-based code point range
    ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that does not end with a reply also yields
    an example with all its turns and an empty loss mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text;
    duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output. Nothing is truncated, so each conversation, like its last
    example, must fit in a single column value.
    """
    turn = F.struct(
        F.isnull("turn").alias("unplaced"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    prefixes = conversations.withColumn(
        "written", F.transform("turns", _format_turn)
    ).select("conv_id", "written", F.posexplode("turns").alias("earlier", "last"))
    n_turns = F.col("earlier") + 1
    is_reply = F.col("last.role") == ASSISTANT
    examples = prefixes.filter(
        is_reply | (F.lit(keep_unanswered) & (n_turns == F.size("written")))
    ).select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        F.array_join(F.slice("written", 1, n_turns), "").alias("text"),
        F.when(is_reply, F.length(escape(F.col("last.text"))))
        .otherwise(0)
        .alias("trainable"),
    )
    loss_end = F.length("text").cast("long") - len(TURN_END)
    return examples.withColumns(
        {"loss_start": loss_end - F.col("trainable"), "loss_end": loss_end}
    ).drop("trainable")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of unescaped ``(role, text)`` turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(
            F.substr(formatted_turn, F.lit(len(TURN_START) + 1)), TEXT_START, 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted ``examples`` as a trainer would and compute audit metrics per conversation.

    ``n_turns`` and ``turns_sha256`` cover the turns of the longest example, each serialized as role, newline, text,
    newline. ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples, in order. Both can be
    reconciled with the source. ``formatted_chars`` and ``n_examples`` measure the total output size.
    """
    turns = parse_turns(F.col("longest"))
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    return (
        examples.withColumn("target", extract_trainable_text())
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "loss_end").alias("longest"),
            F.expr("listagg(target) WITHIN GROUP (ORDER BY loss_end)").alias("targets"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .withColumn("turns", turns)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(transcript, 256).alias("turns_sha256"),
            F.length("targets").cast("long").alias("loss_chars"),
            F.sha2("targets", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        escape(turn.role),
        F.lit(TEXT_START),
        escape(turn.text),
        F.lit(TURN_END),
    )
