"""Synthetic test documents: text in invented languages, plus edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.sources.tables import from_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

SYLLABLES = {
    "north": "bra kel stor vin holm gard fjel nes".split(),
    "south": "ia mo lu pe ña ció qui ze".split(),
    "east": "жи во ра ску ны де по ль".split(),
}

# Column names the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key place row_no text_hash digest length piece offset sequence_id ids fingerprint component_id kept score "
    "verdict host path rule block shard count payload page size turns written n_turns vector lang_pred _key_hash"
).split()


def generate_text(lang: str, num_words: int, seed: int) -> str:
    rng = random.Random(f"{lang}/{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "one",
        generate_text("north", 40_000, 0),
        "x" * 30_000,
        "\0 \U0001d6d9 e\u0301",
    ]
    rows = [(900 + i, text, "north") for i, text in enumerate(texts)]
    duplicate_row = (950, generate_text("south", 60, 950), "south")
    null_id_rows = [
        (None, generate_text("east", 60, 951), None),
        (None, duplicate_row[1], "south"),
        (None, None, None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (950, generate_text("south", 60, 952), None),
        *null_id_rows,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        from_records(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)
    )
