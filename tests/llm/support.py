"""Helpers for building small test corpora. All text is synthetic."""

import random

from scrubline.sources.literals import create_literal_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally. Input columns with these names must be preserved.
CLASHING_COLUMNS = (
    "id",
    "key",
    "Fact",
    "row",
    "text_hash",
    "bytes",
    "start",
    "count",
    "number",
    "a.b c",
)
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "ta", "ße", "ño", "é", "zu", "wa", "shi")


def random_words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, num_words):
    return " ".join(random_words(random.Random(seed), num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(random_words(rng, 2))
    return " ".join(words)


def create_docs_df(spark, rows):
    return create_literal_df(spark, list(rows), DOCS_SCHEMA)


def with_clashing_columns(df, *extra_columns):
    """Add ``CLASHING_COLUMNS`` and ``extra_columns`` to ``df``, each filled with its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def check_passthrough_columns(rows):
    """Assert that the clashing columns are unchanged, and return the rows."""
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows
