"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.scratch import create_literal_df

_SYLLABLES = ("ba", "de", "ki", "lo", "mu", "ne", "pa", "ri", "so", "tu", "vé", "zü")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nÄ ä b  C\x00d 漢字 🙂\n",
    "x" * 300,
    "the the the the the the the",
]


def create_df(
    spark: SparkSession, rows, ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return create_literal_df(spark, list(rows), ddl).coalesce(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: Random, n_lines: int, words_per_line: int = 12) -> str:
    lines = (
        " ".join(random_words(rng, words_per_line)).capitalize() for _ in range(n_lines)
    )
    return ".\n".join(lines) + "."


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + n_deleted] = random_words(rng, n_inserted)
    return words


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
