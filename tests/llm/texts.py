"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and  doubled   spaces, then one more ",
    "line\n\nbreaks \n and\r\ntabs\t\tmixed \n \n",
    "no-break\xa0space \xa0 wide　 　 separator  unit\x1f \x1f next\x85  x",
    "ÉCOLE İstanbul ﬁne 漢字かな 🙂🙂 é nul\x00byte",
    "▁ own▁marker ▁▁ <s> </s> a<|endoftext|>b  <|endoftext|> it's 'll",
    "x" * 5_000,
]
_SYLLABLES = [
    onset + rime for onset in "bdfgklmnprstvz" for rime in ("a", "ei", "o", "ur")
]
_VOCABULARY = [a + b for a in _SYLLABLES for b in _SYLLABLES]


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, as the reference implementation of word splitting."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows with optional lang and source fields."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b c")))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a null-safe sort order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by ``repr`` so that any field may be null."""
    return sorted(rows, key=repr)
