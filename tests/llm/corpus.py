"""Helpers for building small test documents. All texts are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.llm.tables import SCHEMAS
from stepflow.sources.tables import literal_table

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as by at".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  words",
    "no\xa0break\x1cstays\x85one word here",
    "𝒳 😀 İstanbul ΣΟΦΟΣ 漢字 \x00 end",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are stop words in ``lang``."""
    words = []
    for i in range(n_words):
        rare_word = "".join(rng.choices("aeinorstl", k=rng.randint(3, 8)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else rare_word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *dummy_columns: str
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    ``dummy_columns`` are filled with a placeholder value to test column name collisions.
    """
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    df = literal_table(spark, full_rows, SCHEMAS["documents"]).coalesce(3)
    return df.withColumns({name: F.lit("junk") for name in dummy_columns})


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
