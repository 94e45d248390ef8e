"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "aa": "ka lo mi ra te su no vi pe da".split(),
    "bb": "schw ung ert ich pfa zorn heit keln ütz ang".split(),
    "cc": "éau oux què lle ain çon ier eur gne ois".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc edition key found row part word n label weight fingerprint root spans cut strength host path
    possible entry canonical_url bloom_block id vector shard count""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate random words of one to four syllables, so that short words are frequent and long ones rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text) if lower else text,
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    rng = random.Random(99)
    duplicate_row = (9005, generate_text(rng, 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, "12 34 !!! \x00   \U0001f642"),
        (9004, generate_text(rng, long_text_words)),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 60)),
        (9006, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (-7, "Ünï CÖDE ß " + "x" * 5000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *(F.lit(name).alias(name) for name in [*names, "a.b"]))


def results(input_df: DataFrame, output_df: DataFrame, output_col: str) -> list:
    """Assert that ``output_df`` is ``input_df`` with ``output_col`` appended, and return its rows."""
    assert output_df.columns == [*input_df.columns, output_col]
    rows = output_df.collect()
    assert sorted(repr(row[:-1]) for row in rows) == sorted(
        repr(row[:]) for row in input_df.collect()
    )
    return rows
