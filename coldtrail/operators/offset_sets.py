"""Exact offset sets, stored as bitmaps of 64-bit words.

Setting a bit is idempotent, so map-side aggregation deduplicates offsets, and a dense log shuffles only
one row per 64 records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns
from coldtrail.operators.ordered import (
    as_of_join,
    greatest,
    last_non_null_measure,
    sum_measure,
)

#: The lowest offset that a bitmap row can represent.
WORD_START = "shiftleft(word, 6)"


def offset_bitmask(offset: str) -> str:
    """Return a SQL expression for the bitmask of ``offset`` within its word."""
    return f"shiftleft(1L, int({offset} & 63))"


def offset_set(
    rows: DataFrame,
    keys: Sequence[str],
    offset: str = "record_offset",
    **aggregates: str,
) -> DataFrame:
    """Aggregate offsets into a ``bits`` bitmap per key and ``word``, along with any additional ``aggregates``."""
    agg_cols = named_columns(bits=f"bit_or({offset_bitmask(offset)})", **aggregates)
    return rows.groupBy(*keys, *named_columns(word=f"shiftright({offset}, 6)")).agg(
        *agg_cols
    )


def merged(bitmaps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union offset sets grouped at a finer granularity into one set per ``keys``."""
    return (
        bitmaps_df.where("word IS NOT NULL")
        .groupBy(*keys, "word")
        .agg(*named_columns(bits="bit_or(bits)"))
    )


def members(bitmaps_df: DataFrame, output_col: str) -> DataFrame:
    """Explode offset sets to one row per offset, with the offset in ``output_col``."""
    offsets_expr = f"explode(transform(filter(sequence(0, 63), bit -> bit_get(bits, bit) = 1), bit -> {WORD_START} + bit))"
    return bitmaps_df.where("bits != 0").select(
        *bitmaps_df.drop("word", "bits").columns,
        *named_columns(**{output_col: offsets_expr}),
    )


def count_offsets_from(
    offset: str, word_col: str = "word", bits_col: str = "bits"
) -> str:
    """Return a SQL expression that counts the offsets in one word at or above ``offset``."""
    return f"""CASE
        WHEN {word_col} > shiftright({offset}, 6) THEN bit_count({bits_col})
        WHEN {word_col} = shiftright({offset}, 6) THEN bit_count(shiftrightunsigned({bits_col}, int({offset} & 63)))
        ELSE 0 END"""


def count_below(
    lookups_df: DataFrame,
    offset: str,
    bitmaps_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to each lookup row, counting the offsets below ``offset`` in its key's offset set."""
    measures = {
        "_upto": sum_measure("bit_count(bits)"),
        "_word": greatest("word"),
        "_bits": last_non_null_measure("bits"),
    }
    joined_df = as_of_join(
        lookups_df, f"shiftright({offset}, 6)", bitmaps_df, "word", keys, **measures
    )
    return joined_df.select(
        *lookups_df.columns,
        *named_columns(
            **{output_col: f"_upto - {count_offsets_from(offset, '_word', '_bits')}"}
        ),
    )
