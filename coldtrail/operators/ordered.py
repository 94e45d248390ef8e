"""Running aggregates and as-of joins that stay parallel when the log is heavily skewed toward one partition.

A window over a whole log partition would sort it in a single task. Instead, positions are bucketed into chunks:
row-level windows only cover one chunk, and the aggregate over all preceding chunks is joined in from a table with
one pre-aggregated row per chunk.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.functions.sql import named_columns

CHUNK_BITS_SETTING = "spark.coldtrail.chunkBits"
DEFAULT_CHUNK_BITS = 14
MIN_CHUNK_BITS = 6

_BIN_BITS = range(0, 64, 4)


def chunk_id_expr(spark: SparkSession, position: str, bits: int | None = None) -> str:
    """Return SQL for the chunk ID of ``position``. Chunk size is ``2 ** bits``; ``bits`` defaults to the session config."""
    bits = bits or int(spark.conf.get(CHUNK_BITS_SETTING, str(DEFAULT_CHUNK_BITS)))
    if bits < MIN_CHUNK_BITS:
        raise ValueError(f"{CHUNK_BITS_SETTING} must be at least {MIN_CHUNK_BITS}")
    return f"shiftright(bigint({position}), {bits})"


class Measure(NamedTuple):
    """An aggregate that ignores nulls and can be computed by merging two partial results."""

    value: str
    over_rows: str
    per_chunk: str
    combined: str


def greatest(value: str) -> Measure:
    return Measure(value, "max({})", f"max({value})", "greatest({earlier}, {later})")


def least(value: str) -> Measure:
    return Measure(value, "min({})", f"min({value})", "least({earlier}, {later})")


def sum_measure(value: str) -> Measure:
    return Measure(
        value,
        "sum({})",
        f"sum({value})",
        "coalesce({earlier}, 0) + coalesce({later}, 0)",
    )


def last_non_null_measure(value: str) -> Measure:
    """Return a measure for the last non-null value. At most one row per position may be non-null."""
    per_chunk = f"max_by({value}, if({value} IS NULL, NULL, _position))"
    return Measure(value, "last({}, true)", per_chunk, "coalesce({later}, {earlier})")


def _build_over_clause(
    keys: Sequence[str], order_by: Sequence[str], inclusive: bool = False
) -> str:
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
    return (
        f" OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    *,
    ties: Sequence[str] = (),
    inclusive: bool = False,
    chunk_bits: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows with the same keys in ``position`` order.

    ``position`` is an integer expression; pass ``~position`` for descending order. ``ties`` lists the tie-breakers
    for rows at the same position, and ``inclusive`` includes the current row. Keys and positions must not be null.
    """
    chunk_keys = [*keys, "_chunk"]
    chunk_id = chunk_id_expr(rows.sparkSession, position, chunk_bits)
    # Apply the null filter implied by the join below up front, so both branches match and reuse upstream shuffles.
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in chunk_keys)
    chunked_df = rows.select(
        "*", *named_columns(_position=position, _chunk=chunk_id)
    ).where(keys_not_null)
    chunk_window = _build_over_clause(keys, ["_chunk"])
    row_window = _build_over_clause(chunk_keys, ["_position", *ties], inclusive)

    chunk_aggs = {}
    prefix_aggs = {}
    local_aggs = {}
    merged_aggs = {}
    for name, measure in measures.items():
        chunk_aggs[f"_all_{name}"] = measure.per_chunk
        prefix_aggs[f"_before_{name}"] = (
            measure.over_rows.format(f"_all_{name}") + chunk_window
        )
        local_aggs[f"_inside_{name}"] = (
            measure.over_rows.format(measure.value) + row_window
        )
        merged_aggs[name] = measure.combined.format(
            earlier=f"_before_{name}", later=f"_inside_{name}"
        )

    prefix_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*named_columns(**chunk_aggs))
        .select(*chunk_keys, *named_columns(**prefix_aggs))
    )
    joined_df = chunked_df.select("*", *named_columns(**local_aggs)).join(
        prefix_df, chunk_keys, "left"
    )
    return joined_df.select(*rows.columns, *named_columns(**merged_aggs))


def as_of_join(
    left_df: DataFrame,
    left_position: str,
    right_df: DataFrame,
    right_position: str,
    keys: Sequence[str],
    chunk_bits: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """For each left row, aggregate the measures over the right rows with the same keys at or before its position.

    The two sides are unioned and sorted instead of joined, so the cost scales with the sum of their sizes rather
    than the product. Apart from the keys, the two sides must not share column names.
    """
    union_df = left_df.select(
        "*", *named_columns(_at=left_position, _is_probe="true")
    ).unionByName(
        right_df.select("*", *named_columns(_at=right_position, _is_probe="false")),
        allowMissingColumns=True,
    )
    aggregated_df = with_running_aggregates(
        union_df, keys, "_at", ties=["_is_probe"], chunk_bits=chunk_bits, **measures
    )
    return aggregated_df.where("_is_probe").select(*left_df.columns, *measures)


def explode_ranges_by_chunk(
    points: DataFrame,
    position: str,
    ranges: DataFrame,
    range_start: str,
    range_end: str,
    keys: Sequence[str],
) -> DataFrame:
    """Explode each range into one row per overlapping ``_chunk`` that contains at least one point.

    A range can be arbitrarily wide, so its chunks are not enumerated. Each range is assigned the smallest bin size
    at which it spans only a few bins, then equi-joined to the non-empty chunks on those bins.
    """
    spark = points.sparkSession
    start_chunk = chunk_id_expr(spark, range_start)
    end_chunk = chunk_id_expr(spark, range_end)
    bin_bits = f"4 * (length(hex({end_chunk} - {start_chunk})) - 1)"
    binned_ranges = (
        ranges.where(f"{range_start} <= {range_end}")
        .select("*", *named_columns(_bits=bin_bits))
        .select(
            "*",
            *named_columns(
                _bin=f"explode(sequence(shiftright({start_chunk}, _bits), shiftright({end_chunk}, _bits)))"
            ),
        )
    )
    binned_chunks = (
        points.select(*keys, *named_columns(_chunk=chunk_id_expr(spark, position)))
        .distinct()
        .select("*", F.explode(F.lit(list(_BIN_BITS))).alias("_bits"))
        .select("*", *named_columns(_bin="shiftright(_chunk, _bits)"))
    )
    joined_df = binned_chunks.join(binned_ranges, [*keys, "_bits", "_bin"])
    return joined_df.where(f"_chunk BETWEEN {start_chunk} AND {end_chunk}").select(
        "_chunk", *ranges.columns
    )


def join_ranges(
    points: DataFrame,
    position: str,
    chunked_ranges: DataFrame,
    range_start: str,
    range_end: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each point to the ranges that contain it, using ``_chunk`` as an extra join key to limit comparisons."""
    chunked_points = points.select(
        "*", *named_columns(_chunk=chunk_id_expr(points.sparkSession, position))
    )
    joined_df = chunked_points.join(chunked_ranges, [*keys, "_chunk"])
    return joined_df.where(f"{position} BETWEEN {range_start} AND {range_end}").drop(
        "_chunk"
    )
