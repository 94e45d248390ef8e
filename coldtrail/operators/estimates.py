"""Estimates for planning an offload: lateness, key skew, archive size, run time and growth."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from coldtrail.functions.binary import lower_hex
from coldtrail.functions.records import data_bytes
from coldtrail.functions.sql import named_columns
from coldtrail.functions.times import DAY_MS
from coldtrail.operators.archiving import OBJECT, pack_objects, plan_objects
from coldtrail.operators.log_profile import (
    select_distinct_records,
    count_records_by_key,
    with_lateness,
)
from coldtrail.policy import Policy
from coldtrail.sources.tables import PARTITION
from coldtrail.workspace import materialize

QUANTILE_ACCURACY = 10_000
SAMPLED_OBJECTS = 256
HISTORY_DAYS = 365


def lateness_quantiles(log: DataFrame) -> DataFrame:
    """Compute approximate lateness quantiles per topic, using mergeable sketches to avoid a sort."""
    quantiles = (
        f"percentile_approx(lateness_ms, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    late_records = with_lateness(select_distinct_records(log, "timestamp_ms")).where(
        "lateness_ms > 0"
    )
    return late_records.groupBy("topic").agg(
        *named_columns(
            late_records="count(*)",
            p50_ms=f"{quantiles}[0]",
            p90_ms=f"{quantiles}[1]",
            p99_ms=f"{quantiles}[2]",
            max_ms="max(lateness_ms)",
        )
    )


def compute_key_skew(log: DataFrame) -> DataFrame:
    """Compute each partition's distinct key count and hottest key.

    Deduplication already requires one shuffle of narrow rows, and counting per key costs no more, so the results
    are exact rather than approximate.
    """
    aggregations = named_columns(
        keyed_records="sum(records)",
        distinct_keys="count(*)",
        top_key_hex=lower_hex("min(struct(-records, record_key)).record_key"),
        top_key_records="max(records)",
    )
    return (
        count_records_by_key(log.where("record_key IS NOT NULL"))
        .groupBy(*PARTITION)
        .agg(*aggregations)
    )


def estimate_archive_size(
    records: DataFrame, sampled_objects: int = SAMPLED_OBJECTS
) -> DataFrame:
    """Estimate each topic's archive size by compressing about ``sampled_objects`` of its objects.

    Whole objects are sampled because the compression ratio depends on object size. Sampling probability is
    proportional to size, so a few very large records are neither missed nor overweighted. Topics with few objects
    are compressed in full, and each topic's largest object is always included, so no sample is empty.
    """
    plan = materialize(plan_objects(records))
    objects = plan.groupBy(*OBJECT).agg(
        *named_columns(object_records="sum(records)", size="sum(payload_bytes)")
    )
    size_sort_key = "struct(size, partition_no, object_no)"
    topic_totals = objects.groupBy("topic").agg(
        *named_columns(
            records="sum(object_records)",
            objects="count(*)",
            payload_bytes="sum(size)",
            largest=f"max({size_sort_key})",
        )
    )
    always_sampled = f"objects <= {sampled_objects} OR {size_sort_key} = largest"
    probability = (
        f"if({always_sampled}, 1, least(1, {sampled_objects} * (size / payload_bytes)))"
    )
    uniform_hash = f"pmod(xxhash64(topic, partition_no, object_no), {2**32}) / {2**32}"
    sample = materialize(
        objects.join(topic_totals, "topic")
        .select("*", *named_columns(chance=probability))
        .where(f"{uniform_hash} < chance")
    )

    packed = pack_objects(records, plan.join(sample, OBJECT, "left_semi"), folder=None)
    stored_bytes = "bigint(round(payload_bytes * sum(compressed_size / chance) / sum(size / chance)))"
    aggregations = named_columns(
        stored_bytes=stored_bytes,
        compression_ratio=f"payload_bytes / {stored_bytes}",
        sampled_records="sum(record_count)",
    )
    return (
        packed.join(sample, OBJECT)
        .groupBy("topic", "records", "objects", "payload_bytes")
        .agg(*aggregations)
    )


@dataclass(frozen=True)
class DurationModel:
    """``ln(seconds) = intercept + per_ln_bytes * ln(uncompressed_bytes) + per_ln_objects * ln(objects)``."""

    intercept: float
    per_ln_bytes: float
    per_ln_objects: float


def fit_duration_model(backups: DataFrame) -> DurationModel | None:
    """Fit a least-squares model to the measured backups, computing means and covariances in a single pass."""
    terms = ["ln(uncompressed_bytes)", "ln(objects)", "ln(elapsed_seconds)"]
    moments = named_columns(
        means=f"array({', '.join(f'avg({term})' for term in terms)})",
        covariances=f"array({', '.join(f'covar_pop({a}, {b})' for a in terms[:2] for b in terms)})",
    )
    means, covariances = backups.where("elapsed_seconds > 0").agg(*moments).first()
    if means[0] is None:
        return None
    normal_equations = np.reshape(covariances, (2, 3))
    slopes = np.linalg.lstsq(
        normal_equations[:, :2], normal_equations[:, 2], rcond=1e-12
    )[0]
    return DurationModel(float(means[2] - slopes @ means[:2]), *slopes.tolist())


def predict_durations(backups: DataFrame, model: DurationModel | None) -> DataFrame:
    """Add ``predicted_seconds`` from ``uncompressed_bytes`` and ``objects``, or null if there is no model."""
    ln_seconds = "double(NULL)"
    if model:
        slope_terms = f"{model.per_ln_bytes}D * ln(uncompressed_bytes) + {model.per_ln_objects}D * ln(objects)"
        ln_seconds = f"{model.intercept}D + {slope_terms}"
    return backups.select("*", *named_columns(predicted_seconds=f"exp({ln_seconds})"))


def forecast_growth(log: DataFrame, policy: Policy) -> DataFrame:
    """Fit a linear trend to each topic's daily volume over the last year and forecast the next retention period.

    Days without records count as 0, so each topic's daily volumes are collected into one map of at most a year.
    """
    end_ms = policy.now_ms // DAY_MS * DAY_MS
    start_ms = end_ms - HISTORY_DAYS * DAY_MS
    mean_day = (HISTORY_DAYS - 1) / 2
    day_sum_of_squares = HISTORY_DAYS * (HISTORY_DAYS**2 - 1) / 12
    history = log.where(f"timestamp_ms >= {start_ms} AND timestamp_ms < {end_ms}")
    trend_aggregations = named_columns(
        history_bytes="sum(volume)",
        slope_bytes_per_day=f"sum((day_no - {mean_day}D) * volume) / {day_sum_of_squares}D",
        volumes="map_from_entries(collect_list(struct(day_no, volume)))",
    )

    def sum_over_days(first_day: int, num_days: int, term: str) -> str:
        return f"aggregate(sequence({first_day}, {first_day + num_days - 1}), 0D, (so_far, day_no) -> so_far + {term})"

    trend = f"(history_bytes / {HISTORY_DAYS} + slope_bytes_per_day * (day_no - {mean_day}D))"
    squared_error = sum_over_days(
        0, HISTORY_DAYS, f"pow(coalesce(volumes[day_no], 0) - {trend}, 2)"
    )
    forecast_columns = named_columns(
        forecast_bytes=sum_over_days(
            HISTORY_DAYS, policy.retention_days, f"greatest({trend}, 0)"
        ),
        rmse_bytes=f"sqrt({squared_error} / {HISTORY_DAYS})",
    )
    return (
        select_distinct_records(
            history,
            day_no=f"int((timestamp_ms - {start_ms}) div {DAY_MS})",
            size=data_bytes(),
        )
        .groupBy("topic", "day_no")
        .agg(*named_columns(volume="sum(size)"))
        .groupBy("topic")
        .agg(*trend_aggregations)
        .select("topic", "history_bytes", "slope_bytes_per_day", *forecast_columns)
    )
