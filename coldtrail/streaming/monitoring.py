"""Streaming monitors for a live log: daily statistics, late records and backup lag."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldtrail.functions.binary import byte_length
from coldtrail.functions.sql import named_columns
from coldtrail.operators.digests import PARTITION_DAY, with_day
from coldtrail.operators.log_profile import with_lateness
from coldtrail.operators.manifest_checks import compute_partition_totals
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, RECORD_KEYS
from coldtrail.sources.versions import VersionedStore
from coldtrail.streaming.deliveries import deduplicate_deliveries
from coldtrail.streaming.runner import results, start, merge_with_stored_totals
from coldtrail.workspace import broadcast_if_small

# Daily metric name -> (aggregate function, input expression).
_DAILY_METRICS = {
    "records": ("sum", "1L"),
    "min_ts": ("min", "timestamp_ms"),
    "max_ts": ("max", "timestamp_ms"),
    "first_offset": ("min", "record_offset"),
    "last_offset": ("max", "record_offset"),
    "value_bytes": ("sum", "value_bytes"),
}
_DAILY_AGGREGATES = {
    name: f"{function}({column})" for name, (function, column) in _DAILY_METRICS.items()
}

_HORIZON_COLUMNS = ["archived_to", "predicted_log_start"]
_IS_UNARCHIVED = "(record_offset <= archived_to) IS NOT TRUE"
# Partition lag metric name -> (aggregate function, per-record expression).
_LAG_METRICS = {
    "lag_records": ("sum", "1L"),
    "oldest_lag_ts": ("min", "timestamp_ms"),
    "at_risk_records": ("sum", "if(record_offset < predicted_log_start, 1L, 0L)"),
}
_ALERT_STATUS_EXPR = "CASE WHEN at_risk_records > 0 THEN 'behind_retention' WHEN lag_records > 0 THEN 'lagging' ELSE 'ok' END"
_RECORD_TIMESTAMP_SCHEMA = (
    "topic STRING, partition_no INT, record_offset BIGINT, timestamp_ms BIGINT"
)
_ALERT_SCHEMA = """
    topic STRING, partition_no INT, newest_offset BIGINT, archived_to BIGINT, predicted_log_start BIGINT,
    lag_records BIGINT, oldest_lag_ts BIGINT, at_risk_records BIGINT, alert STRING"""


def _select_record_sizes(log: DataFrame) -> DataFrame:
    return log.select(
        *RECORD_KEYS,
        "timestamp_ms",
        *named_columns(value_bytes=byte_length("record_value")),
    )


def track_daily_stats(
    log: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table behind :func:`read_daily_stats`. A record updates its day no matter how late it arrives."""

    def aggregate_by_day(batch: DataFrame) -> DataFrame:
        return (
            with_day(batch)
            .groupBy(*PARTITION_DAY)
            .agg(*named_columns(**_DAILY_AGGREGATES))
        )

    def upsert(daily_stats: DataFrame, batch_id: int) -> None:
        agg_functions = {
            name: function for name, (function, _) in _DAILY_METRICS.items()
        }
        results(out).upsert(
            "days",
            merge_with_stored_totals(
                daily_stats, out, "days", PARTITION_DAY, **agg_functions
            ),
            PARTITION_DAY,
            batch_id,
        )

    return start(
        deduplicate_deliveries(_select_record_sizes(log), PARTITION, "record_offset"),
        out,
        upsert,
        interval,
        aggregate_by_day,
    )


def read_daily_stats(out: Folder) -> DataFrame:
    return results(out).read_by_key("days", PARTITION_DAY)


def track_late_records(
    log: DataFrame, out: Folder, policy: Policy, interval: str | None = None
) -> StreamingQuery:
    """Append to :func:`late_records`. Each partition's offsets should increase across batches, apart from duplicates.

    The state is one row per partition, holding its maximum offset and timestamp. Prepending that row to the next
    batch seeds the same chunked computation that the batch jobs use. Lateness cannot be computed for a new record
    below that offset; it goes to :func:`read_out_of_order_records` and counts towards the maximum timestamp from then on.
    """

    def append_batch(records: DataFrame, batch_id: int) -> None:
        state = (
            previous_version.read("clocks")
            if (previous_version := results(out).latest())
            else records.limit(0)
        )
        max_offsets = broadcast_if_small(
            state.select(*PARTITION, *named_columns(read_to="record_offset"))
        )
        joined = records.join(max_offsets, PARTITION, "left")
        out_of_order = joined.where("record_offset <= read_to")
        in_order = joined.where("(record_offset <= read_to) IS NOT TRUE").drop(
            "read_to"
        )
        seeded = _get_partition_maxima(
            state.unionByName(out_of_order.drop("read_to"))
        ).unionByName(in_order)
        late = with_lateness(seeded).where("lateness_ms > 0")
        late = late.select(
            "*", *named_columns(beyond_pad=f"lateness_ms > {policy.lateness_ms}")
        )
        results(out).append(
            {"late_records": late, "out_of_order": out_of_order},
            batch_id,
            clocks=_get_partition_maxima(seeded),
        )

    timestamps = deduplicate_deliveries(
        log.select(*RECORD_KEYS, "timestamp_ms"), PARTITION, "record_offset"
    )
    return start(timestamps, out, append_batch, interval)


def _get_partition_maxima(records: DataFrame) -> DataFrame:
    return records.groupBy(*PARTITION).agg(
        *named_columns(
            record_offset="max(record_offset)", timestamp_ms="max(timestamp_ms)"
        )
    )


def late_records(out: Folder) -> DataFrame:
    return results(out).read("late_records")


def read_out_of_order_records(out: Folder) -> DataFrame:
    """Return records that first arrived after a higher offset (``read_to``) had been read from their partition."""
    return results(out).read("out_of_order")


def publish_horizons(archive: Archive, predictions: DataFrame, out: Folder) -> None:
    """Publish each partition's horizons: its ``archived_to`` and ``predicted_log_start`` offsets.

    Call this again whenever the backup or the prediction changes. It is safe to call while lag tracking is running.
    """
    archived_offsets = compute_partition_totals(archive.partitions).select(
        *PARTITION, "archived_to"
    )
    with VersionedStore(out / "horizons").publish() as version:
        version.write(
            "horizons",
            archived_offsets.join(
                predictions.select(*PARTITION, "predicted_log_start"), PARTITION, "full"
            ),
        )


def _update_alerts(records: DataFrame, batch_id: int | None, out: Folder) -> None:
    """Add new records to the lag metrics. Earlier unarchived records are recounted only where a horizon changed."""
    store = results(out)
    horizons = broadcast_if_small(VersionedStore(out / "horizons").read("horizons"))

    def filter_unarchived(timestamps: DataFrame) -> DataFrame:
        return (
            timestamps.join(horizons, PARTITION, "left")
            .where(_IS_UNARCHIVED)
            .select(*records.columns)
        )

    alerts = store.read_latest("alerts", _ALERT_SCHEMA)
    previous = alerts.withColumnsRenamed(
        {name: f"old_{name}" for name in _HORIZON_COLUMNS}
    ).join(horizons, PARTITION, "left")
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in _HORIZON_COLUMNS)
    changed_partitions = broadcast_if_small(
        previous.where(f"NOT ({is_unchanged})").select(*PARTITION)
    )
    candidates = records.unionByName(
        store.read("unarchived", _RECORD_TIMESTAMP_SCHEMA).join(
            changed_partitions, PARTITION, "left_semi"
        )
    )
    metric_inputs = named_columns(
        **{name: expr for name, (_, expr) in _LAG_METRICS.items()}
    )
    partials = [
        candidates.join(horizons, PARTITION, "left")
        .where(_IS_UNARCHIVED)
        .select(*PARTITION, *metric_inputs),
        previous.where(is_unchanged).select(*PARTITION, *_LAG_METRICS),
        alerts.select(*PARTITION, "newest_offset").union(records.select(*RECORD_KEYS)),
    ]
    lag_exprs = {
        name: f"{function}({name})" for name, (function, _) in _LAG_METRICS.items()
    }
    aggregates = named_columns(newest_offset="max(newest_offset)", **lag_exprs)
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partials)
        .groupBy(*PARTITION)
        .agg(*aggregates)
    )
    partition_lag = totals.fillna(0, ["lag_records", "at_risk_records"]).join(
        horizons, PARTITION, "left"
    )
    alerts = partition_lag.select("*", *named_columns(alert=_ALERT_STATUS_EXPR)).select(
        *alerts.columns
    )
    store.append(
        {"unarchived": filter_unarchived(records)},
        batch_id,
        {"unarchived": filter_unarchived},
        alerts=alerts,
    )


def track_backup_lag(
    log: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table behind :func:`read_lag_alerts`. Each batch rereads what :func:`publish_horizons` wrote to ``out``.

    Records are no longer tracked once archived, so detecting data loss in the backup is left to verification.
    """
    records = deduplicate_deliveries(
        log.select(*RECORD_KEYS, "timestamp_ms"), PARTITION, "record_offset"
    )
    return start(records, out, partial(_update_alerts, out=out), interval)


def refresh_lag_alerts(out: Folder) -> None:
    """Apply the latest horizons without waiting for new records. Must not run concurrently with lag tracking."""
    _update_alerts(
        results(out).read("unarchived", _RECORD_TIMESTAMP_SCHEMA).limit(0),
        results(out).last_batch_id(),
        out,
    )


def read_lag_alerts(out: Folder) -> DataFrame:
    return results(out).read_latest("alerts", _ALERT_SCHEMA)
