"""Reference model for cost, size and duration estimates."""

import math
import re
from collections import Counter
from decimal import Decimal

import numpy as np

from tests.model.archives import compression_ratio
from tests.model.backups import snapshot_backup
from tests.model.estate import DAY, group_by, ms, parsed, size
from tests.model.source import compute_lateness

REQUEST_CLASSES = {
    "write": "putobject putobjectpart newmultipartupload completemultipartupload copyobject copyobjectpart "
    "putobjectretention putobjecttagging",
    "list": "listobjectsv1 listobjectsv2 listobjectversions listbuckets listmultipartuploads",
    "read": "getobject headobject getobjectattributes getobjectretention headbucket getbucketlocation",
}
BILLING_METERS = (
    "Data Stored",
    "List and Create",
    "Write Operations",
    "Read Operations",
    "Data Retrieval",
)
STORAGE_TIERS = {"hot": 0, "cool": 1, "cold": 3, "archive": 6}


def counters(dump):
    counts = Counter()
    for line in map(str.rstrip, dump.split("\n")):
        api = dict(re.findall(r'(\w+)="([^"]*)"', line)).get("api")
        if api and line.startswith("store_requests_total{"):
            counts[api] += int(Decimal(line.rpartition(" ")[2]))
    return counts


def request_count_diff(estate):
    for backup_id, backup in estate.working.items():
        dumps = [
            estate.evidence.get((backup.run_id, f"requests/{stage}/{backup_id}.txt"))
            for stage in ("before", "after")
        ]
        if None not in dumps:
            before, after = map(counters, dumps)
            for api in {*before, *after}:
                request_class = next(
                    (
                        name
                        for name, apis in REQUEST_CLASSES.items()
                        if api in apis.split()
                    ),
                    "other",
                )
                if after[api] != before[api]:
                    yield backup_id, api, before[api], after[api], after[api] - before[
                        api
                    ], request_class


def count_requests_by_class(estate):
    return {
        backup_id: [
            sum(row[4] for row in rows if row[5] == request_class)
            for request_class in (*REQUEST_CLASSES, "other")
        ]
        for backup_id, rows in group_by(
            request_count_diff(estate), lambda row: row[0]
        ).items()
        if estate.working[backup_id].entries
    }


def segment_size_comparison(estate):
    requests_by_backup = count_requests_by_class(estate)
    for backup_id, request_counts in requests_by_backup.items():
        backup = estate.working[backup_id]
        object_count, main_writes = (
            len(backup.entries),
            backup.topic in estate.main
            and requests_by_backup.get(backup.topic, [0])[0],
        )
        yield (
            *(
                backup_id,
                backup.topic,
                backup.segment_max_bytes,
                object_count,
                backup.total("uncompressed_size") / object_count,
                *request_counts,
            ),
            *(count / object_count for count in request_counts[:3]),
            request_counts[0] / main_writes if main_writes else None,
        )


def price_table(estate):
    for region, pages in group_by(
        estate.rows("price_pages"), lambda page: page["region_name"]
    ).items():
        prices = {}
        for page in pages:
            for position, item in enumerate(
                (parsed(page["body"]) or {}).get("Items") or []
            ):
                sku, meter = item["skuName"], item["meterName"]
                if (
                    sku.endswith(" LRS")
                    and "Priority" not in meter
                    and item["tierMinimumUnits"] == 0
                ):
                    key = sku.split()[0].lower(), next(
                        (label for label in BILLING_METERS if label in meter), None
                    )
                    prices.setdefault(key, []).append(
                        (page["page_no"], position, float(item["retailPrice"]))
                    )
        for tier in STORAGE_TIERS:
            storage, listing, write, read, retrieval = (
                max(prices.get((tier, label), [[None]]))[-1] for label in BILLING_METERS
            )
            listing = write if listing is None and tier == "hot" else listing
            yield region, tier, storage, listing, write, read, retrieval or 0.0, None not in (
                storage,
                write,
                read,
            )


def cost_model(estate):
    prices_by_tier = {
        row[1]: row[2:7]
        for row in price_table(estate)
        if row[0] == "north-1" and row[-1]
    }
    for backup_id, request_counts in (
        count_requests_by_class(estate).items() if len(prices_by_tier) == 4 else ()
    ):
        backup = estate.working[backup_id]
        for terabytes in (1, 10, 50) if compression_ratio(backup) > 0 else ():
            scale = terabytes * 1e12 / backup.total("uncompressed_size")
            object_count = scale * len(backup.entries)
            stored_gib = terabytes * 1e12 / compression_ratio(backup) / 2**30
            _, hot_list, hot_write, hot_read, _ = prices_by_tier["hot"]
            initial_cost = (
                scale
                * math.sumprod(request_counts[:3], (hot_write, hot_list, hot_read))
                / 1e4
            )
            for tier, (storage, _, write, read, retrieval) in prices_by_tier.items():
                yield (
                    *(
                        backup_id,
                        terabytes,
                        tier,
                        object_count,
                        stored_gib,
                        initial_cost,
                        0.0 if tier == "hot" else object_count * write / 1e4,
                    ),
                    *(
                        stored_gib * storage,
                        stored_gib * storage * STORAGE_TIERS[tier],
                        object_count * read / 1e4 + stored_gib * retrieval,
                    ),
                    50.0 * terabytes,
                )


def throughput_extrapolation(estate):
    for run in estate.runs:
        backup = estate.working.get(run.backup_id)
        if not backup or (run.window_start_ms, run.window_end_ms) != (None, None):
            continue
        raw_bytes = backup.total("uncompressed_size")
        steps = ("backup", backup.elapsed_seconds or 0, 180), (
            "restore",
            run.elapsed_seconds or 0,
            120,
        )
        for step, seconds, quota in (
            steps if min(raw_bytes, steps[0][1], steps[1][1]) > 0 else ()
        ):
            for scenario, mb_per_sec in (
                ("measured", raw_bytes / seconds / 1e6),
                ("capped", min(raw_bytes / seconds / 1e6, quota)),
            ):
                for terabytes in (1, 10, 50):
                    hours = terabytes * 1e6 / mb_per_sec / 3600
                    rounded = float(round(mb_per_sec, 1)), round(hours, 1)
                    yield run.restore_id, terabytes, f"{step}_{scenario}", *rounded, hours <= 1, hours <= 24


def lateness_quantiles(estate):
    """Yield lateness statistics per topic, with each quantile as the set of acceptable approximate values."""
    for topic, keys in group_by(estate.log, lambda key: key[0]).items():
        if delays := sorted(
            delay
            for key in keys
            for *_, delay in compute_lateness(estate.log[key])
            if delay
        ):
            rank_bounds = (
                (
                    math.floor((q - 0.005) * len(delays)),
                    math.ceil((q + 0.005) * len(delays)),
                )
                for q in (0.5, 0.9, 0.99)
            )
            yield topic, len(delays), *(
                frozenset(delays[max(low, 1) - 1 : high]) for low, high in rank_bounds
            ), delays[-1]


def key_skew_estimate(estate):
    for topic_partition, records in estate.log.items():
        if counts := Counter(
            record.key for record in records if record.key is not None
        ):
            max_count = max(counts.values())
            yield *topic_partition, counts.total(), len(counts), frozenset(
                k.hex() for k, n in counts.items() if n == max_count
            ), max_count


def compression_ratio_estimate(estate):
    """Yield the exact compression ratio per topic, which matches the estimate for topics small enough to sample in full."""
    for topic, objects in group_by(snapshot_backup(estate), lambda row: row[0]).items():
        record_count, payload_bytes, stored_bytes = (
            sum(row[column] for row in objects) for column in (4, 7, 9)
        )
        yield topic, record_count, len(
            objects
        ), payload_bytes, stored_bytes, payload_bytes / stored_bytes, record_count


def backup_duration_model(estate):
    backups = [
        backup
        for backup in estate.working.values()
        if backup.total("uncompressed_size") > 0
    ]
    features = {
        backup: [
            1,
            math.log(backup.total("uncompressed_size")),
            math.log(len(backup.entries)),
        ]
        for backup in backups
    }
    timed_backups = [backup for backup in backups if (backup.elapsed_seconds or 0) > 0]
    if timed_backups:
        weights = np.linalg.lstsq(
            [features[b] for b in timed_backups],
            [math.log(b.elapsed_seconds) for b in timed_backups],
        )[0]
    for backup in backups:
        predicted_seconds = (
            math.exp(weights @ features[backup]) if timed_backups else None
        )
        slowdown = (
            backup.elapsed_seconds / predicted_seconds
            if backup in timed_backups
            else None
        )
        yield (
            backup.backup_id,
            backup.total("uncompressed_size"),
            len(backup.entries),
            backup.elapsed_seconds,
            predicted_seconds,
            slowdown,
        )


def log_growth_forecast(estate):
    for topic in {topic for topic, _ in estate.log}:
        records_by_day = group_by(
            estate.records_of(topic),
            lambda record: (record.ts - ms("2024-10-01")) // DAY,
        )
        if any(0 <= day < 365 for day in records_by_day):
            daily_bytes = [
                sum(size(r.key) + size(r.value) for r in records_by_day.get(day, []))
                for day in range(365)
            ]
            slope, intercept = np.polyfit(range(365), daily_bytes, 1).tolist()
            squared_errors = [
                (actual - intercept - slope * day) ** 2
                for day, actual in enumerate(daily_bytes)
            ]
            forecast = sum(max(intercept + slope * day, 0.0) for day in range(365, 395))
            yield topic, sum(daily_bytes), slope, forecast, math.sqrt(
                sum(squared_errors) / 365
            )
