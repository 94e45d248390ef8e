"""Estimate the request counts, cost and duration of archiving by extrapolating measured runs to larger topics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldtrail.functions.sql import listed, named_columns, string_literal, total
from coldtrail.functions.text import extract_group, parse_strict_json
from coldtrail.operators.evidence import parse_request_counters
from coldtrail.operators.manifest_checks import compute_backup_totals
from coldtrail.policy import setting

# Object store API calls by billing class; all other calls are free.
REQUEST_CLASSES = {
    "write": (
        "putobject",
        "putobjectpart",
        "newmultipartupload",
        "completemultipartupload",
        "copyobject",
        "copyobjectpart",
        "putobjectretention",
        "putobjecttagging",
    ),
    "list": (
        "listobjectsv1",
        "listobjectsv2",
        "listobjectversions",
        "listbuckets",
        "listmultipartuploads",
    ),
    "read": (
        "getobject",
        "headobject",
        "getobjectattributes",
        "getobjectretention",
        "headbucket",
        "getbucketlocation",
    ),
}

# Minimum billed storage duration for each tier, in months.
MIN_STORAGE_MONTHS = {"hot": 0, "cool": 1, "cold": 3, "archive": 6}

# Maps each price column to a substring of the meter name; the first match takes precedence.
METERS = {
    "store_gb_month": "Data Stored",
    "list_10k": "List and Create",
    "write_10k": "Write Operations",
    "read_10k": "Read Operations",
    "retrieval_gb": "Data Retrieval",
}

SIZES_TB = (1, 10, 50)
# Throughput quotas of a managed cluster in MB/s: egress for backups and ingress for restores.
QUOTAS = {"backup": 180, "restore": 120}


@dataclass(frozen=True)
class CostAssumptions:
    region: str = setting("north-1", "the region whose prices apply")
    sizes_tb: tuple[int, ...] = setting(
        SIZES_TB, "uncompressed topic sizes to price, in 10^12 bytes"
    )
    compression_ratio: float | None = setting(
        None, "replaces the measured ratio, if production data differs"
    )
    data_out_per_gb: float = setting(0.05, "USD per GB read from the cluster")
    private_link_per_gb: float = setting(
        0.0, "further USD per GB for a private network path"
    )


DEFAULT_ASSUMPTIONS = CostAssumptions()


def compute_request_deltas(evidence: DataFrame, backups: DataFrame) -> DataFrame:
    """Compute each backup's requests per API as the difference between its run's counters after and before the backup."""
    counters = parse_request_counters(evidence).join(
        backups, ["run_id", "backup_id"], "left_semi"
    )
    count_aggs = {
        f"count_{phase}": total("value", f"moment = '{phase}'")
        for phase in ("before", "after")
    }
    per_api = counters.groupBy("backup_id", "api").agg(
        *named_columns(**count_aggs, moments="bit_or(if(moment = 'before', 1, 2))")
    )
    class_cases = " ".join(
        f"WHEN api IN ({listed(apis)}) THEN '{name}'"
        for name, apis in REQUEST_CLASSES.items()
    )
    delta_cols = named_columns(
        requests="count_after - count_before",
        request_class=f"CASE {class_cases} ELSE 'other' END",
    )
    return (
        per_api.select(
            "*",
            *named_columns(
                has_both="bit_or(moments) OVER (PARTITION BY backup_id) = 3"
            ),
        )
        .where("has_both AND api IS NOT NULL AND count_after != count_before")
        .select("backup_id", "api", *count_aggs, *delta_cols)
    )


def summarize_backup_requests(evidence: DataFrame, backups: DataFrame) -> DataFrame:
    """Return the totals and the request counts by billing class for each backup that has request data."""
    class_aggs = {
        f"{name}_requests": total("requests", f"request_class = '{name}'")
        for name in (*REQUEST_CLASSES, "other")
    }
    requests = (
        compute_request_deltas(evidence, backups)
        .groupBy("backup_id")
        .agg(*named_columns(**class_aggs))
    )
    return compute_backup_totals(backups, "segment_max_bytes").join(
        requests, "backup_id"
    )


def compare_segment_sizes(backup_stats: DataFrame) -> DataFrame:
    """Compute each backup's requests per object and its write requests relative to its topic's main backup."""
    non_empty = backup_stats.where("objects > 0")
    main_backups = non_empty.where("backup_id = topic").select(
        "topic", *named_columns(main_writes="write_requests")
    )
    return non_empty.join(main_backups, "topic", "left").selectExpr(
        "backup_id",
        "topic",
        "segment_max_bytes",
        "objects",
        "uncompressed_bytes / objects AS bytes_per_object",
        *(f"{name}_requests" for name in (*REQUEST_CLASSES, "other")),
        *(
            f"{name}_requests / objects AS {name}s_per_object"
            for name in REQUEST_CLASSES
        ),
        "try_divide(write_requests, main_writes) AS writes_vs_main",
    )


def build_price_table(price_pages: DataFrame) -> DataFrame:
    """Return unit prices per region and tier for locally redundant storage, standard priority and the first volume band."""
    page_schema = """STRUCT<Items: ARRAY<STRUCT<
        skuName: STRING, meterName: STRING, tierMinimumUnits: DOUBLE, retailPrice: DOUBLE>>>"""
    meter_cases = " ".join(
        f"WHEN contains(meterName, {string_literal(text)}) THEN '{name}'"
        for name, text in METERS.items()
    )
    last_price_template = "max(struct(page_no, position, retailPrice)) FILTER (WHERE meter = '{}').retailPrice"
    sku_prefix = extract_group("skuName", r"\s*(\S+).*")
    prices = (
        price_pages.select(
            "region_name",
            "page_no",
            *named_columns(page=parse_strict_json("body", page_schema)),
        )
        .selectExpr(
            "region_name", "page_no", "posexplode(page.Items) AS (position, item)"
        )
        .select("region_name", "page_no", "position", "item.*")
        .where(
            "endswith(skuName, ' LRS') AND NOT contains(meterName, 'Priority') AND tierMinimumUnits = 0"
        )
        .select(
            "*",
            *named_columns(
                tier=f"lower({sku_prefix})", meter=f"CASE {meter_cases} END"
            ),
        )
        .groupBy("region_name", "tier")
        .agg(
            *named_columns(
                **{name: last_price_template.format(name) for name in METERS}
            )
        )
    )
    regions = price_pages.select("region_name").distinct()
    region_tiers = regions.selectExpr(
        "region_name", f"explode(array({listed(MIN_STORAGE_MONTHS)})) AS tier"
    )
    return region_tiers.join(prices, ["region_name", "tier"], "left").selectExpr(
        "region_name",
        "tier",
        "store_gb_month",
        "coalesce(list_10k, if(tier = 'hot', write_10k, NULL)) AS list_10k",
        "write_10k",
        "read_10k",
        "coalesce(retrieval_gb, 0) AS retrieval_gb",
        "(store_gb_month + write_10k + read_10k) IS NOT NULL AS complete",
    )


def cost_model(
    backup_stats: DataFrame, prices: DataFrame, assumed: CostAssumptions
) -> DataFrame:
    """Estimate each measured backup's cost for each topic size and tier. Return no rows if any tier lacks prices."""
    price_fields = ", ".join(["tier", *METERS])
    complete_prices = prices.where(
        f"region_name = {string_literal(assumed.region)} AND complete"
    )
    # A region has only one row per tier, so collect its prices and embed them in the query plan as a literal.
    json_rows = [
        row[0]
        for row in complete_prices.selectExpr(
            f"to_json(struct({price_fields}))"
        ).collect()
    ]
    prices_json = (
        f"[{','.join(json_rows)}]"
        if len(json_rows) == len(MIN_STORAGE_MONTHS)
        else "[]"
    )
    price_schema = f"ARRAY<STRUCT<tier: STRING, {', '.join(f'{name}: DOUBLE' for name in METERS)}>>"

    ratio_expr = (
        "compression_ratio"
        if assumed.compression_ratio is None
        else f"{assumed.compression_ratio}D"
    )
    min_months = f"map({listed(item for tier in MIN_STORAGE_MONTHS.items() for item in tier)})[tier]"
    size_bytes = "(size_tb * 1e12)"
    scale_factor = f"({size_bytes} / uncompressed_bytes)"
    request_cost = " + ".join(
        f"{name}_requests * hot.{name}_10k" for name in REQUEST_CLASSES
    )
    cost_cols = named_columns(
        objects="scaled_objects",
        stored_gib=f"{size_bytes} / {ratio_expr} / {2**30}",
        initial_usd=f"{scale_factor} * ({request_cost}) / 10000",
        move_usd="if(tier = 'hot', 0, scaled_objects * write_10k / 10000)",
        monthly_usd="stored_gib * store_gb_month",
        minimum_usd=f"monthly_usd * {min_months}",
        read_back_usd="scaled_objects * read_10k / 10000 + stored_gib * retrieval_gb",
        data_out_usd=f"{assumed.data_out_per_gb + assumed.private_link_per_gb}D * {size_bytes} / 1e9",
    )
    return (
        backup_stats.where("compression_ratio > 0")
        .select(
            "*",
            *named_columns(
                tiers=f"from_json({string_literal(prices_json)}, '{price_schema}')"
            ),
        )
        .selectExpr("*", f"explode(array({listed(assumed.sizes_tb)})) AS size_tb")
        .selectExpr(
            "*",
            "get(filter(tiers, t -> t.tier = 'hot'), 0) AS hot",
            f"{scale_factor} * objects AS scaled_objects",
        )
        .selectExpr("*", "inline(tiers)")
        .select("backup_id", "size_tb", "tier", *cost_cols)
    )


def extrapolate_throughput(
    restore_runs: DataFrame,
    backups: DataFrame,
    sizes_tb: Sequence[int] = SIZES_TB,
    quotas: dict = QUOTAS,
) -> DataFrame:
    """Estimate backup and restore hours for each size, using each full restore's measured and quota-capped rates."""
    scenarios = []
    for operation, quota in quotas.items():
        rate_expr = f"uncompressed_bytes / {operation}_seconds / 1e6"
        scenarios += [
            f"'{operation}_measured', {rate_expr}",
            f"'{operation}_capped', least({rate_expr}, {quota})",
        ]
    hours = "(size_tb * 1e6 / rate / 3600)"
    estimate_cols = named_columns(
        mb_per_s="bround(rate, 1)",
        hours=f"bround({hours}, 1)",
        within_1h=f"{hours} <= 1",
        within_24h=f"{hours} <= 24",
    )
    backup_stats = compute_backup_totals(backups, "elapsed_seconds").withColumnRenamed(
        "elapsed_seconds", "backup_seconds"
    )
    full_restores = restore_runs.where(
        "window_start_ms IS NULL AND window_end_ms IS NULL"
    )
    return (
        full_restores.selectExpr(
            "restore_id", "backup_id", "elapsed_seconds AS restore_seconds"
        )
        .join(backup_stats, "backup_id")
        .where("restore_seconds > 0 AND backup_seconds > 0 AND uncompressed_bytes > 0")
        .selectExpr(
            "restore_id",
            f"stack({len(scenarios)}, {', '.join(scenarios)}) AS (scenario, rate)",
        )
        .selectExpr("*", f"explode(array({listed(sizes_tb)})) AS size_tb")
        .select("restore_id", "size_tb", "scenario", *estimate_cols)
    )
