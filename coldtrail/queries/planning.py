"""Cost, size and duration estimates for planning an offload."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import costs, estimates
from coldtrail.operators.costs import DEFAULT_ASSUMPTIONS, CostAssumptions
from coldtrail.plans import projections
from coldtrail.plans.backup import select_snapshot_records
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.sources.tables import Tables
from coldtrail.workspace import resolve_output_folder


def request_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the object store requests made by each backup."""
    tables = Tables.in_folder(spark, data_dir)
    return costs.compute_request_deltas(tables.evidence_files, tables.backup_sets)


def segment_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request costs across object sizes."""
    tables = Tables.in_folder(spark, data_dir)
    return costs.compare_segment_sizes(
        costs.summarize_backup_requests(tables.evidence_files, tables.backup_sets)
    )


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of unit prices per region and storage tier from a paginated retail price feed."""
    return costs.build_price_table(Tables.in_folder(spark, data_dir).price_pages)


def cost_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    assumed: CostAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Project per-tier costs for larger topics from each backup's object size, compression and request counts."""
    return projections.project_costs(
        Tables.in_folder(spark, data_dir), resolve_output_folder(spark, out), assumed
    )


def throughput_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate measured backup and restore throughput to larger topics and compare with recovery targets."""
    tables = Tables.in_folder(spark, data_dir)
    return costs.extrapolate_throughput(tables.restore_runs, tables.backup_sets)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's lateness quantiles, to weigh restore window padding against missed records."""
    return estimates.lateness_quantiles(Tables.in_folder(spark, data_dir).log_records)


def key_skew_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partition's key cardinality and hottest key, to diagnose partition skew."""
    return estimates.compute_key_skew(Tables.in_folder(spark, data_dir).log_records)


def compression_ratio_estimate(
    spark: SparkSession, data_dir: str, sampled_objects: int = estimates.SAMPLED_OBJECTS
) -> DataFrame:
    """Estimate each topic's archive size by compressing a sample of the objects a backup would write."""
    return estimates.estimate_archive_size(
        select_snapshot_records(Tables.in_folder(spark, data_dir)), sampled_objects
    )


def backup_duration_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a model of backup duration on bytes and object count, to predict unmeasured runs and flag slow ones."""
    return projections.train_duration_model(
        Tables.in_folder(spark, data_dir).backup_sets, resolve_output_folder(spark, out)
    )


def log_growth_forecast(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each topic's daily volume trend and forecast its size on the broker under the new retention."""
    return estimates.forecast_growth(
        Tables.in_folder(spark, data_dir).log_records, policy
    )
