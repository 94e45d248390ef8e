"""Shared streaming utilities: the file source and exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldtrail.functions.sql import named_columns
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import SCHEMAS
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import create_scratch_folder, scratch_scope

FILES_PER_BATCH = 10_000
#: If true, a streaming job deletes the result versions that it created and has since superseded.
EXPIRY_SETTING = "spark.coldtrail.expireVersions"


def read_table_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(path)


def results(out: Folder) -> VersionedStore:
    return VersionedStore(out / "results")


def start(
    stream: DataFrame,
    out: Folder,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, batch_id)`` on each micro-batch.

    The query triggers every ``interval``, or, if there is none, processes the available data and stops.

    Each batch is passed through ``preprocess`` and materialized once, so ``process_batch`` can read it repeatedly.
    ``process_batch`` must publish to :func:`results` under the batch ID; replays of a published batch are skipped.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized = create_scratch_folder(out.spark).write(
                "batch", preprocess(batch)
            )
            if not results(out).ends_with(batch_id):
                process_batch(materialized, batch_id)
        if out.spark.conf.get(EXPIRY_SETTING, "false") == "true":
            results(out).expire()

    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", (out / "progress").uri
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def merge_with_stored_totals(
    increments: DataFrame,
    out: Folder,
    table: str,
    keys: Sequence[str],
    **agg_functions: str,
) -> DataFrame:
    """Return updated totals for the keys in ``increments``. ``agg_functions`` maps columns to aggregate function names."""
    if results(out).latest() is None:
        return increments
    stored_totals = (
        results(out).read_by_key(table, keys).join(increments, list(keys), "left_semi")
    )
    aggregates = named_columns(
        **{
            column: f"{function}({column})"
            for column, function in agg_functions.items()
        }
    )
    return (
        increments.unionByName(stored_totals.select(*increments.columns))
        .groupBy(*keys)
        .agg(*aggregates)
    )
