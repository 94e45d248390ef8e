"""Consume restored topics, delivering each source record exactly once even if it was restored twice."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldtrail.functions.records import source_offset
from coldtrail.functions.sql import named_columns
from coldtrail.operators.restore_checks import HAS_SOURCE_OFFSET
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import RESTORED_PARTITION_KEYS
from coldtrail.streaming.deliveries import deduplicate_wide_deliveries
from coldtrail.streaming.runner import results, start


def deliver_once(
    restored: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Append each source record's first copy to :func:`delivered`, and quarantine records with no source offset.

    Each partition's target offsets must increase across batches, apart from duplicates.
    """
    keyed = restored.select(
        "*",
        *named_columns(
            traced=HAS_SOURCE_OFFSET,
            identity=f"coalesce({source_offset()}, target_offset)",
        ),
    )
    stream, deduplicate_batch = deduplicate_wide_deliveries(
        keyed, [*RESTORED_PARTITION_KEYS, "traced"], "identity", "target_offset"
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        outputs = {
            "delivered": deduplicate_batch(batch.where("traced")).select(
                *restored.columns, *named_columns(source_offset="identity")
            ),
            "quarantine": deduplicate_batch(batch.where("NOT traced")).select(
                *restored.columns
            ),
        }
        results(out).append(outputs, batch_id)

    return start(stream, out, append_batch, interval)


def delivered(out: Folder) -> DataFrame:
    return results(out).read("delivered")


def read_quarantine(out: Folder) -> DataFrame:
    return results(out).read("quarantine")
