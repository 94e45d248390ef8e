"""Prevent Spark task retries from sending duplicate records to an append-only log.

Before sending a partition's records, a task claims that partition in the ledger. Only one task per send attempt can
claim it. A retried task finds the existing claim and cannot tell how many records were already sent, so it aborts the
partition and sends nothing. The next attempt resumes from the cluster's actual state.
"""

import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.operators.restoring import TARGET_PARTITION_KEY
from coldtrail.sources.files import Files
from coldtrail.sources.folder import Folder
from coldtrail.sources.versions import VersionedStore

_PARTITION_NAME_EXPR = "concat(sha2(target_topic, 256), '-', partition_no)"


class SendAttempt:
    """A single attempt to send a set of batches, recorded in the ledger in ``folder``."""

    def __init__(self, folder: Folder):
        self._id = uuid.uuid4().hex
        self._ledger = VersionedStore(folder)
        self._marks = folder / "attempts" / self._id

    def guarded(self, records: DataFrame) -> DataFrame:
        """Return the records in send order, emitting each partition at most once even if the DataFrame is recomputed."""
        markers_uri = self._marks.uri

        def can_send(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @cache
            def try_claim(partition_name: str) -> bool:
                if not (
                    claimed := Files(markers_uri).claim(f"opened/{partition_name}")
                ):
                    Files(markers_uri).claim(f"aborted/{partition_name}")
                return claimed

            for names in batches:
                yield pc.is_in(
                    names,
                    pa.array(
                        list(filter(try_claim, names.unique().to_pylist())), names.type
                    ),
                )

        sorted_records = records.repartition(
            *TARGET_PARTITION_KEY
        ).sortWithinPartitions(*TARGET_PARTITION_KEY, "target_offset")
        return sorted_records.where(
            F.arrow_udf(can_send, "BOOLEAN").asNondeterministic()(
                F.expr(_PARTITION_NAME_EXPR)
            )
        )

    def settle(self, batches: DataFrame) -> DataFrame:
        """Record each batch as committed or aborted and return the aborted ones. Call after all sends are acknowledged."""
        aborted_names = pa.table(
            {"name": pa.array((self._marks / "aborted").names(), pa.string())}
        )
        aborted_partitions = batches.sparkSession.createDataFrame(aborted_names)
        outcome_columns = named_columns(
            attempt=string_literal(self._id),
            outcome="nvl2(name, 'aborted', 'committed')",
        )
        entries = batches.join(
            aborted_partitions, F.expr(f"name = {_PARTITION_NAME_EXPR}"), "left"
        ).select(*batches.columns, *outcome_columns)
        self._ledger.append({"batches": entries})
        return entries.where("outcome = 'aborted'").select(*batches.columns)
