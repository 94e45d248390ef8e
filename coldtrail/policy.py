"""Operator-configured settings shared by all jobs."""

from dataclasses import dataclass, field
from typing import Any

from coldtrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, to_epoch_ms

DAYS_PER_MONTH = 30


def setting(default: Any, help_text: str) -> Any:
    """Create a dataclass field with a default value and command-line help text."""
    return field(default=default, metadata={"meaning": help_text})


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive time range in epoch milliseconds. ``None`` leaves that end unbounded."""

    start_ms: int | None = None
    end_ms: int | None = None

    def padded(self, pad_ms: int) -> "TimeWindow":
        return TimeWindow(
            None if self.start_ms is None else self.start_ms - pad_ms,
            None if self.end_ms is None else self.end_ms + pad_ms,
        )

    @property
    def bounds(self) -> tuple[str, str]:
        """The start and end as SQL literals."""
        start, end = (
            "NULL" if ms is None else ms for ms in (self.start_ms, self.end_ms)
        )
        return f"bigint({start})", f"bigint({end})"


@dataclass(frozen=True)
class Policy:
    """Retention, lateness and restore settings.

    No gate depends on the wall clock: a prediction and its later check only agree when both
    use the same ``now_ms``.
    """

    now_ms: int = setting(
        to_epoch_ms("2025-10-01T06:00:00Z"),
        "the instant that the change is planned for",
    )
    retention_days: int = setting(30, "the retention that topics are lowered to")
    interim_retention_days: tuple[int, ...] = setting(
        (180, 90), "longer retentions applied on the way there"
    )
    margin_ms: int = setting(
        15 * MINUTE_MS, "how far the broker's own retention check may lie from now"
    )
    lateness_ms: int = setting(
        72 * HOUR_MS,
        "the lateness to expect of records, and so the pad of restore windows",
    )
    instant_days_ago: int = setting(
        90,
        "age of the instant that partial backups start from and as-at restores end at",
    )
    audit_months_ago: int = setting(
        9, "age of the first audit day, in months of 30 days"
    )
    restore_days: int = setting(30, "length of audit and as-at restores")
    required_group: str = setting(
        "billing-rollup",
        "consumer group that every main backup must hold; empty for none",
    )
    lock_mode: str = setting(
        "GOVERNANCE", "the mode in which a lock listing must show every sealed file"
    )
    batch_records: int = setting(250, "records per write batch of a restore")
    max_message_bytes: int = setting(
        1_048_588, "the largest write batch that the target accepts"
    )
    require_batch_fit: bool = setting(
        False, "restore no topic whose largest records would overflow a write batch"
    )
    ignore_true_bounds: bool = setting(
        False, "let windows select objects by their first and last timestamp only"
    )

    def days_ago(self, days: int) -> int:
        return self.now_ms - days * DAY_MS

    @property
    def cut_ms(self) -> int:
        """The retention cutoff. Records with earlier timestamps are expired under the new retention."""
        return self.days_ago(self.retention_days)

    @property
    def retention_stages(self) -> list[int]:
        """Retention periods in days, in the order they are applied, ending with the target retention."""
        interim_stages = {
            days for days in self.interim_retention_days if days > self.retention_days
        }
        return [*sorted(interim_stages, reverse=True), self.retention_days]

    @property
    def instant_ms(self) -> int:
        return self.days_ago(self.instant_days_ago)

    @property
    def audit_days(self) -> TimeWindow:
        """The audit period, aligned to UTC day boundaries."""
        start = self.days_ago(self.audit_months_ago * DAYS_PER_MONTH) // DAY_MS * DAY_MS
        return TimeWindow(start, start + self.restore_days * DAY_MS - 1)

    @property
    def audit_window(self) -> TimeWindow:
        """The audit period, padded so that late-arriving records in adjacent objects are also restored."""
        return self.audit_days.padded(self.lateness_ms)

    @property
    def as_at_window(self) -> TimeWindow:
        """The point-in-time restore window, ending just before ``instant_ms``. Unpadded, to exclude newer records."""
        return TimeWindow(
            self.instant_ms - self.restore_days * DAY_MS, self.instant_ms - 1
        )


DEFAULT_POLICY = Policy()
