"""The sync state machine as column expressions.

A buffer row is *pending* (needs delivering) when its ``sync_status`` is
exactly ``not synced``, ``retry`` or NULL; or ``synced`` with a change after
the last sync; or ``syncing`` whose lease has run out. The lease runs from
``last_modified_date`` and defaults to 0 hours, so an in-flight row is handed
out again at once unless its time lies in the future or is NULL. Comparisons
with NULL are false and status text is compared exactly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncbridge.spec import (STATUS_FAILED, STATUS_NOT_SYNCED, STATUS_RETRY, STATUS_SYNCED,
                             STATUS_SYNCING, BufferSpec)

# Default moment at which pending state is judged.
DEFAULT_AS_OF = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)


def instant(value) -> Column:
    """A timestamp literal for a datetime (naive means UTC) or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value)
    raise TypeError(f"not an instant: {value!r}")


def lease_cutoff(as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> Column:
    """``as_of`` minus the lease: in-flight rows modified at or before it are due again."""
    micros = int(round(float(lease_hours) * 3_600_000_000))
    return F.timestamp_micros(F.unix_micros(instant(as_of)) - F.lit(micros))


def is_pending(as_of=DEFAULT_AS_OF, lease_hours: float = 0,
               status: str = "sync_status", modified: str = "last_modified_date",
               synced: str = "last_synced_date") -> Column:
    """True when the row still needs delivering (never NULL)."""
    s, m, y = F.col(status), F.col(modified), F.col(synced)
    cond = (s.isNull()
            | s.isin(STATUS_NOT_SYNCED, STATUS_RETRY)
            | ((s == STATUS_SYNCED) & (m > y))
            | ((s == STATUS_SYNCING) & (m <= lease_cutoff(as_of, lease_hours))))
    return F.coalesce(cond, F.lit(False))


def may_be_pending(status: str = "sync_status") -> Column:
    """A condition every pending row meets that the Parquet reader can evaluate:
    the status is NULL or one of the four states that can be pending. Used next
    to :func:`is_pending` so that row groups holding only other statuses (and
    files partitioned by status) are skipped at the scan."""
    s = F.col(status)
    return s.isNull() | s.isin(STATUS_NOT_SYNCED, STATUS_RETRY, STATUS_SYNCED, STATUS_SYNCING)


def pending_rows(table, as_of=DEFAULT_AS_OF, lease_hours: float = 0):
    """The pending rows of a buffer table, with the pushable pre-filter first."""
    return table.where(may_be_pending()).where(is_pending(as_of, lease_hours))


def claim_transition(status: str = "sync_status") -> Column:
    """State after a claim: ``retry`` stays, everything else (NULL too) becomes ``syncing``."""
    s = F.col(status)
    return F.when(s == STATUS_RETRY, F.lit(STATUS_RETRY)).otherwise(F.lit(STATUS_SYNCING))


def failure_transition(status: str = "sync_status") -> Column:
    """State after one failure report: ``retry``/``failed`` become ``failed``, all else ``retry``."""
    s = F.col(status)
    return (F.when(s.isin(STATUS_RETRY, STATUS_FAILED), F.lit(STATUS_FAILED))
            .otherwise(F.lit(STATUS_RETRY)))


def priority_order(spec: BufferSpec) -> list[Column]:
    """Claim priority: status by code point, then modified time, NULLs last, then tie-breaks."""
    cols = [F.col("sync_status").asc_nulls_last(), F.col("last_modified_date").asc_nulls_last()]
    cols += [F.col(c).asc_nulls_last() for c in spec.tie_break]
    return cols


def delivery_order() -> list[Column]:
    """Order inside a delivered batch: modified time (NULL last), then surrogate id."""
    return [F.col("last_modified_date").asc_nulls_last(), F.col("heroku_id").asc_nulls_last()]


def modified_since(fromtime) -> Column:
    """Rows modified at or after ``fromtime``, for use as a filter, which excludes NULL times.

    The bare comparison can be pushed down to the scan.
    """
    return F.col("last_modified_date") >= instant(fromtime)


def sync_lag_seconds() -> Column:
    """Seconds from the last change to the last sync, for rows exactly ``synced``."""
    lag = (F.unix_micros(F.col("last_synced_date"))
           - F.unix_micros(F.col("last_modified_date"))) / F.lit(1_000_000.0)
    return F.when(F.col("sync_status") == STATUS_SYNCED, lag)
