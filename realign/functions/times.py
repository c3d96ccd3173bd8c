"""Instants parsed from mixed ISO text, and run-time stamps.

Source times are text in several ISO forms (``...Z``, ``+00:00`` offsets,
fractional seconds, or ``YYYY-MM-DD HH:MM:SS`` with no zone).  Text without a
zone is read as UTC whatever the session time zone is, and text that does not
parse (``0000-00-00T00:00:00Z``) becomes null.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_HAS_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def instant(col: Column | str) -> Column:
    """Timestamp of an ISO text time; no zone means UTC; unparsable is null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(F.trim(c), "z$", "Z")
    with_zone = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of an ISO text time (null when unparsable)."""
    return F.unix_micros(instant(col))


def parse_run_time(run_time: str) -> datetime:
    """The run time given as ``yyyy-MM-ddTHH:mm:ssZ`` as an aware UTC datetime."""
    dt = datetime.fromisoformat(run_time.replace("Z", "+00:00"))
    return dt.astimezone(timezone.utc)


def run_time_text(run_time: str) -> str:
    """The run time formatted ``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC."""
    return parse_run_time(run_time).strftime("%Y-%m-%dT%H:%M:%SZ")


def run_version(run_time: str) -> int:
    """Envelope version: epoch seconds of the run times 10^9."""
    return int(parse_run_time(run_time).timestamp()) * 1_000_000_000
