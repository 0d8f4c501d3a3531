"""Arithmetic on wall-clock (TIMESTAMP_NTZ) timestamps, independent of the session time zone."""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return f"CAST({end} - {start} AS BIGINT)"


def micros_since_midnight(day: str, timestamp: str) -> str:
    """Return the number of microseconds from the start of `day` to `timestamp`."""
    return f"CAST(CAST({timestamp} - CAST({day} AS TIMESTAMP_NTZ) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def timestamp_from_day_micros(day: str, micros: str) -> str:
    """Build a timestamp from a day and a microsecond offset. Inverse of `micros_since_midnight`."""
    return f"(CAST({day} AS TIMESTAMP_NTZ) + ({micros}) * INTERVAL '0.000001' SECOND)"


def format_service_time(day: str, timestamp: str) -> str:
    """Format the time since the start of `day` as `HH:mm:ss`, truncated to seconds. Hours may exceed 23."""
    seconds = seconds_between(f"CAST({day} AS TIMESTAMP_NTZ)", timestamp)
    return f"format_string('%02d:%02d:%02d', {seconds} DIV 3600, {seconds} DIV 60 % 60, {seconds} % 60)"


def gap_exceeds(start: str, end: str, seconds: int) -> str:
    return f"({end} - {start} > INTERVAL {seconds} SECONDS)"


def start_of_hour(timestamp: str) -> str:
    return f"({timestamp} - make_dt_interval(0, 0, minute({timestamp}), extract(SECOND FROM {timestamp})))"


def time_slot(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    return f"floor(unix_micros({ntz_to_utc(timestamp)}) / {bucket_seconds * 10**6})"


def ntz_to_utc(timestamp: str) -> str:
    """Interpret a TIMESTAMP_NTZ as UTC, for Spark features that only accept TIMESTAMP."""
    return f"timestamp_micros(CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(20, 6)) * 1000000 AS BIGINT))"


def utc_to_ntz(timestamp: str) -> str:
    """Convert a TIMESTAMP to its UTC wall-clock time as a TIMESTAMP_NTZ. Inverse of `ntz_to_utc`."""
    return f"({_EPOCH} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"
