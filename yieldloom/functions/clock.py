"""Date and time arithmetic on UTC ``timestamp_ntz`` values.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone, so their results
shift around daylight-saving transitions. These expressions are independent of that setting.
"""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_HOUR = 3600
HOURS_PER_YEAR = 8760
PERIODS = ("hour", "day", "week", "month")


def hours_between(start: str, end: str) -> str:
    """Return the number of whole hours from ``start`` to ``end``."""
    return f"((({end}) - ({start})) DIV INTERVAL 1 HOUR)"


def epoch_hours(timestamp: str) -> str:
    """Convert ``timestamp`` to whole hours since the Unix epoch."""
    return hours_between(EPOCH, timestamp)


def epoch_seconds(timestamp: str) -> str:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return f"CAST(({timestamp}) - {EPOCH} AS BIGINT)"


def hour_start(epoch_hour: str) -> str:
    """Convert an :func:`epoch_hours` value to the timestamp at the start of that hour."""
    return f"({EPOCH} + ({epoch_hour}) * INTERVAL 1 HOUR)"


def first_day(period: str, timestamp: str) -> str:
    """Truncate ``timestamp`` to the start date of its day, week (starting Monday) or month."""
    if period == "day":
        return f"date({timestamp})"
    if period in ("week", "month"):
        return f"trunc(date({timestamp}), '{period}')"
    raise ValueError(f"expected 'day', 'week' or 'month', got {period!r}")


def period_start(period: str, hour: str) -> str:
    """Truncate the hour-aligned timestamp ``hour`` to the start of its period."""
    return (
        hour
        if period == "hour"
        else f"CAST({first_day(period, hour)} AS TIMESTAMP_NTZ)"
    )
