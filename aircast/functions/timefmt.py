"""Time handling: instants, station-local wall time, calendar parts and labels.

Timestamps are instants (``TimestampType``) in a UTC session.  A station's
local wall time is ``from_utc_timestamp(ts, timezone)``, whose UTC fields are
the local fields, so calendar parts are read from it directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, tz) -> Column:
    """Wall-clock time of an instant in a zone given as a column or column name.

    Pass ``F.lit("Asia/Karachi")`` for a fixed zone.
    """
    return F.from_utc_timestamp(_col(ts), _col(tz))


def local_date(ts, tz) -> Column:
    return F.to_date(local_time(ts, tz))


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def instant(moment) -> Column:
    """A fixed instant from an aware or UTC-naive ``datetime`` (independent of any zone setting)."""
    import calendar
    if moment.tzinfo is not None:
        moment = moment.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    seconds = calendar.timegm(moment.timetuple())
    return F.timestamp_seconds(F.lit(seconds))


def epoch_to_instant(seconds) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(_col(seconds))


def weekday0(ts) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts)).cast("int")


def calendar_columns(local_ts) -> dict[str, Column]:
    """hour, day_of_week (Monday 0), month and the 0/1 weekend flag of a local time."""
    lt = _col(local_ts)
    dow = weekday0(lt)
    return {
        "hour": F.hour(lt).cast("int"),
        "day_of_week": dow,
        "month": F.month(lt).cast("int"),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


OFFSET_PATTERN = r"(Z|[+-]\d{2}:?\d{2})$"


def parse_local(text, tz) -> Column:
    """Parse ISO time text; text without an offset is wall time in ``tz``.

    Text with an offset (``Z`` or ``+05:00``) is read by its offset.  A missing
    or unparseable value raises an error, stopping the job.
    """
    t = F.trim(_col(text))
    with_offset = F.try_to_timestamp(t)
    no_offset = F.to_utc_timestamp(F.try_to_timestamp(t), _col(tz))
    parsed = F.when(t.rlike(OFFSET_PATTERN), with_offset).otherwise(no_offset)
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable timestamp: "), F.coalesce(t, F.lit("null"))))).otherwise(parsed)


def parse_utc(text) -> Column:
    """Parse ISO time text; text without an offset is UTC; bad text gives null."""
    return F.try_to_timestamp(F.trim(_col(text)))


def time_label(local_ts) -> Column:
    """``Dec 31, 2026 04:00 AM``; a missing time gives ``Unknown time``."""
    lt = _col(local_ts)
    return F.coalesce(F.date_format(lt, "MMM dd, yyyy hh:mm a"), F.lit("Unknown time"))


def day_label(local_ts) -> Column:
    return F.date_format(_col(local_ts), "MMM dd")


def hour_label(local_ts) -> Column:
    return F.date_format(_col(local_ts), "MMM dd HH:mm")
