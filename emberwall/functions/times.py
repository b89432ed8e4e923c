"""Time columns that do not depend on the session time zone.

Device times are read as absolute instants by building ISO 8601 text with an
explicit offset; UTC buckets come from epoch arithmetic, so a session set to
any zone gives the same minutes, hours and days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset assumed for FortiGate devices that send no 'tz' field.
DEFAULT_TZ = "-0500"

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_RE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
SLASHED_TIME_RE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TZ_RE = r"^[+-][0-9]{4}$"
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
EDR_TIME_RE = r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def local_time_to_utc(date: Column, time: Column, tz: Column, default_tz: str = DEFAULT_TZ) -> Column:
    """date ('yyyy-MM-dd') and time ('HH:mm:ss') at offset tz ('+HHMM'), as a UTC instant.

    An absent tz means default_tz; malformed parts give NULL.
    """
    zone = F.coalesce(tz, F.lit(default_tz))
    iso = F.concat(date, F.lit("T"), time, F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))
    ok = date.rlike(DATE_RE) & time.rlike(TIME_RE) & zone.rlike(TZ_RE)
    return F.when(ok, iso.try_cast("timestamp"))


def edr_local_time(text: Column) -> Column:
    """'03-Feb-2026, 13:56:12' in the default zone as a UTC instant; NULL for anything else."""
    month = F.lpad(((F.instr(F.lit(MONTHS), F.substring(text, 4, 3)) + 2) / 3).cast("int").cast("string"), 2, "0")
    date = F.concat(F.substring(text, 8, 4), F.lit("-"), month, F.lit("-"), F.substring(text, 1, 2))
    return F.when(text.rlike(EDR_TIME_RE), local_time_to_utc(date, F.substring(text, 14, 8), F.lit(None).cast("string")))


def slashed_utc_time(text: Column) -> Column:
    """'2026/02/03 13:56:12' in UTC as an instant; NULL for anything else."""
    date = F.replace(F.substring(text, 1, 10), F.lit("/"), F.lit("-"))
    return F.when(text.rlike(SLASHED_TIME_RE), local_time_to_utc(date, F.substring(text, 12, 8), F.lit("+0000")))


def tz_defaulted(date: Column, time: Column, tz: Column, default_tz: str = DEFAULT_TZ) -> Column:
    """True when the zone was defaulted, NULL when the time itself is unusable."""
    return F.when(local_time_to_utc(date, time, tz, default_tz).isNotNull(), tz.isNull())


def epoch_ms_prefix(eventtime: Column) -> Column:
    """First 13 digits of a nanosecond epoch text read as epoch milliseconds."""
    return F.when(eventtime.rlike(r"^[0-9]+$"), F.timestamp_millis(F.substring(eventtime, 1, 13).cast("long")))


def epoch_seconds_text(text: Column) -> Column:
    """Epoch-seconds text to a timestamp, NULL for anything else."""
    return F.when(text.rlike(r"^[0-9]{1,12}$"), F.timestamp_seconds(text.cast("long")))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a whole number of seconds since the epoch (UTC buckets)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def local_calendar(date: Column, time: Column) -> dict[str, Column]:
    """Hour, weekday name and Monday-based week number of a local date and time as written."""
    d = F.when(date.rlike(DATE_RE), date.try_cast("date"))
    ok = d.isNotNull() & time.rlike(TIME_RE) & (F.substring(time, 1, 2).cast("int") < 24)
    weekday = F.weekday(d)  # 0 = Monday
    week = F.floor((F.dayofyear(d) + 6 - weekday) / 7).cast("int")
    return {
        "ok": ok,
        "local_hour": F.when(ok, F.substring(time, 1, 2)),
        "local_weekday": F.when(ok, F.date_format(d, "EEEE")),
        "local_week": F.when(ok, F.lpad(week.cast("string"), 2, "0")),
    }
