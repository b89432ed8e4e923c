"""Syslog envelope columns: RFC 5424, RFC 3164 or a bare '<PRI>' prefix.

The header is matched once by an anchored pattern that stops at the end of the
header, so the (possibly kilobytes long) message is never rescanned; the
message is then a plain substring of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored header alternatives: RFC 5424, RFC 3164, then a bare priority.
_RFC5424 = r"1 (\S+) (\S+) \S+ \S+ \S+ (?:-|(?:\[[^\]]*\])+)(?: |$)"
_RFC3164 = r"([A-Z][a-z]{2}) {1,2}([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+)(?: |$)"
HEADER_PATTERN = rf"^<([0-9]{{1,3}})>(?:{_RFC5424}|{_RFC3164}|)"

_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def _utc_from_iso(text: Column) -> Column:
    """ISO 8601 text to a timestamp; text without an offset is read as UTC."""
    zoned = F.when(text.rlike(r"(Z|z|[+-][0-9]{2}:?[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def header_text(raw: Column) -> Column:
    """The syslog header of a line, empty when there is none."""
    return F.regexp_extract(raw, HEADER_PATTERN, 0)


def header_parts(header: Column) -> list[Column]:
    """The header itself and the nine groups of its pattern, each empty when absent."""
    return [header, *[F.regexp_extract(header, HEADER_PATTERN, group) for group in range(1, 10)]]


def envelope_columns(raw: Column, received_at: Column, parts: list[Column] | None = None) -> dict[str, Column]:
    """Priority, facility, severity, header time, host and message of a syslog line.

    A line without a leading '<digits>' has every part NULL except the message,
    which is the whole line. Several columns read the same parts of the header: with
    `parts`, columns that hold header_parts, the header is matched once for all.
    """
    header, priority, ts5424, host5424, mon, day, hour, minute, second, host3164 = parts or header_parts(header_text(raw))
    ok = header != F.lit("")
    pri = F.when(ok, priority.cast("int"))
    is5424 = ok & (host5424 != "")
    is3164 = ok & (mon != "")
    # RFC 3164 carries no year: take the UTC year of the receive time.
    recv_year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / 86400).cast("int")))
    month = ((F.instr(F.lit(_MONTHS), mon) + 2) / 3).cast("int")
    t3164 = F.try_make_timestamp(
        recv_year,
        F.when(F.instr(F.lit(_MONTHS), mon) % 3 == 1, month),
        day.cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        second.cast("int"),
        F.lit("UTC"),
    )
    header_time = F.when(is5424 & (ts5424 != "-"), _utc_from_iso(ts5424)).when(is3164, t3164)
    host = F.when(is5424 & (host5424 != "-"), host5424).when(is3164, host3164)
    message = F.when(ok, F.substring(raw, F.length(header) + 1, 1 << 30)).otherwise(raw)
    return {
        "priority": pri,
        "facility": (pri / 8).cast("int"),
        "severity": pri % 8,
        "header_time": header_time,
        "host": host,
        "message": message,
    }


def strip_priority(raw: Column) -> Column:
    """Text after a leading '<digits>' (the whole text when there is none)."""
    return F.regexp_replace(raw, r"^<[0-9]{1,3}>", "")
