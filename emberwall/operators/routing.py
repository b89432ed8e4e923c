"""Routing and selection of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_events(ev: DataFrame, start: str | None, end: str | None, labels: dict | None = None,
                  exclude: dict | None = None, where: Column | str | None = None,
                  time_col: str = "event_time") -> DataFrame:
    """Events with start <= time < end (UTC text bounds) that match every label condition.

    labels maps a column to a value or a list of values ('*' accepts anything);
    exclude maps a column to a value or list that must not match (an absent
    value passes); where is a free Column or SQL predicate. Comparisons are exact.
    Where the events have their event_date, it is bounded too, so whole days are skipped.
    """
    cond = F.lit(True)
    t = F.col(time_col)
    dated = time_col == "event_time" and "event_date" in ev.columns
    if start is not None:
        cond = cond & (t >= F.lit(start + "Z" if "T" in start else start.replace(" ", "T") + "Z").try_cast("timestamp"))
        if dated:
            cond = cond & (F.col("event_date") >= F.lit(start[:10]).cast("date"))
    if end is not None:
        cond = cond & (t < F.lit(end + "Z" if "T" in end else end.replace(" ", "T") + "Z").try_cast("timestamp"))
        if dated:
            cond = cond & (F.col("event_date") <= F.lit(end[:10]).cast("date"))
    for name, value in (labels or {}).items():
        values = value if isinstance(value, (list, tuple)) else [value]
        if "*" in values:
            continue
        cond = cond & F.col(name).isin(*values)
    for name, value in (exclude or {}).items():
        values = value if isinstance(value, (list, tuple)) else [value]
        cond = cond & (F.col(name).isNull() | ~F.col(name).isin(*values))
    if where is not None:
        cond = cond & (F.expr(where) if isinstance(where, str) else where)
    return ev.where(cond)


def union_events(*frames: DataFrame) -> DataFrame:
    """Bag union of event frames by column name; columns missing from a frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
