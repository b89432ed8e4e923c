"""Log lines of every product in the columns of the shared event table: product, dataset, raw, received_at and event_time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwall.functions.kv import get
from emberwall.functions.times import epoch_seconds_text, local_time_to_utc, slashed_utc_time
from emberwall.operators.appliances import appliance_dataset, appliance_fields
from emberwall.operators.fortigate import fortigate_labels
from emberwall.operators.panos import layout_field, panos_records

# Times in front of EDR messages and of endpoint alerts, like '2026-02-02T08:26:49Z' and 'Feb 02 2026 01:17:13'.
_ISO_HEADER = r"^<[0-9]{1,3}>1 (\S+) "
_ALERT_HEADER = r"^<[0-9]{1,3}>([A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) "


def fortigate_rows(raw: DataFrame) -> DataFrame:
    return fortigate_labels(raw).select(F.lit("fortigate").alias("product"), "dataset", "raw", "received_at", "event_time")


def panos_rows(raw: DataFrame) -> DataFrame:
    kind = F.col("log_type")
    dataset = F.when(kind != "", F.concat(F.lit("panos."), F.lower(kind)))
    return panos_records(raw).select(F.lit("panos").alias("product"), F.coalesce(dataset, F.lit("_unmatched")).alias("dataset"), "raw", "received_at",
                                     slashed_utc_time(layout_field("time_generated")).alias("event_time"))


def appliance_time(raw: Column, fields: Column, listener: Column) -> Column:
    """When the device wrote an appliance log, in UTC; NULL if the line does not say."""
    alert = F.concat(F.regexp_extract(raw, _ALERT_HEADER, 1), F.lit(" +0000"))
    return (F.when(listener == "cortex", F.try_to_timestamp(alert, F.lit("MMM dd yyyy HH:mm:ss Z")))
            .when(listener == "fortiedr", F.regexp_extract(raw, _ISO_HEADER, 1).try_cast("timestamp"))
            .when(listener == "forticlient", epoch_seconds_text(get(fields, "timestamp")))
            .otherwise(local_time_to_utc(get(fields, "date"), get(fields, "time"), F.lit("+0000"))))


def appliance_rows(raw: DataFrame) -> DataFrame:
    fields, listener = F.col("fields"), F.col("listener")
    return appliance_fields(raw).select(listener.alias("product"), appliance_dataset(fields, listener).alias("dataset"), "raw", "received_at",
                                        appliance_time(F.col("raw"), fields, listener).alias("event_time"))
