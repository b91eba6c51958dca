"""Health of the keyed item source, from its request log.

Days and hours are taken in UTC from the epoch seconds of ``requested_at``, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import small_side
from tessera.sources.fetch import NO_ANSWER


def utc_date(ts) -> "F.Column":
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def retry_stats(fetches: DataFrame) -> DataFrame:
    """Per requested code: requests, failures, greatest attempt, first request, first success."""
    ok = F.col("http_status") == 200
    return fetches.groupBy("codigo_pdm").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~ok).alias("n_failed"),
        F.max("attempt").alias("max_attempt"),
        F.min("requested_at").alias("first_requested_at"),
        F.min(F.when(ok, F.col("requested_at"))).alias("first_success_at"),
    )


def error_summary(fetches: DataFrame) -> DataFrame:
    """Requests and distinct codes per UTC day and response status."""
    return fetches.groupBy(utc_date("requested_at").alias("request_date"), "http_status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("codigo_pdm").alias("n_codes"),
    )


def daily_arrivals(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC day of successful requests: requests, records, and items seen for the first time.

    Records are counted per request before the join, so a request carrying many records
    joins as one row. An item is new on the day of its earliest counted record.
    """
    ok = fetches.where(F.col("http_status") == 200).select(
        "request_id", "requested_at", utc_date("requested_at").alias("day")
    )
    per_request = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    days = ok.join(per_request, "request_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_records"),
    )
    first_seen = (
        records.where(F.col("codigoItem").isNotNull())
        .select("request_id", "codigoItem")
        .join(small_side(ok), "request_id", "inner")
        .groupBy("codigoItem")
        .agg(F.min("requested_at").alias("_first"))
        .groupBy(utc_date("_first").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_new_items"))
    )
    return days.join(first_seen, "day", "left").select(
        "day", "n_requests", "n_records", F.coalesce("n_new_items", F.lit(0)).alias("n_new_items")
    )


def key_outcomes(log: DataFrame, n_records: DataFrame) -> DataFrame:
    """What became of each key of a live fetch: ``codigo_pdm, n_attempts, n_timeouts, request_id, n_records, status``.

    ``log`` is the log of ``fetch_keys`` and ``n_records`` gives the records per ``request_id``. ``status``
    is ``ok``, ``empty`` for a success without records, and else ``timeout`` or ``error`` by the last attempt.
    """
    ok = F.col("http_status") == 200
    keys = log.groupBy("codigo_pdm").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("http_status") == NO_ANSWER).alias("n_timeouts"),
        F.max(F.when(ok, F.col("request_id"))).alias("request_id"),
        F.max_by("http_status", "attempt").alias("last"),
    )
    n = F.coalesce("n_records", F.lit(0)).cast("bigint")
    failed = F.when(F.col("last") == NO_ANSWER, "timeout").otherwise("error")
    return keys.join(n_records, "request_id", "left").select(
        "codigo_pdm", "n_attempts", "n_timeouts", "request_id", n.alias("n_records"),
        F.when(n > 0, "ok").when(F.col("request_id").isNotNull(), "empty").otherwise(failed).alias("status"),
    )
