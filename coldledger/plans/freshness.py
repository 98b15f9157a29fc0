"""Freshness of the published reports, read from the refresh log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Age after which a successful refresh counts as stale.
STALE_AFTER_HOURS = 30


def last_refresh(log: DataFrame) -> DataFrame:
    """The log record with the largest id (not the latest ran_at); empty log, no row."""
    return log.orderBy(F.col("id").desc()).limit(1)


def _micros(ts: F.Column) -> F.Column:
    return F.unix_micros(ts.cast("timestamp_ntz").cast("timestamp"))


def _now(now: dt.datetime) -> F.Column:
    return F.lit(now).cast("timestamp_ntz")


def refresh_state(log: DataFrame, now: dt.datetime) -> DataFrame:
    """One row: ran_at, status, age in hours and state unknown / fail / stale / ok.

    'fail' is any non-empty status other than exactly 'success', so runs on sample
    data count as failures.
    """
    one = log.sparkSession.range(1).select(F.lit(1).alias("__k"))
    last = last_refresh(log).select("ran_at", "status").withColumn("__k", F.lit(1))
    row = one.join(last, "__k", "left")
    age = (_micros(_now(now)) - _micros(F.col("ran_at"))).cast("double") / 3.6e9
    status = F.col("status")
    state = (
        F.when(F.col("ran_at").isNull(), F.lit("unknown"))
        .when(status.isNotNull() & (status != "") & (status != "success"), F.lit("fail"))
        .when(age > STALE_AFTER_HOURS, F.lit("stale"))
        .otherwise(F.lit("ok"))
    )
    return row.select("ran_at", "status", age.alias("age_hours"), state.alias("state"))


def age_text(ran_at: F.Column, now: dt.datetime) -> F.Column:
    """'just now', '<m> min ago', '<h> hr ago', 'yesterday' or '<d> days ago'.

    Minutes, hours and days are each rounded to the nearest whole number, halves up.
    """
    minutes = (_micros(_now(now)) - _micros(ran_at)).cast("double") / 6e7
    m = F.floor(minutes + 0.5)
    h = F.floor(m / 60 + 0.5)
    d = F.floor(h / 24 + 0.5)
    return (
        F.when(ran_at.isNull(), F.lit(None))
        .when(m < 1, F.lit("just now"))
        .when(m < 60, F.concat(m.cast("bigint").cast("string"), F.lit(" min ago")))
        .when(h < 24, F.concat(h.cast("bigint").cast("string"), F.lit(" hr ago")))
        .when(d == 1, F.lit("yesterday"))
        .otherwise(F.concat(d.cast("bigint").cast("string"), F.lit(" days ago")))
    )


def refresh_age_text(log: DataFrame, now: dt.datetime) -> DataFrame:
    """Every log record with the wording of how long ago it ran."""
    return log.select("id", "ran_at", age_text(F.col("ran_at"), now).alias("age_text"))
