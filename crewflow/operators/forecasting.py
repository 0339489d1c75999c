"""Forecast of new jobs per skill and day, from the weeks before.

Half of a forecast is what the skill itself had on that weekday. The other
half is its demand on any day, scaled by how busy the weekday is over all
skills, which steadies skills with few jobs. Recent weeks weigh more.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C

WEEK = 7
# Weight of a week relative to the one after it.
FADING = 0.7


def daily_demand(job_requests: DataFrame) -> DataFrame:
    """``required_skill, day, jobs``: complete create-job calls per skill and UTC day; days without any are left out."""
    return (job_requests.dropna(subset=["customer_name", "location", "required_skill"])
            .groupBy("required_skill", C.utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("jobs")))


def forecast_week(demand: DataFrame, last: date | None = None) -> DataFrame:
    """``required_skill, day, expected_jobs`` for the seven days after ``last``, by default the last day of ``demand``.

    ``demand`` holds rows of ``daily_demand`` up to that day. Without any, there is no forecast.
    """
    first, latest = demand.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return demand.select("required_skill", "day", F.lit(0.0).alias("expected_jobs"))
    last = last or latest
    # Weekdays are numbered back from the last day, so that 0 is its own.
    weights = [0.0] * WEEK
    for age in range((last - first).days + 1):
        weights[age % WEEK] += FADING ** (age // WEEK)
    age = F.date_diff(F.lit(last), "day")
    faded = F.col("jobs") * F.pow(F.lit(FADING), F.floor(age / WEEK))
    skills = demand.groupBy("required_skill").agg(
        *[F.sum(F.when(age % WEEK == weekday, faded).otherwise(0.0)).alias(f"on_{weekday}") for weekday in range(WEEK)])
    totals = skills.agg(*[F.sum(column) for column in skills.columns[1:]]).first()
    all_days = sum((F.col(f"on_{weekday}") for weekday in range(WEEK)), F.lit(0.0)) / sum(weights)
    mean = sum(totals) / sum(weights)
    days = []
    for ahead in range(1, WEEK + 1):
        weekday = -ahead % WEEK
        expected = all_days
        if weights[weekday]:
            busy = totals[weekday] / weights[weekday] / mean
            expected = (F.col(f"on_{weekday}") / weights[weekday] + all_days * busy) / 2
        days.append(F.struct(F.lit(last + timedelta(ahead)).alias("day"), expected.alias("expected_jobs")))
    return skills.select("required_skill", F.inline(F.array(*days)))


def forecast_error(demand: DataFrame) -> DataFrame:
    """Squared errors over the last seven days: ``from_day, forecast_error, repeated_week_error``.

    The forecast sees only the days before them. The other error is that of
    taking each day's demand from a week earlier. Without earlier days, there is no row.
    """
    latest = demand.agg(F.max("day")).first()[0]
    start = latest and latest - timedelta(WEEK - 1)
    before = demand.where(F.col("day") < F.lit(start))
    forecast = forecast_week(before, start and start - timedelta(1))
    week_before = (before.where(F.col("day") >= F.lit(start and start - timedelta(WEEK)))
                   .select("required_skill", F.date_add("day", WEEK).alias("day"), F.col("jobs").alias("repeated")))
    keys = ["required_skill", "day"]
    both = (demand.where(F.col("day") >= F.lit(start)).join(forecast, keys, "full").join(week_before, keys, "full")
            .na.fill(0, ["jobs", "expected_jobs", "repeated"]))
    return (both.agg(F.lit(start).cast("date").alias("from_day"),
                     F.sum(F.pow(F.col("expected_jobs") - F.col("jobs"), 2)).alias("forecast_error"),
                     F.sum(F.pow(F.col("repeated") - F.col("jobs"), 2)).alias("repeated_week_error"))
            .where(F.lit(not before.isEmpty())))
