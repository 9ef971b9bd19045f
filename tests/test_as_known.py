"""Features as known on each day, against a panel built for every single day."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tickframe import jobs
from tickframe.operators.market import market_context
from tickframe.operators.versions import merge_bar_versions
from tickframe.plans.features import feature_names, forecast_features
from tickframe.sources import tables

SCHEMA = ("ticker string, date date, loaded_at timestamp, bar_id long, adj_open double, adj_high double, adj_low double, "
          "adj_close double, adj_volume double")


def made_up_versions(first: datetime.date, days: int) -> list[tuple]:
    """A clean ticker, one with late corrections and resent rows, and one whose history was loaded late."""
    rng = random.Random(5)
    rows = []

    def deliver(ticker, day, delay):
        loaded = datetime.datetime.combine(first + datetime.timedelta(day + delay), datetime.time(rng.randrange(24)), datetime.timezone.utc)
        prices = [round(rng.uniform(10, 90), 2) for _ in range(5)]
        rows.append((ticker, first + datetime.timedelta(day), loaded, len(rows), *prices))

    for day in range(days):
        deliver("clean", day, 0)
        deliver("restated", day, 0)
        deliver("backfilled", day, max(0, 110 - day))
        if day in (20, 104, 105, 118):
            deliver("restated", day, 6)
            rows.append(rows[-1])
        if day == 60:
            deliver("restated", day, 0)
            deliver("restated", day, 55)
            deliver("restated", day, -1)        # loaded the day before its date
    return rows


@pytest.fixture(scope="module")
def context(spark, data_dir):
    return market_context(tables.read_context_series(spark, os.path.join(data_dir, "sf0.01"))).cache()


def as_rows(df):
    names = ["ticker", "date", *feature_names(), "price_rise_next"]
    return {(r.ticker, r.date): tuple(r)[2:] for r in df.select(*names).collect()}


def test_the_job_has_one_row_a_day_and_none_before_a_backfill(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.features_as_known(spark, folder).select("ticker", "date").cache()
    assert rows.count() == rows.distinct().count() > 0
    first_load = tables.read_bars(spark, folder).groupBy("ticker", "date").agg(F.min(F.to_date("loaded_at")).alias("loaded"))
    assert rows.join(first_load, ["ticker", "date"]).where("loaded > date").count() == 0
