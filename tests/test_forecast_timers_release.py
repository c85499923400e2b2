"""Day-ahead forecasts, timer days and the released data set: laws, error and hand-worked cases.

All readings and links in the small cases are made up for the tests.
"""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators.forecast import day_ahead_forecast
from meterlytics.operators.timers import timed_ranges, with_timed
from meterlytics.plans import demand, release

DAY = dt.date(2020, 3, 10)
SLOTS = "id bigint, slot_start bigint, kwh double"


def slot(days_before: int, minutes: int = 600) -> int:
    return tfn.first_instant(DAY - dt.timedelta(days=days_before)) + 60 * minutes


def forecasts(spark, rows):
    found = day_ahead_forecast(spark.createDataFrame(rows, SLOTS), DAY).collect()
    return {(r.id, r.slot_start): r.forecast for r in found}


def test_forecast_is_the_median_of_the_hour_on_the_days_before(spark):
    past = [(1, slot(n, 600 + 15 * k), float(n * n + k)) for n in (1, 2, 5, 28) for k in range(3)]
    other = [(1, slot(29), 1e6), (1, slot(3, 540), 1e6), (1, slot(3, 660), 1e6)]
    today = [(1, slot(0, 615), 9.0), (1, slot(0, 630), 9.0), (2, slot(0), 9.0), (2, slot(0, 0), 9.0)]
    got = forecasts(spark, past + other + today)
    assert got[1, slot(0, 615)] == got[1, slot(0, 630)] == statistics.median(v for _, _, v in past)
    assert got[2, slot(0)] == pytest.approx(statistics.mean(v for _, _, v in past))
    assert got[2, slot(0, 0)] == 0 and len(got) == 4


def test_a_day_changes_no_forecast_up_to_itself(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    slots = demand.metered_slots(spark, folder).cache()
    last = tfn.date_of(slots.agg(F.max("slot_start")).first()[0])
    first, changed = last - dt.timedelta(days=9), last - dt.timedelta(days=5)
    noise = F.when(tfn.local_date("slot_start") == F.lit(changed), F.col("kwh") * 7 + 1).otherwise(F.col("kwh"))
    runs = [{(r.id, r.slot_start): r.forecast for r in day_ahead_forecast(x, first).collect()}
            for x in (slots, slots.withColumn("kwh", noise))]
    until = tfn.first_instant(changed + dt.timedelta(days=1))
    assert runs[0].keys() == runs[1].keys()
    assert all(runs[1][k] == pytest.approx(v) for k, v in runs[0].items() if k[1] < until)
    assert any(runs[1][k] != pytest.approx(v) for k, v in runs[0].items() if k[1] >= until)


def test_forecast_beats_the_value_of_a_week_before(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = demand.household_day_ahead_forecast(spark, folder).cache()
    week = demand.metered_slots(spark, folder).select("id", (F.col("slot_start") + 7 * 86400).alias("slot_start"), "kwh")
    n, error, plain = found.join(week, ["id", "slot_start"]).agg(
        F.count("*"), F.avg(F.abs(F.col("forecast_kwh") - F.col("actual_kwh"))),
        F.avg(F.abs(F.col("kwh") - F.col("actual_kwh")))).first()
    assert n > 1000 and error < 0.8 * plain
    assert found.where("forecast_kwh IS NULL OR isnan(forecast_kwh)").count() == 0


def test_timer_ranges_merge_and_reversed_ones_cover_nothing(spark):
    links = [(1, "2020-01-01", "2020-01-10"), (1, " 2020-01-05\t", "2020-01-20"), (1, "2020-01-02", "2020-01-03"),
             (1, "2020-03-01", "2020-02-01"), (2, "", "2020-01-05"), (2, "2020-02-30", None), (3, "2020-05-01", "soon"),
             (1, "2020-01-01", "2020-01-10")]
    table = spark.createDataFrame(links, "id bigint, valid_from string, valid_to string")
    ranges = timed_ranges(table).select("id", F.col("first").cast("string"), F.col("last").cast("string"))
    got = {tuple(r) for r in ranges.collect()}
    assert got == {(1, "2020-01-01", "2020-01-20"), (2, "0001-01-01", "9999-12-31"), (3, "2020-05-01", "9999-12-31")}
    days = spark.createDataFrame([(1, dt.date(2020, 1, 20)), (1, dt.date(2020, 1, 21)), (2, dt.date(1999, 1, 1)),
                                  (3, dt.date(2020, 4, 30)), (4, dt.date(2020, 1, 1))], "id bigint, day date")
    assert {(r.id, r.timed) for r in with_timed(days, table).collect()} == {
        (1, True), (1, False), (2, True), (3, False), (4, False)}


def test_release_is_repeatable_and_stores_rejected_links(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    runs = [str(tmp_path / name) for name in "ab"]
    manifest = [sorted(map(tuple, release.release_data_set(spark, folder, out).collect())) for out in runs]
    assert manifest[0] == manifest[1] and len(manifest[0]) == 8
    for name in [*release.TABLES, "rejected_timer_links", "rejected_customer_meter_links"]:
        first, second = (spark.read.parquet(os.path.join(out, name)) for out in runs)
        assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    for name, key in (("timer_links", "id"), ("customer_meter_links", "customer_id")):
        kept, rejected = (spark.read.parquet(os.path.join(runs[0], x + name)) for x in ("", "rejected_"))
        raw = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).distinct()
        assert raw.exceptAll(kept.unionByName(rejected)).count() == 0 and raw.count() == kept.count() + rejected.count()
        known = spark.read.parquet(os.path.join(runs[0], "customer_records")).select(F.col("customer_id").alias(key))
        assert kept.join(known, key, "left_anti").count() == rejected.join(known, key, "left_semi").count() == 0
    months = [x for x in os.listdir(os.path.join(runs[0], "household_readings")) if x.startswith("month=")]
    assert len(months) > 6
