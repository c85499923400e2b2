"""Level shifts and appliance estimates: hand-worked cases and laws, on readings made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators.disaggregation import estimate_from_total
from meterlytics.operators.shifts import level_shifts
from meterlytics.plans import heater, homes

DAY = dt.date(2020, 3, 10)


def shifts(spark, series):
    rows = [(meter, DAY + dt.timedelta(days=i), float(x)) for meter, levels in series.items() for i, x in enumerate(levels)]
    return {r.id: r for r in level_shifts(spark.createDataFrame(rows, "id bigint, day date, level double")).collect()}


def test_level_shift_finds_the_day_and_leaves_out_short_series(spark):
    found = shifts(spark, {1: [2.0] * 10 + [0.5] * 20, 2: [1.0] * 13, 3: [0.1] * 14, 4: [5.0] + [1.0] * 19,
                           5: [0.0] * 15, 6: [1, 0] * 10})
    one = found[1]
    assert (one.change_day, one.days_before, one.days_after) == (DAY + dt.timedelta(days=10), 10, 20)
    assert (one.level_before, one.level_after, one.explained) == pytest.approx((2.0, 0.5, 1.0))
    assert 2 not in found and found[3].days_before == found[5].days_before == 7
    assert found[3].explained is None and found[5].explained is None
    assert found[4].days_before == 7 and 0 < found[4].explained < 1
    assert found[6].days_before == 7, "equally good days: the earliest"


def test_estimates_follow_the_total_and_ignore_their_own_date(spark, data_root):
    found = homes.home_load_disaggregation(spark, os.path.join(data_root, "sf0.01")).cache()
    usual = found.groupBy("meter_id").agg(F.median("actual_w").alias("usual"))
    n, error, plain = found.join(usual, "meter_id").agg(
        F.count("*"), F.avg(F.abs(F.col("estimated_w") - F.col("actual_w"))),
        F.avg(F.abs(F.col("usual") - F.col("actual_w")))).first()
    assert n >= 1000 and error < plain
    day = tfn.local_date("slot_start")
    changed = found.groupBy(day.alias("day")).count().orderBy(F.desc("count"), "day").first()["day"]
    slots = found.drop("estimated_w")
    other = slots.withColumn("actual_w", F.when(day == F.lit(changed), F.col("actual_w") * 3 + 500).otherwise(F.col("actual_w")))
    before, after = ({(r.meter_id, r.slot_start): r.estimated_w for r in x.where(day == F.lit(changed)).collect()}
                     for x in (found, estimate_from_total(other)))
    assert before and after == pytest.approx(before)


def test_estimate_of_a_meter_without_other_dates(spark):
    start = tfn.first_instant(DAY)
    alone = [("a", start, 1000.0, 250.0)]
    schema = "meter_id string, slot_start bigint, total_w double, actual_w double"
    assert estimate_from_total(spark.createDataFrame(alone, schema)).first().estimated_w == 0
    rows = alone + [("b", start + 86400, 100.0, 10.0)]
    found = {r.meter_id: r.estimated_w for r in estimate_from_total(spark.createDataFrame(rows, schema)).collect()}
    assert found == pytest.approx({"a": 100.0, "b": 25.0})


def test_movable_energy_agrees_with_the_profile_by_timer(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    movable = heater.heater_peak_shift_potential(spark, folder).agg(F.sum("movable_kwh")).first()[0]
    untimed = heater.heater_profile_by_timer(spark, folder).where("NOT timed AND hour BETWEEN 17 AND 22")
    assert movable == pytest.approx(untimed.agg(F.sum(F.col("minutes") * F.col("mean_w") / 60000)).first()[0])
