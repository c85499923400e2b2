"""Hand-worked boundary cases for the column functions and operators."""

import pytest
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.geometry import area_and_centroid
from meterlytics.functions.values import kwh_to_watts
from meterlytics.operators import completeness as comp
from meterlytics.operators import contracts, filters, gaps, outliers, profiles, resample, usage
from meterlytics.operators.customers import clean_customers, customer_attributes
from meterlytics.plans import heater
from meterlytics import schemas

BASE = 1564628400  # 2019-08-01 03:00:00 UTC, local midnight


def test_local_calendar_fields(spark):
    df = spark.createDataFrame([(1564628399,), (1564628400,)], "datetime long")
    parts = tfn.calendar_parts("datetime")
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).orderBy("day").collect()
    first = [r for r in rows if r.day == 31][0]
    second = [r for r in rows if r.day == 1][0]
    assert (first.year, first.month, first.hour, first.minute, first.weekday, first.slot) == \
        (2019, 7, 23, 59, 2, "23:59")
    assert (second.month, second.hour, second.minute) == (8, 0, 0)


def test_iso_text_to_epoch(spark):
    df = spark.createDataFrame([("2019-08-01 03:00:00Z",), ("junk",)], "t string")
    got = [r[0] for r in df.select(tfn.iso_to_epoch("t")).collect()]
    assert got == [1564628400, None]


def test_energy_to_power(spark):
    assert spark.range(1).select(kwh_to_watts(F.lit(0.25))).first()[0] == pytest.approx(1000.0)


def test_centroid_with_hole(spark):
    square = [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 0.0, "y": 4.0},
               {"x": 0.0, "y": 0.0}],
              [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 2.0},
               {"x": 1.0, "y": 1.0}]]
    df = spark.createDataFrame([(1, [square]), (2, []), (3, [[[{"x": 5.0, "y": 5.0}, {"x": 6.0, "y": 5.0},
                                                             {"x": 5.0, "y": 5.0}]]])],
                               "k int, geometry " + schemas.GEOMETRY.simpleString())
    parts = area_and_centroid("geometry")
    rows = {r.k: r for r in df.select("k", *[c.alias(n) for n, c in parts.items()]).collect()}
    assert rows[1].area == pytest.approx(15.0)
    assert rows[1].centroid_x == pytest.approx(2.0333, abs=1e-4)
    assert rows[1].centroid_y == pytest.approx(2.0333, abs=1e-4)
    assert rows[2].area is None and rows[2].centroid_x is None
    assert rows[3].area is None


def _raw_customers(spark, powers):
    rows = [(str(i), "LOW", "RES-SIMPLE", "1", p, "", "", "", "1", "2", "3", "", "4")
            for i, p in enumerate(powers)]
    return spark.createDataFrame(rows, schemas.CUSTOMER_RECORDS)


def test_customer_power_cap(spark):
    kept = clean_customers(_raw_customers(spark, ["39999", "40000", "", " 500 "]))
    got = sorted((r.customer_id, r.power) for r in kept.collect())
    assert got == [(0, 39999.0), (2, None), (3, 500.0)]


def test_customer_id_spellings(spark):
    # Made-up customer ids for the test, spelled with zero padding, spaces and junk.
    raw = spark.createDataFrame(
        [("0010024031", "", "", "", "", "", "", "", "1", "", "", "", ""),
         (" 10024031 ", "", "", "", "", "", "", "", "", "", "", "", ""),
         ("12a", "", "", "", "", "", "", "", "", "", "", "", "")], schemas.CUSTOMER_RECORDS)
    ids = [r.customer_id for r in clean_customers(raw).collect()]
    assert sorted(ids, key=lambda x: (x is None, x)) == [10024031, 10024031, None]


def test_single_precision_limits(spark):
    df = spark.createDataFrame([(1, 1.13), (2, 2.186), (3, 2.2), (4, None), (5, float("nan"))],
                               "id long, value float")
    capped = sorted(r.id for r in filters.cap_values(df, 1.13).collect())
    dropped = sorted(r.id for r in filters.drop_above(df, 2.186).collect())
    assert capped == [1]
    assert dropped == [1, 2, 4, 5]


def _values(spark, vals, key="id", col="value"):
    return spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(vals)],
                                 f"{key} long, datetime long, {col} double")


def test_outlier_rules(spark):
    df = _values(spark, [0, 0, 0, 10, 20, 30])
    glob = sorted(r.value for r in outliers.trim_global_quantile(df, 0.5).collect())
    assert glob == [0, 0, 0, 10, 20]
    meter = sorted(r.value for r in outliers.trim_meter_quantile(df, 0.5, "value").collect())
    assert meter == [0, 0, 0]
    zeroed = [r.value for r in outliers.zero_meter_outliers(df, 0.5, "value", "id")
              .orderBy("datetime").collect()]
    assert zeroed == [0, 0, 0, 10, 20, 0]
    constant = _values(spark, [5, 5, 5])
    assert outliers.trim_meter_quantile(constant, 0.99, "value").count() == 0


def _r1_input(spark):
    rows = [(1, BASE + 10, 100.0, 220.0), (1, BASE + 40, 300.0, 220.0),
            (1, BASE + 185, 50.0, None), (1, BASE + 240, 80.0, 230.0)]
    return spark.createDataFrame(rows, "id long, datetime long, power double, voltage double")


def test_resample_mean_fill(spark):
    grid = resample.resample_mean_fill(_r1_input(spark), "1 minute", ["power", "voltage"],
                                       bucket="minute_start").orderBy("minute_start").collect()
    assert [r.power for r in grid] == [200, 0, 0, 50, 80]
    assert [r.reconstructed for r in grid] == [False, True, True, True, False]
    assert [r.minute_start - BASE for r in grid] == [0, 60, 120, 180, 240]


def test_resample_max_fill(spark):
    grid = resample.resample_max_fill(_r1_input(spark), "1 minute", "power", "id",
                                      bucket="minute_start").orderBy("minute_start").collect()
    assert [r.power for r in grid] == [300, 0, 0, 50, 80]


def test_imputation(spark):
    grid = resample.resample_mean_fill(_r1_input(spark), "1 minute", ["power", "voltage"],
                                       bucket="minute_start")
    month = F.date_trunc("month", tfn.epoch_to_local("minute_start"))
    mean = resample.impute_group_mean(grid, "power", ["id", month]).orderBy("minute_start")
    assert [r.imputed for r in mean.collect()] == [200, 66, 66, 66, 80]
    nominal = resample.impute_group_mean(grid, "power", ["id", tfn.local_date("minute_start")],
                                         positive_only=True).orderBy("minute_start")
    assert [r.imputed for r in nominal.collect()] == [200, 110, 110, 110, 80]


def test_gap_stats(spark):
    rows = [(BASE + m * 60, "m1", 1.0) for m in (0, 1, 4, 5, 10)] + [(BASE, "m2", 1.0)]
    readings = spark.createDataFrame(rows, "datetime long, meter_id string, apower double")
    meters = spark.createDataFrame([("m1", "fridge"), ("m1", "fridge"), ("m2", "tv")],
                                   "meter_id string, appl_type string")
    stats = {r.meter_id: r for r in gaps.meter_gap_stats(readings, meters).collect()}
    assert (stats["m1"].num_gaps, stats["m1"].mean_gap_s, stats["m1"].span_s) == (2, 240.0, 600)
    assert (stats["m2"].num_gaps, stats["m2"].mean_gap_s, stats["m2"].span_s) == (0, None, 0)


def test_gaps_across_days(spark):
    # Instants on both sides of a chunk edge and a repeated instant.
    day = 86400
    ts = [day - 30, day - 30, day + 100, 3 * day + 5]
    df = spark.createDataFrame([(7, t) for t in ts], "id long, datetime long")
    got = sorted((r.prev_datetime, r.datetime) for r in gaps.find_gaps(df, 60).collect())
    assert got == [(day - 30, day + 100), (day + 100, 3 * day + 5)]


def test_reconstructed_context(spark):
    flags = [False, False, True, False, False]
    rows = [(1, 86400 - 120 + 60 * i, 1.0, f) for i, f in enumerate(flags)]
    grid = spark.createDataFrame(rows, "id long, minute_start long, power double, reconstructed boolean")
    out = gaps.mark_reconstructed_context(grid).orderBy("minute_start").collect()
    assert [r.near_filled for r in out] == [False, True, True, True, False]


def test_reconstructed_context_at_day_end(spark):
    # The filled minute is the last of a day chunk; its next neighbour starts the next chunk.
    flags = [False, True, False, False]
    rows = [(1, 86400 - 120 + 60 * i, 1.0, f) for i, f in enumerate(flags)]
    rows += [(2, 86400 * 2 + 60 * i, 2.0, False) for i in range(3)]
    grid = spark.createDataFrame(rows, "id long, minute_start long, power double, reconstructed boolean")
    out = gaps.mark_reconstructed_context(grid).orderBy("id", "minute_start").collect()
    assert [r.near_filled for r in out] == [True, True, True, False, False, False, False]
    assert [r.observed for r in out][:2] == [1.0, None]
    assert [r.filled_view for r in out][:4] == [1.0, 1.0, 1.0, None]


def test_on_intervals(spark):
    vals = [5, 5, 0, 7, 0, 0, 9]
    grid = spark.createDataFrame([(1, BASE + 60 * i, float(v), False) for i, v in enumerate(vals)],
                                 "id long, minute_start long, power double, reconstructed boolean")
    assert usage.daily_usage(grid).first().on_intervals == 3
    midnight = BASE + 86400
    across = spark.createDataFrame([(1, midnight + d, 9.0, False) for d in (-60, 0, 60)],
                                   "id long, minute_start long, power double, reconstructed boolean")
    assert sorted(r.on_intervals for r in usage.daily_usage(across).collect()) == [1, 1]


def test_two_level_and_pooled_profiles(spark):
    rows = [(1, BASE, 1.0), (2, BASE, 3.0), (1, BASE + 86400, 8.0)]
    df = spark.createDataFrame(rows, "id long, datetime long, value double")
    two = profiles.quarter_hour_profile(df).first()
    assert two.mean_value == pytest.approx(5.0) and two.std_value == pytest.approx(4.2426, abs=1e-4)
    assert profiles.hourly_profile(df, "value").first().mean_value == pytest.approx(4.0)


def test_complete_days(spark):
    day2 = BASE + 86400
    rows = [(1, BASE + 900 * i, 0.1) for i in range(91)] + [(1, day2 + 900 * i, 0.1) for i in range(92)]
    df = spark.createDataFrame(rows, "id long, datetime long, value float")
    kept = comp.keep_complete_days(df, 91)
    assert kept.count() == 92 and kept.first().records_of_day == 92


def test_contract_factor(spark):
    readings = spark.createDataFrame([(1, BASE, 1.0)], "id long, datetime long, value float")
    cust = spark.createDataFrame([(1, 3000.0, 1)], "customer_id long, power double, department int")
    attrs = customer_attributes(cust)
    low = {r.variant: r.over_readings for r in contracts.contracted_power_check(readings, attrs, 0.25).collect()}
    high = {r.variant: r.over_readings for r in contracts.contracted_power_check(readings, attrs, 4.0).collect()}
    assert low["raw"] == 0 and high["raw"] == 1


def test_sparse_meter_filter(spark):
    from meterlytics.plans.heater import dedupe_sparse_filter
    rows = [(BASE + i, 1, 1.0, 220.0) for i in range(1439)] + [(BASE + i, 2, 1.0, 220.0) for i in range(1440)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "datetime long, id long, power double, voltage double")
    kept, counts = dedupe_sparse_filter(df, 1440)
    assert {r.id for r in kept.select("id").distinct().collect()} == {2}
    assert kept.count() == 1440


def test_completeness_bands(spark):
    daily = spark.createDataFrame([(i, c) for i, c in enumerate([72, 73, 91, 92, 96, 97])],
                                  "id long, value long")
    bands = comp.completeness_bands(daily).collect()
    assert [r.meter_days for r in sorted(bands, key=lambda r: r.lo)] == [1, 1, 0, 0, 1, 2]
    assert sum(r.share_pct for r in bands) == pytest.approx(100.0)
    assert [r.lo for r in bands] == sorted([r.lo for r in bands], reverse=True)


def test_histogram(spark):
    daily = spark.createDataFrame([(i, c) for i, c in enumerate([0, 48, 96, 97])], "id long, value long")
    hist = {r.bin: r.meter_days for r in comp.record_count_histogram(daily).collect()}
    assert hist == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1, 7: 0, 8: 0, 9: 0, 10: 1}


def test_monthly_means_by_area(spark):
    totals = spark.createDataFrame([(1, 2020, 1, 100.0), (2, 2020, 1, 200.0), (3, 2020, 1, 600.0)],
                                   "id long, year int, month int, total double")
    cust = spark.createDataFrame([(1, 100.0, 1), (2, 100.0, 2)], "customer_id long, power double, department int")
    got = {r.area: r.mean_total for r in contracts.monthly_mean_by_area(totals, customer_attributes(cust)).collect()}
    assert got == {"capital": 100.0, "rest": 400.0, "all": 300.0}


def test_cohort_and_set_operators(spark):
    from meterlytics.operators import cohorts
    # Made-up meter ids and readings for the test.
    readings = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 10)], "id long, datetime long")
    ids = spark.createDataFrame([(1,), (1,), (3,), (9,)], "id long")
    kept = sorted((r.id, r.datetime) for r in cohorts.keep_cohort(readings, ids).collect())
    assert kept == [(1, 10), (1, 11), (3, 10)]
    assert sorted(r.id for r in cohorts.drop_cohort(readings, ids).collect()) == [2]
    assert sorted(r.id for r in cohorts.union_cohorts(readings, ids).collect()) == [1, 2, 3, 9]
    assert sorted(r.id for r in cohorts.common_meters(readings, ids).collect()) == [1, 3]
    both = cohorts.concat_readings(readings, readings)
    assert both.count() == 8
    assert cohorts.rename_columns(readings, ["meter", "t"]).columns == ["meter", "t"]
    assert cohorts.rename_columns(readings, {"id": "meter"}, drop=["datetime"]).columns == ["meter"]
    assert [r.id for r in cohorts.sort_readings(readings).collect()] == [1, 1, 2, 3]
    assert cohorts.drop_sparse_meters(readings, 2).count() == 2
    assert sorted(r.id for r in cohorts.distinct_values(readings, ["id"]).collect()) == [1, 2, 3]


def test_attribute_joins(spark):
    from meterlytics.operators import cohorts
    readings = spark.createDataFrame([(1, 5.0), (2, 6.0), (0, 7.0)], "id long, value double")
    cust = spark.createDataFrame([(1, 3000.0, 1), (1, 4000.0, 1), (2, 5000.0, 3)],
                                 "customer_id long, power double, department int")
    info = cohorts.with_customer_info(readings, cust).collect()
    assert len(info) == 4 and sorted(r.id for r in info if r.power is None) == [0]
    meters = spark.createDataFrame([("a", "fridge"), ("a", "fridge")], "meter_id string, appl_type string")
    appl = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "meter_id string, apower double")
    typed = cohorts.with_appliance_info(appl, meters).collect()
    assert [(r.meter_id, r.appl_type) for r in typed] == [("a", "fridge")]


def test_fleet_quantiles(spark):
    from meterlytics.operators.quantiles import exact_quantiles, ranked_quantiles
    # Made-up readings for the test: repeats, zeros, a null, a NaN and a long tail.
    vals = [0.0] * 50 + [1500.0 + (i % 37) for i in range(400)] + [float(i * i) for i in range(300)]
    vals += [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "power double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.99, 0.99999, 1.0]
    got = {r.p: r.value for r in ranked_quantiles(df, "power", qs, buckets=8).collect()}
    clean = sorted(v for v in vals if v is not None and v == v)
    for q in qs:
        pos = (len(clean) - 1) * q
        lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(clean) - 1)
        want = clean[lo] + (pos - lo) * (clean[hi] - clean[lo])
        assert got[q] == pytest.approx(want, rel=1e-12, abs=1e-9)
    empty = spark.createDataFrame([(None,)], "power double")
    assert ranked_quantiles(empty, "power", [0.5]).first().value is None
    grouped = exact_quantiles(df.withColumn("id", F.lit(1)), "power", [0.5], by=["id"]).first()
    assert grouped.value == pytest.approx(got[0.5])


def test_heavy_use_days_with_computed_threshold(spark):
    rows = [(1, "2019-08-01", 11, 300.0, 0), (1, "2019-08-02", 12, 100.0, 0),
            (2, "2019-08-01", 20, 0.0, 0), (2, "2019-08-02", 15, 250.0, 200)]
    daily = spark.createDataFrame(rows, "id long, d string, on_intervals long, total_power double, filled long")
    # Mean over days with any use: (300 + 100 + 250) / 3 = 216.67.
    got = usage.heavy_use_days(daily, more_than=10, min_total=None, max_filled=144).collect()
    assert [(r.id, r.d) for r in got] == [(1, "2019-08-01")]
    assert usage.heavy_use_days(daily, more_than=11, min_total=None).count() == 0


def test_days_begin_where_the_clock_skips_midnight(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2004-09-18', DATE'2004-09-20')) AS day")
    got = [r[0] for r in days.select(tfn.date_to_epoch("day")).collect()]
    assert got == [1095476400, 1095562800, 1095645600]  # 19 September began at 01:00


def test_runs_hold_the_grid_in_one_row_per_stretch(spark):
    rows = [(BASE + 60, 1, 4.0), (BASE + 86400 * 40, 1, 8.0), (BASE, None, 2.0), (BASE + 180, None, 6.0)]
    df = spark.createDataFrame(rows, "datetime long, id long, power double")
    runs = resample.resample_mean_fill(df, "1 minute", ["power"], times="n")
    assert runs.count() < 60  # about one a day, not one a minute
    grid = resample.resample_mean_fill(df, "1 minute", ["power"])
    month = tfn.month_start("bucket")
    mean = resample.impute_group_mean(grid, "power", ["id", month])
    from_runs = resample.expand_runs(resample.impute_group_mean(runs, "power", ["id", month], times="n"), "1 minute", "bucket", "n")
    assert grid.count() == 86400 * 40 // 60 + 4
    key = lambda r: (r.id or 0, r.bucket)
    for a, b in zip(sorted(mean.collect(), key=key), sorted(from_runs.collect(), key=key), strict=True):
        assert (a.id, a.bucket, a.power, a.reconstructed) == (b.id, b.bucket, b.power, b.reconstructed)
        assert a.imputed == pytest.approx(b.imputed)


def test_minutes_are_aggregated_by_meter_and_day(spark):
    days = 400
    df = spark.range(days * 24).select((BASE + F.col("id") * 3600).alias("datetime"), (F.col("id") % 1 + 1).alias("id"), F.lit(1.0).alias("power"))
    kept = outliers.trim_meter_quantile(df, 1.0, "power", "id", inclusive=True)
    minutes = resample.bucket_aggregate(kept, "id", "datetime", "1 minute", {"power": F.avg("power")}, by_day=True)
    grid = resample.resample_mean_fill(kept, "1 hour", ["power"])
    for out in (minutes, grid):  # one meter's series is spread over the tasks
        sizes = out.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == days * 24
        assert len(sizes) == 8 and max(r["count"] for r in sizes) < days * 24 / 3


def test_owners_readings_are_found_without_gathering_them_by_meter(spark, tmp_path):
    spark.createDataFrame([(BASE, 1, 0.5), (BASE, 2, 0.7), (BASE + 900, 1, None)], "datetime long, id long, value float"
                          ).write.parquet(str(tmp_path / "household_readings.parquet"))
    spark.createDataFrame([(BASE, 1, 9.0, 230.0), (BASE + 60, 1, 8.0, 230.0)],
                          "datetime long, id long, power double, voltage double"
                          ).write.parquet(str(tmp_path / "heater_readings.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        owners = heater.owner_totals(spark, str(tmp_path))
        assert "SortMergeJoin" not in owners._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.datetime for r in owners.collect()) == [BASE, BASE + 900]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
