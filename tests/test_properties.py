"""Checks of jobs whose result is not fixed exactly: error bounds, round trips, restarts."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from compare import normalize

from meterlytics.plans import clustering, extracts, heater, household
from meterlytics.plans.common import household as household_table
from meterlytics.sources import files
from meterlytics.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, v, p, tol=0.001):
    n = len(values)
    le = bisect.bisect_right(values, v) / n
    lt = bisect.bisect_left(values, v) / n
    return le >= p - tol and lt <= p + tol


def test_approx_quantile_curve_bounds(spark, sf):
    powers = sorted(r[0] for r in heater.common.heaters(spark, sf)
                    .where(F.col("power").isNotNull() & ~F.isnan("power")).select("power").collect())
    curve = heater.approx_quantile_curve(spark, sf).orderBy("p").collect()
    assert len(curve) == 501
    values = set(powers)
    prev = None
    for row in curve:
        assert row.value in values
        assert _rank_ok(powers, row.value, row.p)
        assert prev is None or row.value >= prev
        prev = row.value
    assert curve[-1].value == powers[-1]


def test_approx_global_trim_bound(spark, sf):
    out = household.approx_global_quantile_trim(spark, sf)
    bound = out.select("bound").distinct().collect()
    assert len(bound) == 1
    b = bound[0][0]
    pos = sorted(float(r[0]) for r in household_table(spark, sf)
                 .where((F.col("value") > 0) & ~F.isnan("value")).select("value").collect())
    assert _rank_ok(pos, b, 0.99)
    expected = household_table(spark, sf).where(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value").cast("double") <= b)).count()
    assert out.count() == expected


def test_approx_distinct_meters_per_day(spark, sf):
    est = {r.day: (r.meters_estimate, r.readings)
           for r in household.approx_distinct_meters_per_day(spark, sf).collect()}
    exact = household.daily_record_counts(spark, sf).groupBy("day").agg(
        F.count("*").alias("m")).collect()
    rows = household_table(spark, sf).groupBy(
        household.tfn.local_date("datetime").alias("day")).count().collect()
    counts = {r.day: r[1] for r in rows}
    assert set(est) == {r.day for r in exact}
    for r in exact:
        e, n = est[r.day]
        assert n == counts[r.day]
        if r.m <= 100:
            assert e == r.m
        else:
            assert abs(e - r.m) <= 0.05 * r.m


def test_meter_sample_is_exact_and_reproducible(spark, sf, tmp_path):
    src = household_table(spark, sf)
    ids = src.select("id").distinct().count()
    a = extracts.meter_sample_extract(spark, sf, n=20, seed=3, out_dir=str(tmp_path / "a"))
    b = extracts.meter_sample_extract(spark, sf, n=20, seed=3, out_dir=str(tmp_path / "b"))
    chosen = {r.id for r in a.select("id").distinct().collect()}
    assert len(chosen) == min(20, ids)
    assert chosen == {r.id for r in b.select("id").distinct().collect()}
    mine = src.where(F.col("id").isin(list(chosen)))
    assert normalize(mine.collect()) == normalize(a.select(*src.columns).collect())
    assert all(name.startswith("month=") for name in os.listdir(tmp_path / "a") if not name.startswith(("_", ".")))
    all_ids = extracts.sample_meters(src, n=10 ** 6).select("id").distinct().count()
    assert all_ids == ids


def test_load_shapes_cover_every_day(spark, sf):
    out = clustering.load_shape_clustering(spark, sf, k=3)
    assert out.count() == clustering.day_slots(household_table(spark, sf)).count()
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2, None}
    assert out.where("(cluster IS NULL) <> (daily_kwh <= 0) OR peak_slot NOT BETWEEN 0 AND 95").count() == 0
    again = clustering.load_shape_clustering(spark, sf, k=3)
    assert normalize(out.collect()) == normalize(again.collect())


def test_morning_and_evening_days_part_despite_missing_slots(spark):
    # Made-up readings for the test: use at 06:00 or 20:00 local time (UTC-3), with every seventh slot missing.
    rows = []
    for meter in range(20):
        peak = 24 if meter % 2 else 80
        rows += [(1564628400 + slot * 900, meter, 2.0 if abs(slot - peak) < 6 else 0.1)
                 for slot in range(96) if (slot + meter) % 7]
    rows.append((1564628400, 99, 0.0))
    days = clustering.day_slots(spark.createDataFrame(rows, "datetime long, id long, value double"))
    found = {r.id: r.cluster for r in clustering.cluster_day_shapes(clustering.day_shapes(days), k=2).collect()}
    assert found.pop(99) is None
    assert len({found[i] for i in range(0, 20, 2)}) == len({found[i] for i in range(1, 20, 2)}) == 1
    assert found[0] != found[1]


def test_reading_csv_round_trip_with_odd_values(spark, tmp_path):
    # Made-up readings for the test: repeats, an empty value, NaN, a clock-reset instant, a negative.
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text("datetime,id,value\n1564628400,7,0.25\n1564628400,7,0.25\n1564629300,7,\n")
    (folder / "b.csv").write_text("datetime,id,value\n946684800,0,NaN\n1564630200,8,-0.001\n")
    table = files.csv_to_parquet(spark, str(folder / "*.csv"), str(tmp_path / "t"))
    rows = sorted((r.datetime, r.id, r.value) for r in table.collect())
    assert len(rows) == 5
    assert rows[0] == (946684800, 0, None)
    assert [r for r in rows if r[1] == 7].count((1564628400, 7, 0.25)) == 2
    (folder / "c.csv").write_text("datetime,id,value\n1564631100,9,1.0\n")
    skipped = files.csv_to_parquet(spark, str(folder / "*.csv"), str(tmp_path / "t"), if_exists="skip")
    assert skipped.count() == 5
    local = table.where(F.col("datetime") == 946684800).first().local_time
    assert str(local) == "1999-12-31 21:00:00"


def test_headerless_and_report_readers(spark, tmp_path):
    (tmp_path / "h.csv").write_text("1564628400,7,0.5\n1564628400,7,0.5\n")
    rows = files.read_headerless_csv(spark, str(tmp_path / "h.csv")).collect()
    assert len(rows) == 2 and rows[0].value == 0.5
    (tmp_path / "p.csv").write_text("datetime,datetime,value\n0,15,0.125\n23,45,1.000\n")
    prof = files.read_profile_csv(spark, str(tmp_path / "p.csv")).orderBy("hour").collect()
    assert [(r.hour, r.minute, r.value, r.slot) for r in prof] == [(0, 15, 0.125, "00:15"),
                                                                    (23, 45, 1.0, "23:45")]
    (tmp_path / "d.csv").write_text("id,datetime,value\n7,2019-08-01,96\n")
    d = files.read_daily_counts_csv(spark, str(tmp_path / "d.csv")).first()
    assert (d.id, str(d.day), d.value) == (7, "2019-08-01", 96)


def test_census_json_round_trip(spark, data_root, tmp_path):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "census_sections.parquet"))
    src.write.json(str(tmp_path / "j"))
    back = files.read_census_areas(spark, str(tmp_path / "j"))
    assert sorted(map(str, back.collect())) == sorted(map(str, src.collect()))
    assert files.read_census_areas(spark, str(tmp_path / "j"), department=1).count() == \
        src.where("department = 1").count()


def _land(folder, name, text):
    (folder / name).write_text(text)


def test_streaming_counts_survive_restarts_and_late_rows(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    parts, ckpt = str(tmp_path / "parts"), str(tmp_path / "ckpt")
    _land(src, "1.csv", "datetime,id,value\n1564628400,1,0.5\n1564628400,1,0.5\n1564628400,2,\n")
    stream_jobs.stream_daily_record_counts(spark, str(src), parts, ckpt)
    stream_jobs.stream_daily_record_counts(spark, str(src), parts, ckpt)
    # A late row for the same day arrives in a later file.
    _land(src, "2.csv", "datetime,id,value\n1564630000,1,0.7\n1564714800,1,NaN\n")
    stream_jobs.stream_daily_record_counts(spark, str(src), parts, ckpt)
    got = {(r.id, str(r.day)): r.value for r in stream_jobs.read_daily_record_counts(spark, parts).collect()}
    assert got == {(1, "2019-08-01"): 3, (2, "2019-08-01"): 0, (1, "2019-08-02"): 0}


@pytest.mark.parametrize("start, read, merge", [
    (stream_jobs.stream_daily_record_counts, stream_jobs.read_daily_record_counts, stream_jobs.merge_daily_counts),
    (stream_jobs.stream_fleet_quarter_hour_means, stream_jobs.read_fleet_quarter_hour_means, stream_jobs.merge_fleet_means)])
def test_compaction_between_batches_changes_no_result(spark, tmp_path, start, read, merge):
    src = tmp_path / "in"
    src.mkdir()
    plain, compacted = tmp_path / "plain", tmp_path / "compacted"

    def results():
        return [normalize(read(spark, str(x / "parts")).collect()) for x in (plain, compacted)]

    for i in range(5):
        _land(src, f"{i}.csv", f"datetime,id,value\n1564628400,1,0.{i + 1}\n{1564628400 + 900 * i},2,0.5\n")
        start(spark, str(src), str(plain / "parts"), str(plain / "ckpt"))
        start(spark, str(src), str(compacted / "parts"), str(compacted / "ckpt"), compact_every=2)
    one, other = results()
    assert one == other and one
    folder = compacted / "parts" / "_compacted"
    assert sorted(os.listdir(folder)) == ["up_to=1", "up_to=3"]
    files_read = {os.path.basename(os.path.dirname(f)) for f in read(spark, str(compacted / "parts")).inputFiles()}
    assert files_read == {"up_to=3", "batch_id=4"}
    # A compaction that was stopped part-way has no marker: it is passed over, and made anew later.
    stream_jobs.compact_partials(spark, str(compacted / "parts"), merge)
    os.remove(folder / "up_to=4" / "_SUCCESS")
    assert results() == [one, one]
    stream_jobs.compact_partials(spark, str(compacted / "parts"), merge)
    assert results() == [one, one] and (folder / "up_to=4" / "_SUCCESS").exists()


def test_streaming_gap_alerts_revise_split_gaps(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    parts, ckpt = str(tmp_path / "parts"), str(tmp_path / "ckpt")
    _land(src, "1.csv", "datetime,id,power,voltage\n0,1,1.0,220\n10000,1,1.0,220\n20000,1,,\n"
                        "0,2,5.0,230\n100,2,5.0,230\n")
    stream_jobs.stream_heater_gap_alerts(spark, str(src), parts, ckpt)
    first = sorted((r.id, r.prev_datetime, r.datetime)
                   for r in stream_jobs.read_heater_gap_alerts(spark, parts).collect())
    assert first == [(1, 0, 10000), (1, 10000, 20000)]
    # A late row splits the first gap; a repeated run of the same files changes nothing.
    _land(src, "2.csv", "datetime,id,power,voltage\n5000,1,1.0,220\n9000,2,5.0,230\n")
    stream_jobs.stream_heater_gap_alerts(spark, str(src), parts, ckpt)
    stream_jobs.stream_heater_gap_alerts(spark, str(src), parts, ckpt)
    second = sorted((r.id, r.prev_datetime, r.datetime)
                    for r in stream_jobs.read_heater_gap_alerts(spark, parts).collect())
    assert second == [(1, 0, 5000), (1, 5000, 10000), (1, 10000, 20000), (2, 100, 9000)]
    # Late rows on both sides of midnight split one gap.
    for name, instants in (("3.csv", (80000, 95000)), ("4.csv", (86000, 87000))):
        _land(src, name, "datetime,id,power,voltage\n" + "".join(f"{t},3,1.0,220\n" for t in instants))
        stream_jobs.stream_heater_gap_alerts(spark, str(src), parts, ckpt)
    third = {(r.prev_datetime, r.datetime) for r in stream_jobs.read_heater_gap_alerts(spark, parts).collect() if r.id == 3}
    assert third == {(80000, 86000), (87000, 95000)}
    # Only the folders of the days asked for are read.
    one_day = stream_jobs.instants_of_days(spark, parts + "/instants", [0])
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "days_from#" in plan.split("PartitionFilters: [")[1].split("]")[0]



def test_streaming_ingest_each_file_once(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(src, "1.csv", "datetime,id,value\n1564628400,1,0.5\n")
    stream_jobs.ingest_files(spark, str(src), table, ckpt)
    _land(src, "2.csv", "datetime,id,value\n1564628400,1,0.5\n1564629300,2,NaN\n")
    stream_jobs.ingest_files(spark, str(src), table, ckpt)
    stream_jobs.ingest_files(spark, str(src), table, ckpt)
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r.value is None) == 1


def test_skip_rewrites_an_uncommitted_target(spark, tmp_path):
    # A folder left by a stopped job: data files but no commit marker (made up for the test).
    target = tmp_path / "t"
    spark.createDataFrame([(1, 1, 0.5)], "datetime long, id long, value float").write.parquet(str(target))
    os.remove(target / "_SUCCESS")
    src = tmp_path / "csv"
    src.mkdir()
    (src / "a.csv").write_text("datetime,id,value\n1564628400,7,0.25\n1564628400,8,0.5\n")
    table = files.csv_to_parquet(spark, str(src / "*.csv"), str(target), if_exists="skip")
    assert sorted(r.id for r in table.collect()) == [7, 8]
    again = files.csv_to_parquet(spark, str(src / "*.csv"), str(target), if_exists="skip")
    assert again.count() == 2 and files.is_committed(spark, str(target))


def test_report_command_writes_every_output(spark, data_root, tmp_path):
    from meterlytics.plans import reports
    readings = os.path.join(data_root, "sf0.001", "household_readings.parquet")
    out = tmp_path / "reports"
    reports.main([readings, str(out)])
    names = set(os.listdir(out))
    assert {"daily_counts_parquet", "daily_counts_csv", "consumption_weekday_mean",
            "consumption_15min_mean", "completeness"} <= names
    weekday = spark.read.option("header", True).csv(str(out / "consumption_weekday_mean"))
    assert weekday.columns == ["weekday", "value"]
    assert all(len(r.value.split(".")[1]) == 3 for r in weekday.collect())
    profile_file = [f for f in os.listdir(out / "consumption_15min_mean") if f.endswith(".csv")]
    assert len(profile_file) == 1
    lines = (out / "consumption_15min_mean" / profile_file[0]).read_text().splitlines()
    assert lines[0] == "datetime,datetime,value" and 1 < len(lines) <= 97
    assert set(os.listdir(out / "completeness")) >= {"frequencies", "histogram", "days_per_meter",
                                                     "coverage_bands", "coverage_years"}
    stored = spark.read.parquet(str(out / "daily_counts_parquet"))
    expected = household.capped_daily_counts(spark.read.parquet(readings))
    assert normalize(stored.collect()) == normalize(expected.select(*stored.columns).collect())


def test_calendar_slices_match_local_dates(spark, sf):
    from meterlytics.functions import time as tfn
    readings = heater.common.heaters(spark, sf)
    busiest = (readings.select("id", tfn.local_date("datetime").alias("day"))
               .groupBy("id", "day").count().orderBy(F.desc("count"), "id", "day").first())
    day = busiest.day
    full = heater.calendar_slice(spark, sf, id=busiest.id, year=day.year, month=day.month, day=day.day)
    direct = readings.where((F.col("id") == busiest.id) & (tfn.local_date("datetime") == F.lit(day)))
    assert full.count() == direct.count() == busiest["count"]
    month = heater.calendar_slice(spark, sf, month=8)
    assert month.count() == readings.where(F.month(tfn.local_date("datetime")) == 8).count()
    assert heater.calendar_slice(spark, sf).count() == readings.count()


def test_monthly_partition_write_and_skip(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "by_month")
    first = extracts.household_monthly_partition_write(spark, small, out_dir=target)
    src = household_table(spark, small)
    assert first.count() == src.count()
    months = [name for name in os.listdir(target) if name.startswith("month=")]
    assert "month=1999-12" in months or "month=2000-01" in months or len(months) >= 12
    one = months[0].split("=", 1)[1]
    assert first.where(F.col("month") == one).count() == \
        src.where(household.tfn.month_label("datetime") == one).count()
    stamp = os.path.getmtime(os.path.join(target, "_SUCCESS"))
    again = extracts.household_monthly_partition_write(spark, small, out_dir=target, mode="ignore")
    assert os.path.getmtime(os.path.join(target, "_SUCCESS")) == stamp
    assert again.count() == src.count()
