"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly over the stored tables,
registered as views under their names.  The tests run it next to the Spark
job and compare.  Local time is written as a fixed UTC-3 shift, which is
the Montevideo offset over all the covered instants, so the check does not
share the jobs' zone handling.
"""

# Local wall time of an epoch column, as a zone-free timestamp.
_LOCAL = "epoch_ms(({c} - 10800) * 1000)"
_DAY = "CAST(epoch_ms(({c} - 10800) * 1000) AS DATE)"
_PRESENT = "({c} IS NOT NULL AND NOT isnan({c}))"


def _bucket(c: str, step: int) -> str:
    return f"({c} - ((({c} % {step}) + {step}) % {step}))"


CLEANED_CUSTOMERS_CTE = """
customers AS (
  SELECT
    CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
    tension, tariff,
    CASE WHEN trim(power) <> '' THEN TRY_CAST(trim(power) AS DOUBLE) END AS power,
    CASE WHEN regexp_full_match(trim(department), '[0-9]+') THEN TRY_CAST(trim(department) AS INTEGER) END AS department,
    CASE WHEN regexp_full_match(trim(section), '[0-9]+') THEN TRY_CAST(trim(section) AS INTEGER) END AS section,
    CASE WHEN regexp_full_match(trim(segment), '[0-9]+') THEN TRY_CAST(trim(segment) AS INTEGER) END AS segment,
    CASE WHEN regexp_full_match(trim(zone), '[0-9]+') THEN TRY_CAST(trim(zone) AS INTEGER) END AS zone
  FROM customer_records
  WHERE power IS NULL OR trim(power) = '' OR TRY_CAST(trim(power) AS DOUBLE) < 40000),
attrs AS (
  SELECT customer_id, min(power) AS min_power, max(power) AS max_power, min(department) AS department,
         coalesce(bool_or(department = 1), false) AS is_capital
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

HEATER_REFILL_CTE = f"""
heater_bounds AS (
  SELECT id, quantile_cont(power, 0.99) AS bound FROM heater_readings
  WHERE {_PRESENT.format(c="power")} GROUP BY id),
heater_kept AS (
  SELECT h.* FROM heater_readings h JOIN heater_bounds b USING (id) WHERE h.power < b.bound),
heater_minutes AS (
  SELECT id, {_bucket("datetime", 60)} AS minute_start, avg(power) AS power,
         avg(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) AS voltage
  FROM heater_kept GROUP BY 1, 2),
heater_span AS (SELECT id, min(minute_start) AS f, max(minute_start) AS l FROM heater_minutes GROUP BY id),
heater_grid AS (
  SELECT g.id, g.minute_start, coalesce(m.power, 0.0) AS power, coalesce(m.voltage, 0.0) AS voltage,
         (m.power IS NULL OR m.voltage IS NULL) AS reconstructed
  FROM (SELECT id, unnest(generate_series(f, l, 60)) AS minute_start FROM heater_span) g
  LEFT JOIN heater_minutes m USING (id, minute_start))
"""

HEATER_USAGE_CTE = HEATER_REFILL_CTE + f""",
heater_usage AS (
  SELECT id, day, count(*)::BIGINT AS records, sum(power) AS total_power,
         count(*) FILTER (WHERE reconstructed)::BIGINT AS filled,
         count(*) FILTER (WHERE power > 0 AND NOT coalesce(prev_on, false))::BIGINT AS on_intervals
  FROM (SELECT *, lag(power > 0) OVER (PARTITION BY id, day ORDER BY minute_start) AS prev_on
        FROM (SELECT *, {_DAY.format(c="minute_start")} AS day FROM heater_grid))
  GROUP BY id, day)
"""

HOUSEHOLD_REFILL_CTE = f"""
house_kept AS (
  SELECT id, datetime, CASE WHEN isnan(value) THEN NULL ELSE value::DOUBLE END AS v FROM household_readings
  WHERE NOT coalesce(value > 2.186::FLOAT AND NOT isnan(value), false)),
house_slots AS (SELECT id, {_bucket("datetime", 900)} AS slot_start, avg(v) AS value FROM house_kept GROUP BY 1, 2),
house_span AS (SELECT id, min(slot_start) AS f, max(slot_start) AS l FROM house_slots GROUP BY id),
house_grid AS (
  SELECT g.id, g.slot_start, coalesce(s.value, 0.0) AS value, s.value IS NULL AS reconstructed
  FROM (SELECT id, unnest(generate_series(f, l, 900)) AS slot_start FROM house_span) g
  LEFT JOIN house_slots s USING (id, slot_start))
"""

DAILY_COUNTS_CTE = f"""
daily AS (
  SELECT id, {_DAY.format(c="datetime")} AS day, (count(*) FILTER (WHERE {_PRESENT.format(c="value")}))::BIGINT AS value
  FROM household_readings GROUP BY 1, 2)
"""

CAPPED_DAILY_COUNTS_CTE = f"""
capped_daily AS (
  SELECT id, {_DAY.format(c="datetime")} AS day, count(*)::BIGINT AS value
  FROM household_readings WHERE value <= 1.13::FLOAT GROUP BY 1, 2),
per_meter AS (
  SELECT id, count(*)::BIGINT AS days, (count(*) FILTER (WHERE value > 91))::BIGINT AS complete_days
  FROM capped_daily GROUP BY id)
"""


def _two_level(rows: str, value: str, time: str, with_std: bool = True) -> str:
    std = ", stddev_samp(m) AS std_value" if with_std else ""
    return f"""
SELECT hour(lt)::INT AS hour, minute(lt)::INT AS minute, avg(m) AS mean_value{std}
FROM (SELECT b, avg({value}) AS m, {_LOCAL.format(c="b")} AS lt
      FROM (SELECT *, {_bucket(time, 900)} AS b FROM {rows}) WHERE {value} IS NOT NULL GROUP BY b)
GROUP BY 1, 2"""


NORMALIZED_CUSTOMER_IDS_SQL = """
SELECT CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
       count(*)::BIGINT AS records, count(DISTINCT customer_id)::BIGINT AS spellings
FROM customer_records GROUP BY 1
"""

CLEANED_CUSTOMERS_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + " SELECT * FROM customers"

TIMER_LINK_MEMBERSHIP_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + """,
known AS (SELECT DISTINCT customer_id AS id FROM customers WHERE customer_id IS NOT NULL),
flagged AS (SELECT t.id, k.id IS NOT NULL AS matched FROM timer_links t LEFT JOIN known k ON t.id = k.id),
sides AS (SELECT * FROM (VALUES (true), (false)) s(matched))
SELECT s.matched, count(f.id)::BIGINT AS links, count(DISTINCT f.id)::BIGINT AS distinct_ids
FROM sides s LEFT JOIN flagged f ON s.matched = f.matched GROUP BY s.matched
"""

READINGS_WITH_CUSTOMER_INFO_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + """
SELECT r.datetime, r.id, r.value, c.power, c.department
FROM household_readings r LEFT JOIN customers c ON r.id = c.customer_id
"""

CUSTOMERS_PER_AREA_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + """
SELECT 1 AS level, department, NULL::INTEGER AS section, NULL::INTEGER AS segment,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM customers WHERE department IS NOT NULL GROUP BY department
UNION ALL
SELECT 2, department, section, NULL::INTEGER, count(DISTINCT customer_id)::BIGINT
FROM customers WHERE department IS NOT NULL AND section IS NOT NULL GROUP BY department, section
UNION ALL
SELECT 3, department, section, segment, count(DISTINCT customer_id)::BIGINT
FROM customers WHERE department IS NOT NULL AND section IS NOT NULL AND segment IS NOT NULL
GROUP BY department, section, segment
"""

SUBSET_ID_MEMBERSHIP_SQL = """
WITH u AS (
  SELECT DISTINCT id, 1 AS h, 0 AS e, 0 AS t FROM household_readings
  UNION ALL SELECT DISTINCT id, 0, 1, 0 FROM heater_readings
  UNION ALL SELECT DISTINCT id, 0, 0, 1 FROM timer_links)
SELECT id, max(h) = 1 AS in_household, max(e) = 1 AS in_heater, max(t) = 1 AS in_timer FROM u GROUP BY id
"""

DISTINCT_METER_COUNTS_SQL = """
SELECT 'household_readings' AS source, count(DISTINCT id)::BIGINT AS meters, count(*)::BIGINT AS rows FROM household_readings
UNION ALL SELECT 'heater_readings', count(DISTINCT id)::BIGINT, count(*)::BIGINT FROM heater_readings
UNION ALL SELECT 'appliance_readings', count(DISTINCT meter_id)::BIGINT, count(*)::BIGINT FROM appliance_readings
"""


def _summary(source: str, table: str, col: str) -> str:
    return f"""
SELECT '{source}' AS source, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan({col}) THEN NULL ELSE {col}::DOUBLE END AS v FROM {table})"""


VALUE_SUMMARY_STATS_SQL = " UNION ALL ".join([
    _summary("household_readings", "household_readings", "value"),
    _summary("heater_readings", "heater_readings", "power"),
    _summary("appliance_readings", "appliance_readings", "apower")])


def _positive(source: str, table: str, col: str) -> str:
    return f"""
SELECT '{source}' AS source, count(v)::BIGINT AS positives, quantile_cont(v, 0.5) AS median, avg(v) AS mean
FROM (SELECT {col}::DOUBLE AS v FROM {table} WHERE {col} > 0 AND NOT isnan({col}))"""


POSITIVE_VALUE_STATS_SQL = "WITH " + HEATER_USAGE_CTE + " " + " UNION ALL ".join([
    _positive("household_readings", "household_readings", "value"),
    _positive("heater_readings", "heater_readings", "power"),
    _positive("appliance_readings", "appliance_readings", "apower"),
    _positive("heater_daily_total", "heater_usage", "total_power")])


def _hourly(source: str, table: str, col: str) -> str:
    return f"""
SELECT '{source}' AS source, hour({_LOCAL.format(c="datetime")})::INT AS hour, avg({col}::DOUBLE) AS mean_value,
       count(*)::BIGINT AS readings
FROM {table} WHERE {_PRESENT.format(c=col)} GROUP BY 2"""


HOURLY_PROFILE_SQL = " UNION ALL ".join([
    _hourly("household_readings", "household_readings", "value"),
    _hourly("heater_readings", "heater_readings", "power"),
    _hourly("appliance_readings", "appliance_readings", "apower")])

CLEANING_IMPACT_COUNTS_SQL = f"""
WITH b AS (SELECT id, quantile_cont(power, 0.99) AS bound FROM heater_readings WHERE {_PRESENT.format(c="power")} GROUP BY id),
hb AS (SELECT count(*) AS n FROM household_readings), eb AS (SELECT count(*) AS n FROM heater_readings),
rules AS (
  SELECT 'household_cap_1.13' AS rule, (SELECT n FROM hb) AS rows_before,
         (SELECT count(*) FROM household_readings WHERE value <= 1.13::FLOAT) AS rows_after
  UNION ALL SELECT 'household_drop_above_2.186', (SELECT n FROM hb),
         (SELECT count(*) FROM household_readings WHERE NOT coalesce(value > 2.186::FLOAT AND NOT isnan(value), false))
  UNION ALL SELECT 'heater_meter_q99', (SELECT n FROM eb),
         (SELECT count(*) FROM heater_readings h JOIN b USING (id) WHERE h.power < b.bound)
  UNION ALL SELECT 'heater_below_2000', (SELECT n FROM eb), (SELECT count(*) FROM heater_readings WHERE power < 2000))
SELECT rule, rows_before::BIGINT AS rows_before, rows_after::BIGINT AS rows_after,
       (rows_before - rows_after)::BIGINT AS removed FROM rules
"""

LOCAL_CALENDAR_PARTS_SQL = f"""
SELECT datetime, id, CAST(lt AS DATE) AS local_date, year(lt)::INT AS year, month(lt)::INT AS month,
       day(lt)::INT AS day, hour(lt)::INT AS hour, minute(lt)::INT AS minute, (isodow(lt) - 1)::INT AS weekday,
       strftime(lt, '%H:%M') AS slot
FROM (SELECT *, {_LOCAL.format(c="datetime")} AS lt FROM household_readings)
"""

DAILY_RECORD_COUNTS_SQL = "WITH " + DAILY_COUNTS_CTE + " SELECT id, day, value FROM daily"

RECORD_COUNT_FREQUENCIES_SQL = "WITH " + DAILY_COUNTS_CTE + """
SELECT value AS records, count(*)::BIGINT AS meter_days FROM daily GROUP BY value
"""

RECORD_COUNT_HISTOGRAM_SQL = "WITH " + DAILY_COUNTS_CTE + """,
bins AS (SELECT i::INT AS bin, (i - 1) * 96 / 10.0 AS lo, i * 96 / 10.0 AS hi FROM range(1, 11) t(i))
SELECT b.bin, b.lo, b.hi,
       (SELECT count(*) FROM daily d WHERE d.value >= b.lo AND (d.value < b.hi OR (b.bin = 10 AND d.value = b.hi)))::BIGINT
       AS meter_days
FROM bins b
"""

DAYS_PER_METER_SQL = "WITH " + CAPPED_DAILY_COUNTS_CTE + " SELECT id, days, complete_days FROM per_meter"

METER_COVERAGE_BANDS_SQL = "WITH " + CAPPED_DAILY_COUNTS_CTE + """,
m AS (SELECT max(days) AS mx FROM per_meter),
k AS (SELECT CAST(ceil(mx / 60.0) AS BIGINT) AS kk FROM m),
e AS (SELECT i * 60 AS edge, i AS idx FROM k, range(0, kk) t(i) UNION ALL SELECT 690, kk FROM k),
bands AS (SELECT a.edge AS lo, b.edge AS hi FROM e a JOIN e b ON b.idx = a.idx + 1),
counted AS (
  SELECT lo, hi,
    (SELECT count(*) FROM per_meter WHERE days > lo AND days <= hi) AS meters_all,
    (SELECT count(*) FROM per_meter WHERE complete_days > 0 AND complete_days > lo AND complete_days <= hi)
      AS meters_complete
  FROM bands)
SELECT lo::INT AS lo, hi::INT AS hi, meters_all::BIGINT AS meters_all, meters_complete::BIGINT AS meters_complete,
  CASE WHEN sum(meters_all) OVER () > 0 THEN 100.0 * meters_all / sum(meters_all) OVER () END AS pct_all,
  CASE WHEN sum(meters_complete) OVER () > 0 THEN 100.0 * meters_complete / sum(meters_complete) OVER () END
    AS pct_complete
FROM counted
"""

METER_COVERAGE_YEARS_SQL = "WITH " + CAPPED_DAILY_COUNTS_CTE + """,
bands AS (SELECT * FROM (VALUES (0, 365), (365, 730)) b(lo, hi)),
counted AS (
  SELECT lo, hi,
    (SELECT count(*) FROM per_meter WHERE days >= lo AND days < hi) AS meters_all,
    (SELECT count(*) FROM per_meter WHERE complete_days > 0 AND complete_days >= lo AND complete_days < hi)
      AS meters_complete
  FROM bands)
SELECT lo::INT AS lo, hi::INT AS hi, meters_all::BIGINT AS meters_all, meters_complete::BIGINT AS meters_complete,
  CASE WHEN sum(meters_all) OVER () > 0 THEN 100.0 * meters_all / sum(meters_all) OVER () END AS pct_all,
  CASE WHEN sum(meters_complete) OVER () > 0 THEN 100.0 * meters_complete / sum(meters_complete) OVER () END
    AS pct_complete
FROM counted
"""

COMPLETE_DAY_READINGS_SQL = f"""
WITH r AS (SELECT *, {_DAY.format(c="datetime")} AS d FROM household_readings),
c AS (SELECT id, d, (count(*) FILTER (WHERE {_PRESENT.format(c="value")}))::BIGINT AS records_of_day FROM r GROUP BY 1, 2)
SELECT r.datetime, r.id, r.value, c.records_of_day FROM r JOIN c USING (id, d) WHERE c.records_of_day > 91
"""

FLEET_PROFILE_COMPLETE_DAYS_SQL = f"""
WITH capped AS (SELECT *, value::DOUBLE AS v, {_DAY.format(c="datetime")} AS d FROM household_readings
                WHERE value <= 1.13::FLOAT),
full_days AS (SELECT id, d FROM capped GROUP BY 1, 2 HAVING count(*) > 91),
kept AS (SELECT c.* FROM capped c JOIN full_days USING (id, d))
""" + _two_level("kept", "v", "datetime")

QUARTER_HOUR_PROFILE_SQL = ("WITH capped AS (SELECT *, value::DOUBLE AS v FROM household_readings "
                            "WHERE value <= 1.13::FLOAT)" + _two_level("capped", "v", "datetime"))

METER_QUALITY_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_DAY.format(c="datetime")} AS d, {_PRESENT.format(c="value")} AS p FROM household_readings),
pairs AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, datetime, value FROM r) GROUP BY id),
per AS (
  SELECT id, count(*) AS readings, count(*) FILTER (WHERE NOT p) AS missing,
         count(*) FILTER (WHERE p AND value = 0) AS zeros, count(*) FILTER (WHERE p AND value < 0) AS negatives,
         count(*) FILTER (WHERE p AND value > 1.13::FLOAT) AS above_cap,
         min(datetime) AS first_datetime, max(datetime) AS last_datetime
  FROM r GROUP BY id),
days AS (
  SELECT id, count(*) AS days, count(*) FILTER (WHERE c > 91) AS complete_days
  FROM (SELECT id, d, count(*) FILTER (WHERE p) AS c FROM r GROUP BY id, d) GROUP BY id)
SELECT per.id, readings::BIGINT AS readings, (readings - pairs.n)::BIGINT AS repeated, missing::BIGINT AS missing,
       zeros::BIGINT AS zeros, negatives::BIGINT AS negatives, above_cap::BIGINT AS above_cap,
       days::BIGINT AS days, complete_days::BIGINT AS complete_days, first_datetime, last_datetime
FROM per JOIN pairs USING (id) JOIN days USING (id)
"""

FLEET_QUARTER_HOUR_SERIES_SQL = f"""
SELECT {_bucket("datetime", 900)} AS slot_start, avg(value::DOUBLE) AS mean_value, count(*)::BIGINT AS readings
FROM household_readings WHERE value <= 1.13::FLOAT GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT (isodow({_LOCAL.format(c="datetime")}) - 1)::INT AS weekday, avg(value::DOUBLE) AS mean_value,
       count(*)::BIGINT AS readings
FROM household_readings WHERE value <= 1.13::FLOAT GROUP BY 1
"""

METER_QUARTER_HOUR_PROFILES_SQL = f"""
SELECT id, hour(lt)::INT AS hour, minute(lt)::INT AS minute, avg(value::DOUBLE) AS mean_value,
       count(*)::BIGINT AS readings
FROM (SELECT *, {_LOCAL.format(c="datetime")} AS lt FROM household_readings WHERE {_PRESENT.format(c="value")})
GROUP BY 1, 2, 3
"""

METER_TIME_RANGES_SQL = """
SELECT id, min(datetime) AS first_datetime, max(datetime) AS last_datetime, count(*)::BIGINT AS readings
FROM household_readings GROUP BY id
UNION ALL
SELECT NULL, min(datetime), max(datetime), count(*)::BIGINT FROM household_readings
"""

GLOBAL_POSITIVE_QUANTILE_TRIM_SQL = f"""
WITH b AS (SELECT quantile_cont(value::DOUBLE, 0.99) AS bound FROM household_readings
           WHERE value > 0 AND NOT isnan(value))
SELECT r.datetime, r.id, r.value, b.bound FROM household_readings r, b
WHERE {_PRESENT.format(c="r.value")} AND r.value::DOUBLE <= b.bound
"""

HOUSEHOLD_REFILL_QUARTER_HOUR_SQL = "WITH " + HOUSEHOLD_REFILL_CTE + " SELECT * FROM house_grid"

HOUSEHOLD_IMPUTE_MONTHLY_MEAN_SQL = "WITH " + HOUSEHOLD_REFILL_CTE + f""",
keyed AS (SELECT *, date_trunc('month', {_LOCAL.format(c="slot_start")}) AS mo FROM house_grid)
SELECT id, slot_start, value, reconstructed,
       CASE WHEN reconstructed THEN avg(value) OVER (PARTITION BY id, mo) ELSE value END AS imputed
FROM keyed
"""


def _over(k: str) -> str:
    return (f"({_PRESENT.format(c='r.value')} AND a.min_power IS NOT NULL "
            f"AND r.value::DOUBLE * {k} > a.min_power / 1000.0)")


CONTRACTED_POWER_CHECK_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + f""",
r AS (SELECT {_over("0.25")} AS over_, coalesce(r.value <= 1.13::FLOAT, false) AS capped
      FROM household_readings r LEFT JOIN attrs a ON r.id = a.customer_id)
SELECT 'raw' AS variant, count(*)::BIGINT AS readings, (count(*) FILTER (WHERE over_))::BIGINT AS over_readings,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE over_) / count(*) END AS over_pct FROM r
UNION ALL
SELECT 'trimmed', (count(*) FILTER (WHERE capped))::BIGINT, (count(*) FILTER (WHERE capped AND over_))::BIGINT,
       CASE WHEN count(*) FILTER (WHERE capped) > 0
            THEN 100.0 * count(*) FILTER (WHERE capped AND over_) / count(*) FILTER (WHERE capped) END FROM r
"""

CONTRACT_OVERUSE_BY_DEPARTMENT_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + f"""
SELECT a.department, count(*)::BIGINT AS readings, (count(*) FILTER (WHERE {_over("0.25")}))::BIGINT AS over_readings,
       100.0 * count(*) FILTER (WHERE {_over("0.25")}) / count(*) AS over_pct
FROM household_readings r LEFT JOIN attrs a ON r.id = a.customer_id GROUP BY a.department
"""


def _monthly_totals(where: str) -> str:
    return f"""
SELECT id, year(lt) AS y, month(lt) AS mo,
       coalesce(sum(CASE WHEN {_PRESENT.format(c="value")} THEN value::DOUBLE END), 0.0) AS total
FROM (SELECT *, {_LOCAL.format(c="datetime")} AS lt FROM household_readings WHERE {where}) GROUP BY 1, 2, 3"""


def _by_area(variant: str, where: str) -> str:
    return f"""
SELECT '{variant}' AS variant, ar.area, count(t.total)::BIGINT AS meter_months, avg(t.total) AS mean_total
FROM (VALUES ('capital'), ('rest')) ar(area)
LEFT JOIN (SELECT t.total, CASE WHEN coalesce(a.is_capital, false) THEN 'capital' ELSE 'rest' END AS area
           FROM ({_monthly_totals(where)}) t LEFT JOIN attrs a ON t.id = a.customer_id) t ON t.area = ar.area
GROUP BY ar.area
UNION ALL
SELECT '{variant}', 'all', count(*)::BIGINT, avg(total) FROM ({_monthly_totals(where)})"""


MONTHLY_CONSUMPTION_BY_AREA_SQL = ("WITH " + CLEANED_CUSTOMERS_CTE + _by_area("raw", "true")
                                   + " UNION ALL " + _by_area("trimmed", "value <= 1.13::FLOAT"))

DEPARTMENT_MONTHLY_CONSUMPTION_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + f"""
SELECT a.department, count(*)::BIGINT AS meter_months, avg(t.total) AS mean_total
FROM ({_monthly_totals("true")}) t LEFT JOIN attrs a ON t.id = a.customer_id GROUP BY a.department
"""

COMPLETENESS_BANDS_SQL = "WITH " + CAPPED_DAILY_COUNTS_CTE + """,
bands AS (SELECT * FROM (VALUES (0, 72), (72, 76), (76, 81), (81, 86), (86, 91), (91, 96)) b(lo, hi)),
counted AS (SELECT lo, hi, (SELECT count(*) FROM capped_daily WHERE value > lo AND value <= hi) AS n FROM bands)
SELECT lo::INT AS lo, hi::INT AS hi, n::BIGINT AS meter_days,
       CASE WHEN sum(n) OVER () > 0 THEN 100.0 * n / sum(n) OVER () END AS share_pct
FROM counted
"""

HOUSEHOLD_BY_MONTH_SQL = f"""
SELECT datetime, id, value, strftime({_LOCAL.format(c="datetime")}, '%Y-%m') AS month FROM household_readings
"""

HEATER_WHOLE_TABLE_SQL = "SELECT datetime, id, power, voltage FROM heater_readings"

FIRST_DAY_SLICES_SQL = """
SELECT id, position, datetime, power, voltage FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY datetime, power ASC NULLS LAST, voltage ASC NULLS LAST)::BIGINT
         AS position FROM heater_readings)
WHERE position <= 1440
"""

FULLEST_HEATER_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY records DESC, id, day)::INT AS rank, id, day, records FROM (
  SELECT id, CAST(lt AS DATE) AS day, count(*)::BIGINT AS records
  FROM (SELECT *, {_LOCAL.format(c="datetime")} AS lt FROM heater_readings) WHERE month(lt) = 8 GROUP BY 1, 2)
ORDER BY records DESC, id, day LIMIT 5
"""

HEATER_TOTAL_COMMON_RANGE_CTE = """
owners_rows AS (SELECT * FROM household_readings WHERE id IN (SELECT id FROM heater_readings)),
common_range AS (
  SELECT CASE WHEN a0 IS NOT NULL AND b0 IS NOT NULL THEN greatest(a0, b0) END AS start_datetime,
         CASE WHEN a0 IS NOT NULL AND b0 IS NOT NULL THEN least(a1, b1) END AS end_datetime
  FROM (SELECT min(datetime) AS a0, max(datetime) AS a1 FROM heater_readings),
       (SELECT min(datetime) AS b0, max(datetime) AS b1 FROM owners_rows))
"""

HEATER_TOTAL_COMMON_RANGE_SQL = "WITH " + HEATER_TOTAL_COMMON_RANGE_CTE + " SELECT * FROM common_range"

TIME_WINDOW_FILTER_SQL = "WITH " + HEATER_TOTAL_COMMON_RANGE_CTE + """
SELECT h.datetime, h.id, h.power, h.voltage FROM heater_readings h, common_range c
WHERE h.datetime >= c.start_datetime AND h.datetime <= c.end_datetime
"""

HEATER_YEARLY_COVERAGE_SQL = f"""
SELECT id, year({_LOCAL.format(c="datetime")})::INT AS year, min(datetime) AS first_datetime,
       max(datetime) AS last_datetime, count(*)::BIGINT AS readings, count(*) / 1440.0 AS equivalent_days
FROM heater_readings GROUP BY 1, 2
"""

HEATER_METER_QUANTILE_TRIM_SQL = f"""
WITH b AS (SELECT id, quantile_cont(power, 0.99) AS bound FROM heater_readings WHERE {_PRESENT.format(c="power")}
           GROUP BY id)
SELECT h.datetime, h.id, h.power, h.voltage, b.bound FROM heater_readings h JOIN b USING (id) WHERE h.power < b.bound
"""

HEATER_REFILL_SQL = "WITH " + HEATER_REFILL_CTE + " SELECT * FROM heater_grid"

HEATER_DAILY_USAGE_SQL = "WITH " + HEATER_USAGE_CTE + " SELECT * FROM heater_usage"

HEATER_SINGLE_USE_DAYS_SQL = "WITH " + HEATER_USAGE_CTE + """
SELECT * FROM heater_usage WHERE on_intervals = 1 AND total_power > 100000 AND filled < 144
"""

HEATER_HEAVY_USE_DAYS_SQL = "WITH " + HEATER_USAGE_CTE + """
SELECT * FROM heater_usage WHERE on_intervals > 10 AND total_power > 159052 AND filled < 144
"""

HEATER_DAILY_ENERGY_SQL = "WITH " + HEATER_REFILL_CTE + f"""
SELECT id, {_DAY.format(c="minute_start")} AS day, sum(power) * (60 / 3600.0) AS energy_wh, count(*)::BIGINT AS minutes
FROM heater_grid GROUP BY 1, 2
"""

HEATER_MINUTE_PROFILE_SQL = "WITH " + HEATER_REFILL_CTE + f"""
SELECT hour(lt)::INT AS hour, minute(lt)::INT AS minute, avg(power) AS mean_power, count(*)::BIGINT AS minutes
FROM (SELECT *, {_LOCAL.format(c="minute_start")} AS lt FROM heater_grid) GROUP BY 1, 2
"""

_TIMER_LIMIT = ("coalesce(CASE WHEN regexp_full_match(trim({c}, E' \\t\\n\\r'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN TRY_CAST(trim({c}, E' \\t\\n\\r') AS DATE) END, DATE '{open}')")

_TIMED_MINUTES = "WITH " + HEATER_REFILL_CTE + f""",
links AS (
  SELECT id, {_TIMER_LIMIT.format(c="valid_from", open="0001-01-01")} AS f,
         {_TIMER_LIMIT.format(c="valid_to", open="9999-12-31")} AS l FROM timer_links),
timed_minutes AS (
  SELECT id, power, hour, EXISTS (SELECT 1 FROM links t WHERE t.id = g.id AND g.day BETWEEN t.f AND t.l) AS timed
  FROM (SELECT id, power, {_DAY.format(c="minute_start")} AS day, hour({_LOCAL.format(c="minute_start")}) AS hour
        FROM heater_grid) g)
"""

HEATER_PROFILE_BY_TIMER_SQL = _TIMED_MINUTES + """
SELECT timed, hour::INT AS hour, count(*)::BIGINT AS minutes, count(DISTINCT id)::BIGINT AS heaters, avg(power) AS mean_w
FROM timed_minutes GROUP BY 1, 2"""

HEATER_PEAK_SHIFT_POTENTIAL_SQL = _TIMED_MINUTES + """
SELECT *, CASE WHEN total_kwh > 0 THEN 100 * movable_kwh / total_kwh END AS movable_pct
FROM (SELECT id, sum(power) / 60000 AS total_kwh,
             coalesce(sum(power) FILTER (WHERE hour >= 17 AND hour < 23), 0) / 60000 AS peak_kwh,
             coalesce(sum(power) FILTER (WHERE hour >= 17 AND hour < 23 AND NOT timed), 0) / 60000 AS movable_kwh
      FROM timed_minutes GROUP BY id)"""

HEATER_IMPUTE_NOMINAL_SQL = "WITH " + HEATER_REFILL_CTE + f""",
keyed AS (SELECT *, {_DAY.format(c="minute_start")} AS d FROM heater_grid),
nominal AS (SELECT id, d, avg(CASE WHEN power > 0 THEN power END) AS nominal FROM keyed GROUP BY 1, 2)
SELECT k.id, k.minute_start, k.power, k.reconstructed,
       CASE WHEN k.reconstructed THEN n.nominal ELSE k.power END AS imputed
FROM keyed k JOIN nominal n USING (id, d)
"""

RECONSTRUCTED_CONTEXT_MARKS_SQL = "WITH " + HEATER_REFILL_CTE + """,
marked AS (
  SELECT *, reconstructed
            OR coalesce(lag(reconstructed) OVER (PARTITION BY id ORDER BY minute_start), false)
            OR coalesce(lead(reconstructed) OVER (PARTITION BY id ORDER BY minute_start), false) AS near_filled
  FROM heater_grid)
SELECT id, minute_start, power, reconstructed, near_filled,
       CASE WHEN NOT reconstructed THEN power END AS observed, CASE WHEN near_filled THEN power END AS filled_view
FROM marked
"""

_GAPS = """
SELECT id, prev_datetime, datetime, (datetime - prev_datetime) AS gap_s FROM (
  SELECT id, datetime, lag(datetime) OVER (PARTITION BY id ORDER BY datetime) AS prev_datetime
  FROM (SELECT DISTINCT id, datetime FROM heater_readings))
WHERE prev_datetime IS NOT NULL AND datetime - prev_datetime > {longer}{upper}
"""

HEATER_READING_GAPS_SQL = _GAPS.format(longer=60, upper="")

HEATER_GAPS_OVER_AN_HOUR_SQL = _GAPS.format(longer=3600, upper="")

HEATER_MEAN_GAP_SUMMARY_SQL = f"""
SELECT max(m)::DOUBLE AS max_mean_gap_s, min(m)::DOUBLE AS min_mean_gap_s, avg(m)::DOUBLE AS avg_mean_gap_s
FROM (SELECT id, avg(gap_s) AS m FROM ({HEATER_READING_GAPS_SQL}) GROUP BY id)
"""

HEATER_BOUNDED_GAP_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS gaps, max(gap_s)::DOUBLE AS max_gap_s, min(gap_s)::DOUBLE AS min_gap_s,
       avg(gap_s)::DOUBLE AS avg_gap_s
FROM ({_GAPS.format(longer=60, upper=" AND datetime - prev_datetime < 25920000")})
"""

TOP_READING_OUTLIERS_SQL = f"""
WITH b AS (SELECT quantile_cont(power, 0.99999) AS bound FROM heater_readings WHERE {_PRESENT.format(c="power")})
SELECT row_number() OVER (ORDER BY power DESC, id, datetime)::INT AS rank, datetime, id, power, voltage
FROM heater_readings, b WHERE power > b.bound ORDER BY power DESC, id, datetime LIMIT 15
"""

QUANTILE_CURVE_SQL = f"""
WITH q AS (SELECT quantile_cont(power, [(500 + i) / 1000.0 FOR i IN range(0, 501)]) AS vals
           FROM heater_readings WHERE {_PRESENT.format(c="power")})
SELECT (500 + i) / 1000.0 AS p, vals[i + 1] AS value FROM q, range(0, 501) t(i)
"""

HEATER_DEDUPE_SPARSE_FILTER_SQL = """
WITH u AS (SELECT DISTINCT datetime, id, power, voltage FROM heater_readings),
k AS (SELECT id FROM u GROUP BY id HAVING count(*) >= 1440)
SELECT u.* FROM u WHERE id IN (SELECT id FROM k)
"""

HEATER_OWNER_TOTALS_SQL = f"""
SELECT datetime, id, value, strftime({_LOCAL.format(c="datetime")}, '%Y-%m') AS month
FROM household_readings WHERE id IN (SELECT id FROM heater_readings)
"""

HEATER_RAW_VS_REFILLED_PROFILE_SQL = "WITH " + HEATER_REFILL_CTE + f""",
raw AS ({_two_level("heater_readings", "power", "datetime", with_std=False)}),
filled AS ({_two_level("heater_grid", "power", "minute_start", with_std=False)})
SELECT coalesce(raw.hour, filled.hour) AS hour, coalesce(raw.minute, filled.minute) AS minute,
       raw.mean_value AS raw_w, filled.mean_value AS refilled_w
FROM raw FULL JOIN filled ON raw.hour = filled.hour AND raw.minute = filled.minute
"""

HEATER_TOTAL_COMPARISON_SQL = ("WITH " + HEATER_REFILL_CTE + "," + HEATER_TOTAL_COMMON_RANGE_CTE + f""",
g AS (SELECT h.* FROM heater_grid h, common_range c
      WHERE h.minute_start >= c.start_datetime AND h.minute_start <= c.end_datetime),
t AS (SELECT o.*, CASE WHEN isnan(o.value) THEN NULL ELSE o.value::DOUBLE * 4000.0 END AS watts
      FROM owners_rows o, common_range c
      WHERE NOT coalesce(o.value > 2.186::FLOAT AND NOT isnan(o.value), false)
        AND o.datetime >= c.start_datetime AND o.datetime <= c.end_datetime),
hp AS ({_two_level("g", "power", "minute_start", with_std=False)}),
tp AS ({_two_level("t", "watts", "datetime", with_std=False)})
SELECT coalesce(hp.hour, tp.hour) AS hour, coalesce(hp.minute, tp.minute) AS minute,
       hp.mean_value AS heater_w, tp.mean_value AS total_w,
       CASE WHEN tp.mean_value <> 0 THEN 100.0 * hp.mean_value / tp.mean_value END AS share_pct
FROM hp FULL JOIN tp ON hp.hour = tp.hour AND hp.minute = tp.minute
""")

HEATER_SHARE_BY_CUSTOMER_SQL = "WITH " + HEATER_REFILL_CTE + "," + HOUSEHOLD_REFILL_CTE + f""",
hs AS (SELECT id, {_bucket("minute_start", 900)} AS slot_start, sum(power) AS p FROM heater_grid GROUP BY 1, 2),
hb AS (SELECT id, min(minute_start) AS h0, max(minute_start) AS h1 FROM heater_grid GROUP BY id),
tb AS (SELECT id, min(slot_start) AS t0, max(slot_start) AS t1 FROM house_grid
       WHERE id IN (SELECT id FROM heater_grid) GROUP BY id),
rng AS (SELECT id, greatest(h0, t0) AS lo, least(h1, t1) AS hi FROM hb JOIN tb USING (id) WHERE greatest(h0, t0) <= least(h1, t1)),
hk AS (SELECT id, sum(p) / 60.0 / 1000.0 AS heater_kwh FROM hs JOIN rng USING (id) WHERE slot_start BETWEEN lo AND hi GROUP BY id),
tk AS (SELECT id, sum(value) AS household_kwh FROM house_grid JOIN rng USING (id) WHERE slot_start BETWEEN lo AND hi GROUP BY id)
SELECT rng.id, coalesce(heater_kwh, 0.0) AS heater_kwh, coalesce(household_kwh, 0.0) AS household_kwh,
       CASE WHEN coalesce(household_kwh, 0.0) <> 0 THEN 100.0 * coalesce(heater_kwh, 0.0) / household_kwh END AS share_pct
FROM rng LEFT JOIN hk USING (id) LEFT JOIN tk USING (id)
"""

HEATER_SHARE_SUMMARY_SQL = ("WITH " + HEATER_REFILL_CTE + "," + HEATER_TOTAL_COMMON_RANGE_CTE + f""",
t AS (SELECT o.*, CASE WHEN isnan(o.value) THEN NULL ELSE o.value::DOUBLE * 4000.0 END AS watts
      FROM owners_rows o, common_range c
      WHERE NOT coalesce(o.value > 2.186::FLOAT AND NOT isnan(o.value), false)
        AND o.datetime >= c.start_datetime AND o.datetime <= c.end_datetime),
r AS (SELECT h.* FROM heater_readings h, common_range c
      WHERE h.datetime >= c.start_datetime AND h.datetime <= c.end_datetime),
g AS (SELECT h.* FROM heater_grid h, common_range c
      WHERE h.minute_start >= c.start_datetime AND h.minute_start <= c.end_datetime),
tp AS ({_two_level("t", "watts", "datetime", with_std=False)}),
rp AS ({_two_level("r", "power", "datetime", with_std=False)}),
gp AS ({_two_level("g", "power", "minute_start", with_std=False)})
SELECT 'raw' AS variant, avg(CASE WHEN tp.mean_value <> 0 THEN 100.0 * rp.mean_value / tp.mean_value END) AS mean_share_pct,
       count(CASE WHEN tp.mean_value <> 0 THEN 100.0 * rp.mean_value / tp.mean_value END)::BIGINT AS slots
FROM rp FULL JOIN tp ON rp.hour = tp.hour AND rp.minute = tp.minute
UNION ALL
SELECT 'refilled', avg(CASE WHEN tp.mean_value <> 0 THEN 100.0 * gp.mean_value / tp.mean_value END),
       count(CASE WHEN tp.mean_value <> 0 THEN 100.0 * gp.mean_value / tp.mean_value END)::BIGINT
FROM gp FULL JOIN tp ON gp.hour = tp.hour AND gp.minute = tp.minute
""")

CENSUS_CENTROIDS_CTE = """
verts AS (
  SELECT department, section, pi, ri, vi, geometry[pi][ri][vi] AS a, geometry[pi][ri][vi + 1] AS b,
         geometry[1][1][1].x AS x0, geometry[1][1][1].y AS y0
  FROM (SELECT department, section, geometry, pi, ri,
               unnest(range(1, len(geometry[pi][ri]))) AS vi
        FROM (SELECT department, section, geometry, pi, unnest(range(1, len(geometry[pi]) + 1)) AS ri
              FROM (SELECT department, section, geometry, unnest(range(1, len(geometry) + 1)) AS pi
                    FROM census_sections)))),
rings AS (
  SELECT department, section, pi, ri,
         sum((a.x - x0) * (b.y - y0) - (b.x - x0) * (a.y - y0)) AS a2,
         sum(((a.x - x0) + (b.x - x0)) * ((a.x - x0) * (b.y - y0) - (b.x - x0) * (a.y - y0))) AS sx,
         sum(((a.y - y0) + (b.y - y0)) * ((a.x - x0) * (b.y - y0) - (b.x - x0) * (a.y - y0))) AS sy,
         any_value(x0) AS x0, any_value(y0) AS y0
  FROM verts GROUP BY 1, 2, 3, 4),
moments AS (
  SELECT department, section,
         sum(CASE WHEN ri = 1 THEN 1 ELSE -1 END * abs(a2) / 2) AS area,
         sum(CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(a2) * sx / 6) AS mx,
         sum(CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(a2) * sy / 6) AS my,
         any_value(x0) AS x0, any_value(y0) AS y0
  FROM rings GROUP BY 1, 2),
centroids AS (
  SELECT s.department, s.section, CASE WHEN m.area <> 0 THEN m.area END AS area,
         CASE WHEN m.area <> 0 THEN m.mx / m.area + m.x0 END AS centroid_x,
         CASE WHEN m.area <> 0 THEN m.my / m.area + m.y0 END AS centroid_y
  FROM census_sections s LEFT JOIN moments m USING (department, section))
"""

CENSUS_AREA_CENTROIDS_SQL = "WITH " + CENSUS_CENTROIDS_CTE + " SELECT * FROM centroids"

CENSUS_AREA_CUSTOMER_MAP_SQL = ("WITH " + CENSUS_CENTROIDS_CTE + "," + CLEANED_CUSTOMERS_CTE + f""",
cohort AS (
  SELECT DISTINCT h.id FROM heater_readings h
  JOIN (SELECT id, quantile_cont(power, 0.99) AS bound FROM heater_readings WHERE {_PRESENT.format(c="power")}
        GROUP BY id) b USING (id) WHERE h.power < b.bound),
counts AS (
  SELECT department, section, count(DISTINCT customer_id)::BIGINT AS customers FROM customers
  WHERE customer_id IN (SELECT id FROM cohort) AND department IS NOT NULL AND section IS NOT NULL GROUP BY 1, 2)
SELECT s.department, s.section, s.department_name, c.customers, z.centroid_x, z.centroid_y
FROM counts c JOIN census_sections s USING (department, section) JOIN centroids z USING (department, section)
WHERE s.department = 1
""")

APPLIANCE_ZEROED_CTE = f"""
appl_bounds AS (SELECT meter_id, quantile_cont(apower, 0.99) AS bound FROM appliance_readings
                WHERE apower > 0 AND NOT isnan(apower) GROUP BY meter_id),
zeroed AS (
  SELECT r.datetime, r.meter_id, CASE WHEN r.apower > b.bound THEN 0.0 ELSE r.apower END AS apower
  FROM appliance_readings r LEFT JOIN appl_bounds b USING (meter_id)),
appl_minutes AS (
  SELECT meter_id, {_bucket("datetime", 60)} AS minute_start, max(CASE WHEN isnan(apower) THEN NULL ELSE apower END) AS m
  FROM zeroed GROUP BY 1, 2),
appl_span AS (SELECT meter_id, min(minute_start) AS f, max(minute_start) AS l FROM appl_minutes GROUP BY 1),
appl_grid AS (
  SELECT g.meter_id, g.minute_start, coalesce(m.m, 0.0) AS apower
  FROM (SELECT meter_id, unnest(generate_series(f, l, 60)) AS minute_start FROM appl_span) g
  LEFT JOIN appl_minutes m USING (meter_id, minute_start)),
appl_hourly AS (
  SELECT meter_id, {_bucket("minute_start", 3600)} AS hour_start, avg(apower) AS apower, count(*)::BIGINT AS minutes
  FROM appl_grid GROUP BY 1, 2),
listed AS (SELECT meter_id, any_value(appl_type) AS appl_type FROM appliance_meters GROUP BY meter_id),
type_profiles AS (
  SELECT appl_type, hour, mean_w, max(mean_w) OVER (PARTITION BY appl_type) AS peak_w FROM (
    SELECT CASE WHEN l.appl_type = 'electric water heating appliance' THEN 'electric water heater' ELSE l.appl_type END
             AS appl_type,
           hour({_LOCAL.format(c="h.hour_start")})::INT AS hour, avg(h.apower) AS mean_w
    FROM appl_hourly h JOIN listed l USING (meter_id) GROUP BY 1, 2))
"""

APPLIANCE_OUTLIER_ZEROING_SQL = "WITH " + APPLIANCE_ZEROED_CTE + " SELECT * FROM zeroed"
APPLIANCE_MINUTE_GRID_SQL = "WITH " + APPLIANCE_ZEROED_CTE + " SELECT * FROM appl_grid"
APPLIANCE_HOURLY_MEANS_SQL = "WITH " + APPLIANCE_ZEROED_CTE + " SELECT * FROM appl_hourly"
APPLIANCE_TYPE_PROFILES_SQL = "WITH " + APPLIANCE_ZEROED_CTE + " SELECT * FROM type_profiles"
APPLIANCE_TYPE_DAILY_ENERGY_SQL = "WITH " + APPLIANCE_ZEROED_CTE + """
SELECT appl_type, daily_wh, sum(daily_wh) OVER () AS total_wh
FROM (SELECT appl_type, sum(mean_w) AS daily_wh FROM type_profiles GROUP BY 1)
"""
WATER_HEATER_METER_HOURLY_SQL = "WITH " + APPLIANCE_ZEROED_CTE + f"""
SELECT h.meter_id, hour({_LOCAL.format(c="h.hour_start")})::INT AS hour, avg(h.apower) AS mean_w, count(*)::BIGINT AS hours
FROM appl_hourly h JOIN listed l USING (meter_id) WHERE l.appl_type = 'electric water heating appliance' GROUP BY 1, 2
"""

APPLIANCE_READINGS_WITH_TYPE_SQL = """
SELECT r.datetime, r.meter_id, r.apower, l.appl_type FROM appliance_readings r
JOIN (SELECT meter_id, any_value(appl_type) AS appl_type FROM appliance_meters GROUP BY meter_id) l USING (meter_id)
"""

APPLIANCE_METER_GAP_STATS_CTE = """
listed AS (SELECT meter_id, any_value(appl_type) AS appl_type FROM appliance_meters GROUP BY meter_id),
kept AS (SELECT r.* FROM appliance_readings r WHERE meter_id IN (SELECT meter_id FROM listed)),
diffs AS (SELECT meter_id, datetime - lag(datetime) OVER (PARTITION BY meter_id ORDER BY datetime) AS d FROM kept),
meter_stats AS (
  SELECT l.meter_id, l.appl_type, g.num_gaps, g.mean_gap_s, b.span_s, b.readings FROM listed l
  JOIN (SELECT meter_id, (max(datetime) - min(datetime))::BIGINT AS span_s, count(*)::BIGINT AS readings
        FROM kept GROUP BY 1) b USING (meter_id)
  JOIN (SELECT meter_id, (count(*) FILTER (WHERE d > 60))::BIGINT AS num_gaps,
               avg(CASE WHEN d > 60 THEN d END)::DOUBLE AS mean_gap_s FROM diffs GROUP BY 1) g USING (meter_id))
"""

APPLIANCE_METER_GAP_STATS_SQL = "WITH " + APPLIANCE_METER_GAP_STATS_CTE + " SELECT * FROM meter_stats"

APPLIANCE_GAP_REPORT_SQL = "WITH " + APPLIANCE_METER_GAP_STATS_CTE + """
SELECT appl_type, count(*)::BIGINT AS meters, avg(num_gaps) AS mean_num_gaps, avg(mean_gap_s) AS mean_gap_s,
       avg(span_s) AS mean_span_s
FROM meter_stats GROUP BY appl_type
"""

CONTRACT_ALERTS_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + f"""
SELECT r.datetime, r.id, r.value, a.max_power AS contracted_power
FROM household_readings r JOIN attrs a ON r.id = a.customer_id WHERE {_over("0.25")}
"""

HOUSEHOLD_TAIL_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT {p}::DOUBLE AS p, quantile_cont(value::DOUBLE, {p}) AS value FROM household_readings "
    "WHERE value > 0 AND NOT isnan(value)" for p in (0.8, 0.9, 0.95, 0.975, 0.98, 0.985, 0.99, 0.995, 1.0))

METER_DAY_LOAD_FACTOR_SQL = "WITH " + HOUSEHOLD_REFILL_CTE + f"""
SELECT id, {_DAY.format(c="slot_start")} AS day, count(*)::BIGINT AS slots, max(value) * 4000 AS peak_w,
       avg(value) * 4000 AS mean_w, CASE WHEN avg(value) > 0 THEN max(value) / avg(value) END AS peak_to_mean
FROM house_grid WHERE NOT reconstructed GROUP BY 1, 2"""

HEATER_ON_DURATION_STATS_SQL = "WITH " + HEATER_REFILL_CTE + """,
marked AS (SELECT *, power > 0 AS is_on, coalesce(lag(power > 0) OVER w, false) AS was_on FROM heater_grid
           WINDOW w AS (PARTITION BY id ORDER BY minute_start)),
numbered AS (SELECT *, sum((is_on AND NOT was_on)::INT) OVER (PARTITION BY id ORDER BY minute_start) AS n FROM marked),
runs AS (SELECT id, n, count(*) AS m FROM numbered WHERE is_on GROUP BY 1, 2)
SELECT g.id, count(m)::BIGINT, avg(m), stddev_samp(m), min(m), quantile_cont(m, 0.25), quantile_cont(m, 0.5),
       quantile_cont(m, 0.75), max(m)
FROM (SELECT DISTINCT id FROM heater_grid) g LEFT JOIN runs USING (id) GROUP BY 1"""

DEPARTMENT_COINCIDENT_PEAK_SQL = "WITH " + CLEANED_CUSTOMERS_CTE + ", " + HOUSEHOLD_REFILL_CTE + f""",
demand AS (
  SELECT g.id, g.slot_start, g.value * 4 AS kw, a.department,
         strftime({_LOCAL.format(c="g.slot_start")}, '%Y-%m') AS month
  FROM house_grid g LEFT JOIN attrs a ON a.customer_id = g.id WHERE NOT g.reconstructed),
together AS (
  SELECT *, row_number() OVER (PARTITION BY department, month ORDER BY kw DESC, slot_start DESC) AS place
  FROM (SELECT department, month, slot_start, sum(kw) AS kw FROM demand GROUP BY ALL)),
alone AS (
  SELECT department, month, count(*) AS meters, sum(kw) AS kw
  FROM (SELECT department, month, id, max(kw) AS kw FROM demand GROUP BY ALL) GROUP BY ALL)
SELECT a.department, a.month, a.meters::BIGINT AS meters, t.kw AS coincident_kw, t.slot_start AS peak_slot,
       a.kw AS sum_of_peaks_kw, CASE WHEN a.kw > 0 THEN t.kw / a.kw END AS coincidence
FROM alone a JOIN together t ON a.department IS NOT DISTINCT FROM t.department AND a.month = t.month AND t.place = 1"""

_METERED_HOURS = "WITH appliance_hours AS (" + APPLIANCE_HOURLY_MEANS_SQL + f"""),
home_hours AS (
  SELECT customer_id, {_bucket("datetime", 3600)} AS hour_start, avg(aenergy) * 4 AS total_w
  FROM appliance_home_totals WHERE {_PRESENT.format(c="aenergy")} GROUP BY ALL),
metered AS (
  SELECT l.customer_id, l.meter_id, a.hour_start, hour({_LOCAL.format(c="a.hour_start")})::INT AS hour, a.apower, h.total_w
  FROM appliance_hours a JOIN (SELECT DISTINCT * FROM customer_meter_links) l USING (meter_id)
  JOIN home_hours h ON h.customer_id = l.customer_id AND h.hour_start = a.hour_start)
"""

APPLIANCE_SHARE_OF_TOTAL_SQL = _METERED_HOURS + """
SELECT meter_id, hour, customer_id, count(*)::BIGINT AS hours, avg(apower) AS appliance_w, avg(total_w) AS total_w,
       CASE WHEN avg(total_w) > 0 THEN avg(apower) * 100 / avg(total_w) END AS share_pct
FROM metered GROUP BY ALL"""

HOME_TOTAL_BESIDE_APPLIANCES_SQL = _METERED_HOURS + """
SELECT customer_id, hour, count(*)::BIGINT AS hours, avg(total_w) AS total_w, avg(appliances_w) AS appliances_w,
       avg(total_w) - avg(appliances_w) AS unmetered_w
FROM (SELECT customer_id, hour_start, hour, any_value(total_w) AS total_w, sum(apower) AS appliances_w
      FROM metered GROUP BY customer_id, hour_start, hour)
GROUP BY customer_id, hour"""

HOME_LOAD_DISAGGREGATION_SQL = f"""
WITH home AS (
  SELECT customer_id, {_bucket("datetime", 900)} AS slot_start, avg(aenergy) * 4 AS total_w
  FROM appliance_home_totals WHERE {_PRESENT.format(c="aenergy")} GROUP BY ALL),
drawn AS (
  SELECT meter_id, {_bucket("datetime", 900)} AS slot_start, avg(apower) AS actual_w
  FROM appliance_readings WHERE {_PRESENT.format(c="apower")} GROUP BY ALL),
slots AS (
  SELECT meter_id, slot_start, customer_id, total_w, actual_w, floor(sqrt(greatest(total_w, 0)) / 4) AS level,
         ({_DAY.format(c="slot_start")} - DATE '1970-01-01') % 5 AS part
  FROM drawn JOIN (SELECT DISTINCT * FROM customer_meter_links) USING (meter_id) JOIN home USING (customer_id, slot_start)),
parts AS (SELECT unnest(range(5)) AS part),
at_level AS (
  SELECT p.part, meter_id, level, median(actual_w) AS w FROM slots s JOIN parts p ON s.part <> p.part
  GROUP BY ALL HAVING count(*) >= 8),
usual AS (SELECT p.part, meter_id, median(actual_w) AS w FROM slots s JOIN parts p ON s.part <> p.part GROUP BY ALL),
fleet AS (SELECT p.part, sum(actual_w) / nullif(greatest(sum(total_w), 0), 0) AS share
          FROM slots s JOIN parts p ON s.part <> p.part GROUP BY ALL)
SELECT s.meter_id, s.slot_start, s.customer_id, s.total_w, s.actual_w,
       coalesce(a.w, u.w, s.total_w * f.share, 0) AS estimated_w
FROM slots s LEFT JOIN at_level a USING (part, meter_id, level) LEFT JOIN usual u USING (part, meter_id)
LEFT JOIN fleet f USING (part)"""

HOUSEHOLD_LEVEL_SHIFTS_SQL = "WITH " + HOUSEHOLD_REFILL_CTE + f""",
days AS (SELECT id, {_DAY.format(c="slot_start")} AS day, avg(value) AS v FROM house_grid WHERE NOT reconstructed
         GROUP BY ALL HAVING count(*) > 91),
levels AS (SELECT id, day, v / f AS level FROM days JOIN (SELECT day, avg(v) AS f FROM days GROUP BY day) USING (day)
           WHERE f > 0),
splits AS (
  SELECT a.id, a.day AS change_day, count(*) FILTER (WHERE b.day < a.day) AS days_before,
         count(*) FILTER (WHERE b.day >= a.day) AS days_after,
         avg(b.level) FILTER (WHERE b.day < a.day) AS level_before, avg(b.level) FILTER (WHERE b.day >= a.day) AS level_after,
         var_pop(b.level) FILTER (WHERE b.day < a.day) * count(*) FILTER (WHERE b.day < a.day)
         + var_pop(b.level) FILTER (WHERE b.day >= a.day) * count(*) FILTER (WHERE b.day >= a.day) AS apart,
         var_pop(b.level) * count(*) AS unsplit, max(b.level) - min(b.level) <= 1e-12 * max(abs(b.level)) AS flat
  FROM levels a JOIN levels b USING (id) GROUP BY a.id, a.day),
allowed AS (SELECT *, min(apart) OVER (PARTITION BY id) AS least FROM splits WHERE days_before >= 7 AND days_after >= 7)
SELECT id, change_day, days_before, days_after, level_before, level_after,
       CASE WHEN NOT flat THEN 1 - least / unsplit END AS explained
FROM allowed WHERE flat OR apart - least <= 1e-9 * unsplit
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_day) = 1"""

_RELEASED = {
    "household_readings": ("id", "SELECT DISTINCT * FROM household_readings"),
    "heater_readings": ("id", """SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY id) AS records
                                 FROM (SELECT DISTINCT * FROM heater_readings)) WHERE records >= 1440"""),
    "appliance_readings": ("meter_id", "SELECT DISTINCT * FROM appliance_readings"),
    "appliance_home_totals": ("customer_id", "SELECT DISTINCT * FROM appliance_home_totals"),
    "appliance_meters": ("meter_id", "SELECT DISTINCT * FROM appliance_meters"),
    "customer_records": ("customer_id", """SELECT DISTINCT * FROM customers WHERE customer_id IN (
        SELECT id FROM r_household_readings UNION SELECT id FROM r_heater_readings
        UNION SELECT customer_id FROM r_appliance_home_totals)"""),
    "timer_links": ("id", "SELECT DISTINCT * FROM timer_links WHERE id IN (SELECT customer_id FROM r_customer_records)"),
    "customer_meter_links": ("customer_id", """SELECT DISTINCT * FROM customer_meter_links
        WHERE customer_id IN (SELECT customer_id FROM r_customer_records)"""),
}
DATA_SET_RELEASE_SQL = ("WITH " + CLEANED_CUSTOMERS_CTE + "".join(f", r_{n} AS ({q})" for n, (_, q) in _RELEASED.items())
                        + " UNION ALL ".join(f"""
SELECT '{n}' AS table_name, (SELECT count(*) FROM {n})::BIGINT AS rows_in, count(*)::BIGINT AS rows_out,
       count(DISTINCT {key})::BIGINT AS ids FROM r_{n}""" for n, (key, _) in _RELEASED.items()))

ALL = {
    "heater_peak_shift_potential": HEATER_PEAK_SHIFT_POTENTIAL_SQL,
    "home_load_disaggregation": HOME_LOAD_DISAGGREGATION_SQL,
    "household_level_shifts": HOUSEHOLD_LEVEL_SHIFTS_SQL,
    "department_coincident_peak": DEPARTMENT_COINCIDENT_PEAK_SQL,
    "appliance_share_of_total": APPLIANCE_SHARE_OF_TOTAL_SQL,
    "home_total_beside_appliances": HOME_TOTAL_BESIDE_APPLIANCES_SQL,
    "data_set_release": DATA_SET_RELEASE_SQL,
    "heater_profile_by_timer": HEATER_PROFILE_BY_TIMER_SQL,
    "normalized_customer_ids": NORMALIZED_CUSTOMER_IDS_SQL,
    "timer_link_membership_counts": TIMER_LINK_MEMBERSHIP_SQL,
    "readings_with_customer_info": READINGS_WITH_CUSTOMER_INFO_SQL,
    "customer_preparation": CLEANED_CUSTOMERS_SQL,
    "customers_per_area": CUSTOMERS_PER_AREA_SQL,
    "subset_id_membership": SUBSET_ID_MEMBERSHIP_SQL,
    "distinct_meter_counts": DISTINCT_METER_COUNTS_SQL,
    "value_summary_stats": VALUE_SUMMARY_STATS_SQL,
    "positive_value_stats": POSITIVE_VALUE_STATS_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "cleaning_impact_counts": CLEANING_IMPACT_COUNTS_SQL,
    "local_calendar_parts": LOCAL_CALENDAR_PARTS_SQL,
    "daily_record_counts": DAILY_RECORD_COUNTS_SQL,
    "record_count_frequencies": RECORD_COUNT_FREQUENCIES_SQL,
    "record_count_histogram": RECORD_COUNT_HISTOGRAM_SQL,
    "days_per_meter": DAYS_PER_METER_SQL,
    "meter_coverage_bands": METER_COVERAGE_BANDS_SQL,
    "meter_coverage_years": METER_COVERAGE_YEARS_SQL,
    "complete_day_readings": COMPLETE_DAY_READINGS_SQL,
    "fleet_profile_complete_days": FLEET_PROFILE_COMPLETE_DAYS_SQL,
    "meter_quality_summary": METER_QUALITY_SUMMARY_SQL,
    "fleet_quarter_hour_series": FLEET_QUARTER_HOUR_SERIES_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "meter_quarter_hour_profiles": METER_QUARTER_HOUR_PROFILES_SQL,
    "meter_time_ranges": METER_TIME_RANGES_SQL,
    "global_positive_quantile_trim": GLOBAL_POSITIVE_QUANTILE_TRIM_SQL,
    "household_refill_quarter_hour": HOUSEHOLD_REFILL_QUARTER_HOUR_SQL,
    "household_impute_monthly_mean": HOUSEHOLD_IMPUTE_MONTHLY_MEAN_SQL,
    "contracted_power_check": CONTRACTED_POWER_CHECK_SQL,
    "contract_overuse_by_department": CONTRACT_OVERUSE_BY_DEPARTMENT_SQL,
    "monthly_consumption_by_area": MONTHLY_CONSUMPTION_BY_AREA_SQL,
    "department_monthly_consumption": DEPARTMENT_MONTHLY_CONSUMPTION_SQL,
    "household_validation_reports": QUARTER_HOUR_PROFILE_SQL,
    "completeness_postprocessing": COMPLETENESS_BANDS_SQL,
    "household_monthly_partition_write": HOUSEHOLD_BY_MONTH_SQL,
    "calendar_slice": HEATER_WHOLE_TABLE_SQL,
    "first_day_slices": FIRST_DAY_SLICES_SQL,
    "fullest_heater_days": FULLEST_HEATER_DAYS_SQL,
    "time_window_filter": TIME_WINDOW_FILTER_SQL,
    "heater_total_common_range": HEATER_TOTAL_COMMON_RANGE_SQL,
    "heater_yearly_coverage": HEATER_YEARLY_COVERAGE_SQL,
    "heater_meter_quantile_trim": HEATER_METER_QUANTILE_TRIM_SQL,
    "heater_refill": HEATER_REFILL_SQL,
    "heater_daily_usage": HEATER_DAILY_USAGE_SQL,
    "heater_single_use_days": HEATER_SINGLE_USE_DAYS_SQL,
    "heater_heavy_use_days": HEATER_HEAVY_USE_DAYS_SQL,
    "heater_daily_energy": HEATER_DAILY_ENERGY_SQL,
    "heater_minute_profile": HEATER_MINUTE_PROFILE_SQL,
    "heater_impute_nominal": HEATER_IMPUTE_NOMINAL_SQL,
    "reconstructed_context_marks": RECONSTRUCTED_CONTEXT_MARKS_SQL,
    "heater_reading_gaps": HEATER_READING_GAPS_SQL,
    "heater_mean_gap_summary": HEATER_MEAN_GAP_SUMMARY_SQL,
    "heater_bounded_gap_summary": HEATER_BOUNDED_GAP_SUMMARY_SQL,
    "top_reading_outliers": TOP_READING_OUTLIERS_SQL,
    "quantile_curve": QUANTILE_CURVE_SQL,
    "heater_reading_dedupe_sparse_filter": HEATER_DEDUPE_SPARSE_FILTER_SQL,
    "heater_owner_totals_extract": HEATER_OWNER_TOTALS_SQL,
    "heater_raw_vs_refilled_profile": HEATER_RAW_VS_REFILLED_PROFILE_SQL,
    "heater_total_comparison": HEATER_TOTAL_COMPARISON_SQL,
    "heater_share_by_customer": HEATER_SHARE_BY_CUSTOMER_SQL,
    "heater_share_summary": HEATER_SHARE_SUMMARY_SQL,
    "census_area_centroids": CENSUS_AREA_CENTROIDS_SQL,
    "census_area_customer_map": CENSUS_AREA_CUSTOMER_MAP_SQL,
    "appliance_outlier_zeroing": APPLIANCE_OUTLIER_ZEROING_SQL,
    "appliance_minute_grid": APPLIANCE_MINUTE_GRID_SQL,
    "appliance_hourly_means": APPLIANCE_HOURLY_MEANS_SQL,
    "appliance_readings_with_type": APPLIANCE_READINGS_WITH_TYPE_SQL,
    "appliance_meter_gap_stats": APPLIANCE_METER_GAP_STATS_SQL,
    "appliance_gap_report": APPLIANCE_GAP_REPORT_SQL,
    "appliance_type_profiles": APPLIANCE_TYPE_PROFILES_SQL,
    "appliance_type_daily_energy": APPLIANCE_TYPE_DAILY_ENERGY_SQL,
    "water_heater_meter_hourly": WATER_HEATER_METER_HOURLY_SQL,
    "household_tail_quantiles": HOUSEHOLD_TAIL_QUANTILES_SQL,
    "meter_day_load_factor": METER_DAY_LOAD_FACTOR_SQL,
    "heater_on_duration_stats": HEATER_ON_DURATION_STATS_SQL,
}
