"""Declared schemas of the stored tables and of the CSV forms they travel in.

Readers use these instead of schema inference, so a file with a stray
header, an empty field or a malformed value never changes a column's type.
"""

from pyspark.sql import types as T

HOUSEHOLD_READINGS = T.StructType([
    T.StructField("datetime", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("value", T.FloatType()),
])

HEATER_READINGS = T.StructType([
    T.StructField("datetime", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
])

APPLIANCE_READINGS = T.StructType([
    T.StructField("datetime", T.LongType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("apower", T.DoubleType()),
])

APPLIANCE_READINGS_ISO = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("apower", T.DoubleType()),
])

APPLIANCE_METERS = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("appl_type", T.StringType()),
])

# The raw customer extract: thirteen positional text fields.
CUSTOMER_RECORD_FIELDS = [
    "customer_id", "tension", "tariff", "phases", "power", "meter_model",
    "reading_cycle", "locality", "department", "section", "segment",
    "address", "zone",
]
CUSTOMER_RECORDS = T.StructType(
    [T.StructField(name, T.StringType()) for name in CUSTOMER_RECORD_FIELDS])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("tension", T.StringType()),
    T.StructField("tariff", T.StringType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("department", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("zone", T.IntegerType()),
])

TIMER_LINKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
])

POINT = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

CENSUS_SECTIONS = T.StructType([
    T.StructField("department", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

# Daily record count report as written to CSV: the date travels as text.
DAILY_COUNTS_CSV = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("value", T.LongType()),
])

# 15-minute profile report as written to CSV; its header repeats
# "datetime", so fields are taken by position.
PROFILE_CSV = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "household_readings": HOUSEHOLD_READINGS,
    "heater_readings": HEATER_READINGS,
    "appliance_readings": APPLIANCE_READINGS,
    "appliance_meters": APPLIANCE_METERS,
    "customer_records": CUSTOMER_RECORDS,
    "timer_links": TIMER_LINKS,
    "census_sections": CENSUS_SECTIONS,
}
