"""Spark-native analytics for household electricity meter data.

The package turns raw meter exports (household totals every 15 minutes,
water-heater sub-meters and appliance sub-meters every minute), customer
extracts and census sections into validation reports: cohorts, outlier
handling, gap-free grids, completeness audits, load profiles, usage
patterns, contract checks and census-area counts.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so the same code runs on a laptop and on a
cluster.  Jobs in :mod:`meterlytics.plans` bind operators to the stored
tables; :mod:`meterlytics.streaming` holds the incremental variants.
"""

__version__ = "0.1.0"
