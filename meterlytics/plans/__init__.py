"""Jobs over a data folder of stored tables.

Each public job takes ``(spark, data_dir, ...)`` with the standard report
parameters as keyword defaults and returns a lazy DataFrame.  Jobs that
must also store outputs take explicit output locations.
"""
