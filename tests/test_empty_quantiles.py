"""Fleet-wide quantiles of tables without values."""

from meterlytics.operators.quantiles import ranked_quantiles


def test_quantiles_without_values_are_null(spark):
    for rows in ([], [(None,), (float("nan"),)]):
        found = ranked_quantiles(spark.createDataFrame(rows, "v double"), "v", [0.5, 0.9]).collect()
        assert sorted((r.p, r.value) for r in found) == [(0.5, None), (0.9, None)]
