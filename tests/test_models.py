"""Out-of-fold predictors: every card predicted once, by a model that never saw it."""

import pytest
from pyspark.sql import functions as F

from cardlake import jobs
from cardlake.operators import learn as L


def test_out_of_fold_predictions_never_see_their_row(spark):
    # a made-up labelled set: y = 2x, plus one row whose label is far off
    rows = [(f"r{i}", float(i % 10), 2.0 * (i % 10)) for i in range(200)] + [("odd", 5.0, 1000.0)]
    df = spark.createDataFrame(rows, "id string, x double, y double")
    out = {r.id: r.predicted for r in L.cross_fitted(df, "id", ["x"], "y").collect()}
    assert len(out) == 201
    # the odd row's own label cannot pull its prediction: its model was fitted without it
    assert abs(out["odd"] - 10.0) < 8.0


@pytest.mark.parametrize("name", ["predict_power_from_pips", "predict_power_from_text"])
def test_stats_models_beat_the_mean(spark, sf001, name):
    out = getattr(jobs, name)(spark, sf001)
    r = out.agg(F.avg((F.col("predicted") - F.col("stats")) ** 2).alias("mse"), F.var_pop("stats").alias("base"),
                F.count("*").alias("n"), F.count_distinct("card_id").alias("ids")).first()
    assert r.n == r.ids and r.mse < r.base


def test_price_model_shape(spark, sf001):
    out = jobs.predict_price_from_reprints(spark, sf001)
    r = out.agg(F.count("*").alias("n"), F.count_distinct("card_id").alias("ids"), F.min("predicted").alias("lo")).first()
    assert r.n == r.ids > 0 and r.lo >= 0
