"""Cross-fitted regression with Spark MLlib.

Rows are split into folds by a hash of their id; each fold is predicted by a
model fitted on the other folds only, so no prediction comes from a model
that saw its row.  Fitting is distributed by MLlib (tree and gradient
aggregation run on the executors); only model coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import cut_lineage

FOLDS = 5


def fold_of(id_col: str, folds: int = FOLDS, seed: int = 17) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(folds))


def cross_fitted(df: DataFrame, id_col: str, features: Sequence[str], label: str,
                 folds: int = FOLDS, lower: float | None = None, log_target: bool = False) -> DataFrame:
    """``id_col, label, predicted`` for every row, each predicted out of fold by ridge regression.

    With ``log_target`` the model fits ``log1p(label)`` and predictions are
    mapped back with ``expm1``, which suits skewed, non-negative labels.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    target = F.log1p(F.col(label).cast("double")) if log_target else F.col(label).cast("double")
    data = assembler.transform(df.select(id_col, F.col(label).cast("double").alias(label), target.alias("_y"),
                                         *[F.col(c).cast("double").alias(c) for c in features])
                               ).withColumn("_fold", fold_of(id_col, folds))
    data = cut_lineage(data)
    parts = []
    for k in range(folds):
        train = data.where(F.col("_fold") != k)
        test = data.where(F.col("_fold") == k)
        model = LinearRegression(featuresCol="_features", labelCol="_y", regParam=0.1, elasticNetParam=0.0).fit(train)
        pred = F.expm1("prediction") if log_target else F.col("prediction")
        parts.append(model.transform(test).select(id_col, label, pred.alias("predicted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if lower is not None:
        out = out.withColumn("predicted", F.greatest(F.col("predicted"), F.lit(lower)))
    return out
