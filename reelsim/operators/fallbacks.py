"""Fallbacks shared by the neighbourhood models: cold-start filling and clamping to the rating scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.functions.numeric import clamp


def fill_cold_start(predictions: DataFrame, means: DataFrame, key: str, default: float = 3.5,
                    source_names: tuple[str, str, str] = ("neighbors", "item_mean", "default")) -> DataFrame:
    """Fill a null ``prediction`` with the mean of ``key`` (a table of key, mean), else ``default``.

    Adds ``source``: the first name when the model predicted, the second for the mean, the
    third for the default. Apply before clamping, since least/greatest skip nulls.
    """
    joined = predictions.join(means.select(key, F.col("mean").alias("_fill_mean")), key, "left")
    source = (F.when(F.col("prediction").isNotNull(), source_names[0])
              .when(F.col("_fill_mean").isNotNull(), source_names[1]).otherwise(source_names[2]))
    return (joined.withColumn("source", source)
            .withColumn("prediction", F.coalesce("prediction", "_fill_mean", F.lit(float(default))))
            .drop("_fill_mean"))


def clamp_predictions(predictions: DataFrame, bounds: tuple[float, float] = (0.0, 5.0),
                      keep_raw: bool = False) -> DataFrame:
    """Clip ``prediction`` to [lo, hi]; with ``keep_raw`` the unclamped value is kept as ``raw``."""
    out = predictions.withColumn("raw", F.col("prediction")) if keep_raw else predictions
    return out.withColumn("prediction", clamp(F.col("prediction"), *bounds))
