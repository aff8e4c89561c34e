"""Rating predictions from how far users and items usually lie from the overall mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsim.operators.fallbacks import clamp_predictions
from reelsim.session import materialize, temporary_tables

USER, ITEM, KEY = "user_id", "item_id", ["user_id", "item_id"]


def fit_biases(train: DataFrame, reg: float = 3.0, tolerance: float = 1e-8) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean training rating m, and a bias for each user and item: (m, users, items).

    Together the biases minimise the sum of (rating - m - user bias - item bias)^2 and ``reg``
    times all squared biases. ``train`` has one row per (user_id, item_id). The user biases
    follow from those of the items, which leaves a linear system with one unknown per item.
    It is solved by conjugate gradients: a step sends one number per item to its raters and
    back. ``reg`` must be positive; it then bounds the distance to the solution by the
    remaining error / reg, so the steps end when no item bias is off by over ``tolerance``.
    Without training rows m is None.
    """
    if reg <= 0:
        raise ValueError("reg must be positive")
    mean = train.agg(F.avg("rating")).first()[0]
    with temporary_tables(train.sparkSession) as write:
        rows = write(train.select(*KEY, (F.col("rating") - F.lit(mean)).cast("double").alias("rest")), "rests")
        weight = F.count(F.lit(1)) + F.lit(float(reg))

        def over_raters(per_user: DataFrame) -> DataFrame:
            return rows.join(per_user, USER).groupBy(ITEM).agg(F.sum("share").alias("shared"))

        totals = rows.groupBy(ITEM).agg(weight.alias("weight"), F.sum("rest").alias("total"))
        shared = over_raters(rows.groupBy(USER).agg((F.sum("rest") / weight).alias("share")))
        items = write(totals.join(shared, ITEM).select(
            ITEM, "weight", F.lit(0.0).alias("bias"), (F.col("total") - F.col("shared")).alias("error")), "items")
        items = items.withColumn("direction", F.col("error") / F.col("weight"))
        square, size = _error(items)
        while square > (reg * tolerance) ** 2:
            shared = over_raters(rows.join(items.select(ITEM, "direction"), ITEM).groupBy(USER).agg((F.sum("direction") / weight).alias("share")))
            moved = write(items.join(shared, ITEM).withColumn("image", F.col("weight") * F.col("direction") - F.col("shared")), "items")
            step = size / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
            items = moved.select(ITEM, "weight", (F.col("bias") + step * F.col("direction")).alias("bias"),
                                 (F.col("error") - step * F.col("image")).alias("error"), "direction")
            before = size
            square, size = _error(items)
            items = items.withColumn("direction", F.col("error") / F.col("weight") + size / before * F.col("direction"))
        items = materialize(items.select(ITEM, F.col("bias").alias("item_bias")), "item-biases")
        users = materialize(rows.join(items, ITEM).groupBy(USER).agg((F.sum(F.col("rest") - F.col("item_bias")) / weight).alias("user_bias")), "user-biases")
    return mean, users, items


def _error(items: DataFrame) -> tuple[float, float]:
    """The sum of squared errors, plain and divided by the weights; zeros without rows."""
    square = F.col("error") * F.col("error")
    return tuple(x or 0.0 for x in items.agg(F.sum(square), F.sum(square / F.col("weight"))).first())


def predict_biases(train: DataFrame, pairs: DataFrame, reg: float = 3.0, default: float = 3.5) -> DataFrame:
    """user_id, item_id and prediction of every distinct pair: the mean and both biases, within [0, 5].

    A user or item without training ratings has bias 0. ``default`` stands for the mean
    when there is no training row at all.
    """
    mean, users, items = fit_biases(train, reg)
    known = pairs.select(*KEY).distinct().join(users, USER, "left").join(items, ITEM, "left").na.fill(0.0, ["user_bias", "item_bias"])
    return clamp_predictions(known.select(*KEY, (F.lit(default if mean is None else mean) + F.col("user_bias") + F.col("item_bias")).alias("prediction")))
