"""Forecasts of company figures from earlier years."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What the size of next year's profits is predicted from, all as differences of logarithms.
FEATURES = ["since_last_year", "since_two_years", "above_usual", "asset_growth"]
MIN_TRAINING_ROWS = 30
#: The logarithm of a year's growth is kept within this of zero.
MAX_GROWTH = 1.5


def _log_ratio(value: Column, base: Column, most: float) -> Column:
    """Logarithm of how often ``base`` goes into ``value``, limited to ``most``; 0 if one is missing or zero."""
    logs = F.when((value != 0) & (base != 0), F.log(F.abs(value)) - F.log(F.abs(base)))
    return F.coalesce(F.greatest(F.lit(-most), F.least(F.lit(most), logs)), F.lit(0.0))


def profit_forecast(metrics: DataFrame, year: int = 2023) -> DataFrame:
    """Forecast each company's profits of ``year``, for companies with profits in the year before.

    ``metrics`` holds yearly profits and assets by cik, year and industry. The
    size of the profits and their sign are predicted apart, because a loss says
    little about the size or sign of the next result. A regression that outliers
    hardly move predicts the size: profits far above or below their earlier level,
    or their usual share of the company's assets, tend to return. The sign is the company's usual one.
    The regression learns from the years before ``year`` only. With too few of
    them, the size stays as it was.
    """
    # Amounts are exact decimals up to here, so sums do not depend on their order.
    totals = (metrics.withColumn("year", F.col("year").try_cast("int")).where(F.col("year") <= year)
              .groupBy("cik", "year").agg(F.sum("profits").alias("exact_profits"), F.sum("assets").alias("exact_assets")))
    actual = totals.where(F.col("year") == year).select("cik", F.col("exact_profits").alias("actual"))
    known = totals.where(F.col("year") < year)
    asked = known.where((F.col("year") == year - 1) & F.col("exact_profits").isNotNull()).select("cik", F.lit(year).alias("year"))

    by_year = Window.partitionBy("cik").orderBy("year")
    years_ago = lambda column, n: F.max(column).over(by_year.rangeBetween(-n, -n))
    rows = known.unionByName(asked, allowMissingColumns=True).withColumns(
        {"profits": F.col("exact_profits").cast("double"), "assets": F.col("exact_assets").cast("double")})
    share = F.when((F.col("profits") != 0) & (F.col("assets") > 0), F.log(F.abs("profits") / F.col("assets")))
    rows = rows.withColumn("share", share).select(
        "cik", "year", "profits", years_ago("exact_profits", 1).alias("previous"),
        (years_ago("share", 1) - F.avg("share").over(by_year.rangeBetween(Window.unboundedPreceding, -1))).alias("above_usual"),
        *[years_ago("profits", n).alias(f"profits{n}") for n in (1, 2, 3)], *[years_ago("assets", n).alias(f"assets{n}") for n in (1, 2)],
        F.avg(F.when(F.col("profits") < 0, 0.0).when(F.col("profits").isNotNull(), 1.0))
        .over(by_year.rangeBetween(Window.unboundedPreceding, -1)).alias("profitable"))
    rows = rows.where("previous is not null").select(
        "cik", "year", "profits", "previous", "profits1", "profitable",
        _log_ratio(F.col("profits1"), F.col("profits2"), 1.0).alias("since_last_year"),
        _log_ratio(F.col("profits1"), F.col("profits3"), 1.0).alias("since_two_years"),
        F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "above_usual")), F.lit(0.0)).alias("above_usual"),
        _log_ratio(F.col("assets1"), F.col("assets2"), 1.0).alias("asset_growth"))

    history = rows.where((F.col("year") < year) & (F.col("profits") != 0) & (F.col("profits1") != 0)).select(
        *FEATURES, _log_ratio(F.col("profits"), F.col("profits1"), MAX_GROWTH).alias("label"))
    growth = F.lit(0.0)
    if history.count() >= MIN_TRAINING_ROWS:
        # The slight penalty keeps features that hardly vary from getting huge weights.
        model = LinearRegression(loss="huber", epsilon=1.1, regParam=0.001, maxIter=100).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(history))
        growth = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    growth = F.greatest(F.lit(-MAX_GROWTH), F.least(F.lit(MAX_GROWTH), growth))
    forecast = F.abs("profits1") * F.exp(growth) * F.when(F.col("profitable") >= 0.5, 1.0).otherwise(-1.0)
    return (rows.where(F.col("year") == year).join(actual, "cik", "left")
            .select("cik", "previous", "actual", forecast.alias("forecast")))
