"""Units of each product that the coming months will need, learned from past half-years.

The forecast starts from a product's monthly average over the last year. A ridge
regression learns from earlier half-years how far the months that followed lay
from that average, given the last half-year, the last quarter and the same month a
year before. Where the past shows no such pattern its weights shrink to nothing and
the plain average stands.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AHEAD = 6
SIGNS = ["average", "half_year", "quarter", "season"]
RIDGE = 0.1


def monthly_units(fact: DataFrame) -> DataFrame:
    """Units per product and order month; NULL quantities count as none."""
    lines = fact.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    units = F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0))
    return lines.groupBy("product_key", F.trunc("order_date", "month").alias("month")).agg(units.alias("units"))


def outlook(monthly: DataFrame, days: list[str]) -> DataFrame:
    """For each product sold before a day, and each of the AHEAD months from it, the signs known on that day.

    Every sign but the average is given as its difference from the average.
    """
    past = monthly.select("*", F.explode(F.array(*[F.lit(d).cast("date") for d in days])).alias("day")).filter("month < day")
    age = 12 * (F.year("day") - F.year("month")) + F.month("day") - F.month("month")
    mean = lambda months: F.sum(F.when(age <= months, F.col("units")).otherwise(0)) / months
    same_month = F.array(*[F.sum(F.when(age == 12 - k, F.col("units")).otherwise(0)) for k in range(AHEAD)])
    known = past.groupBy("product_key", "day").agg(mean(12).alias("average"), mean(6).alias("half_year"), mean(3).alias("quarter"), same_month.alias("same_month"))
    months = known.select("*", F.posexplode("same_month").alias("ahead", "season"))
    apart = [(F.col(s) - F.col("average")).alias(s) for s in SIGNS[1:]]
    return months.select("product_key", F.add_months("day", F.col("ahead")).alias("month"), "average", *apart)


def demand_forecast(fact: DataFrame, model_path: str, day: str = "2014-01-01", learn_from: tuple[str, ...] = ("2012-01-01", "2012-07-01", "2013-01-01", "2013-07-01")) -> DataFrame:
    """Expected and real units per product and month of the half-year from ``day``.

    The model learns from the half-years that begin on the days of
    ``learn_from``, which must end by ``day``, and is saved at ``model_path``. No line dated
    ``day`` or later influences it. Without a past to learn from, no model is
    saved and the average of the last year stands.
    """
    monthly = monthly_units(fact).checkpoint()
    with_units = lambda rows: rows.join(monthly, ["product_key", "month"], "left").fillna(0, ["units"])
    known = with_units(outlook(monthly, list(learn_from))).withColumn("label", F.col("units") - F.col("average"))
    forecast = F.col("average")
    if not known.isEmpty():
        steps = [VectorAssembler(inputCols=SIGNS, outputCol="features"), LinearRegression(regParam=RIDGE, fitIntercept=False)]
        Pipeline(stages=steps).fit(known).save(model_path)
        for sign, weight in learned_weights(model_path).items():
            forecast += F.lit(weight) * F.col(sign)
    return with_units(outlook(monthly, [day])).select("product_key", "month", F.greatest(forecast, F.lit(0.0)).alias("forecast"), "units")


def learned_weights(model_path: str) -> dict[str, float]:
    """The weight of each sign in a saved model."""
    return dict(zip(SIGNS, PipelineModel.load(model_path).stages[-1].coefficients.toArray().tolist()))
