"""Demand forecast: next month's units per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How much weight the latest month may get against all earlier ones.
WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8, 1.0)


def monthly_units(orders: DataFrame) -> DataFrame:
    """Units of delivered and shipped orders per product and month."""
    sold = orders.where("status in ('DELIVERED', 'SHIPPED') and product_id is not null and order_date is not null")
    month = F.trunc("order_date", "month").alias("month")
    return sold.groupBy("product_id", month).agg(F.sum("quantity").cast("long").alias("units"))


def _smoothed(history: Column, weight: float) -> Column:
    """(error, level): how far exponential smoothing with this weight missed each
    month when it knew only the months before, and where it stands at the end."""
    level, error = F.get(history, F.lit(0)), F.lit(0.0)

    def step(state: Column, units: Column) -> Column:
        missed = units - state["level"]
        return F.struct(
            (state["error"] + F.abs(missed)).alias("error"), (state["level"] + weight * missed).alias("level")
        )

    rest = F.slice(history, F.lit(2), F.greatest(F.size(history) - 1, F.lit(0)))
    return F.aggregate(rest, F.struct(error.alias("error"), level.alias("level")), step)


def forecast_month(units: DataFrame, month: Column) -> DataFrame:
    """(product_id, month, forecast_units) for every product sold before
    ``month``, from earlier months alone.

    Each product gets its own exponential smoothing: the weight that would have
    forecast the product's past months best. Months without sales count 0 from the
    product's first sale on. A product's months fit one array (one entry a month),
    so fitting is a single aggregate per product.
    """
    known = units.where(F.col("month") < month)
    sold = known.groupBy("product_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units")
    )
    months = F.sequence("first", F.add_months(month, -1), F.expr("interval 1 month"))
    history = F.transform(months, lambda m: F.coalesce(F.element_at("units", m), F.lit(0)).cast("double"))
    sold = sold.select("product_id", history.alias("history"))
    fits = F.array(*[_smoothed(F.col("history"), w) for w in WEIGHTS])
    best = F.array_min(fits)["level"]
    return sold.select("product_id", month.alias("month"), F.greatest(best, F.lit(0.0)).alias("forecast_units"))


def demand_forecast(orders: DataFrame) -> DataFrame:
    """Forecasts for the latest month with sales, beside what was really sold, and
    for the month after it (``actual_units`` null)."""
    units = monthly_units(orders)
    last = units.agg(F.max("month")).first()[0]
    latest = F.lit(last).cast("date")
    check = forecast_month(units, latest)
    sold = units.where(F.col("month") == latest).select("product_id", F.col("units").alias("actual_units"))
    check = check.join(sold, "product_id", "left").fillna(0, ["actual_units"])
    ahead = forecast_month(units, F.add_months(latest, 1)).withColumn("actual_units", F.lit(None).cast("long"))
    return check.unionByName(ahead)
