"""Reports over the order lines that the stream has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.asof import DAY, latest_before


REORDER_COLUMNS = ["kafka_partition", "kafka_offset", "stock_code", "order_time", "units_ordered", "stock_after"]


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled line with the purchase it reverses: the customer's latest
    one of the item that isn't later. Refunds without a purchase stand out by
    their null ``purchase_invoice_no``."""
    sold = lines.where("not is_cancellation and quantity > 0 and invoice_time is not null").select(
        "customer_id",
        "stock_code",
        "kafka_partition",
        "kafka_offset",
        F.col("invoice_no").alias("purchase_invoice_no"),
        F.col("invoice_time").alias("purchase_time"),
    )
    wanted = ["kafka_partition", "kafka_offset", "invoice_no", "customer_id", "stock_code", "quantity"]
    cancelled = lines.where("is_cancellation").select(*wanted, "invoice_time")
    return latest_before(
        cancelled,
        sold.withColumn("_sold_at", F.col("purchase_time")),
        ["customer_id", "stock_code"],
        "invoice_time",
        "_sold_at",
        ["purchase_invoice_no", "purchase_time"],
        ties=["kafka_partition", "kafka_offset"],
        slot=7 * DAY,
    ).drop("invoice_time")


def hourly_item_sales(lines: DataFrame) -> DataFrame:
    """Units and revenue of each item per hour of sale time (a streaming or
    batch aggregate)."""
    sold = lines.where("not is_cancellation and quantity > 0 and invoice_time is not null")
    return (
        sold.groupBy(F.window("invoice_time", "1 hour"), "stock_code")
        .agg(F.sum("quantity").alias("units"), F.sum("line_amount").alias("revenue"))
        .select(F.col("window.start").alias("hour"), "stock_code", "units", "revenue")
    )


def trending_items(hourly: DataFrame, hours: int = 24, most: int = 10) -> DataFrame:
    """The best-selling items of the last ``hours`` hours, for every hour's end.
    Ties go to the lesser stock code."""
    # An hour's sales count in every window that holds it; these are far fewer
    # rows than there are lines.
    ends = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("_later")
    spread = hourly.select("*", ends).withColumn("window_end", F.timestamp_seconds(F.unix_timestamp("hour") + F.col("_later") * 3600))
    totals = spread.groupBy("window_end", "stock_code").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    best = Window.partitionBy("window_end").orderBy(F.desc("units"), "stock_code")
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("window_end", "rank", "stock_code", "units", "revenue")


def stock_reorders(lines: DataFrame, opening: int = 50, level: int = 20, lot: int = 50) -> DataFrame:
    """The lines at which an item is ordered anew, after all lines in the order
    of their sale.

    An item starts with ``opening`` units. When a line leaves fewer than
    ``level``, the fewest lots that bring it back to that are ordered and added at
    once. Lots are never sent back, so how many have been ordered follows from the
    most that was ever sold on balance. That is a running sum and a running
    maximum, taken per item and day and carried on from day to day, so that a
    busy item spreads over many tasks.
    """
    sold = lines.where("invoice_time is not null").select(
        "kafka_partition",
        "kafka_offset",
        "stock_code",
        F.col("invoice_time").alias("order_time"),
        F.col("quantity").cast("long").alias("quantity"),
        F.to_date("invoice_time").alias("_day"),
    )
    in_day = Window.partitionBy("stock_code", "_day").orderBy("order_time", "kafka_partition", "kafka_offset")
    sums = sold.withColumn("_sold", F.sum("quantity").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    sums = sums.withColumn("_most_before", F.max("_sold").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    days = sums.groupBy("stock_code", "_day").agg(F.sum("quantity").alias("_total"), F.max("_sold").alias("_peak"))
    earlier = Window.partitionBy("stock_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_sold_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    days = days.withColumn("_peak", F.col("_sold_before") + F.col("_peak"))
    days = days.select("stock_code", "_day", "_sold_before", F.max("_peak").over(earlier).alias("_peak_before"))

    def lots(most_sold):
        short = F.lit(level - opening) + most_sold
        return F.greatest(F.lit(0), F.ceil(short / F.lit(lot)))

    before = F.greatest("_peak_before", F.col("_sold_before") + F.col("_most_before"), F.lit(0))
    now = F.col("_sold_before") + F.col("_sold")
    joined = sums.join(days, ["stock_code", "_day"]).withColumn("_before", lots(before)).withColumn("_now", lots(now))
    ordered = joined.where("_now > _before")
    return ordered.select(
        "kafka_partition",
        "kafka_offset",
        "stock_code",
        "order_time",
        ((F.col("_now") - F.col("_before")) * lot).cast("long").alias("units_ordered"),
        (F.lit(opening) - now + F.col("_now") * lot).cast("long").alias("stock_after"),
    )
