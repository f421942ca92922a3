"""How many units of each product to expect in the coming months.

A product's demand is taken as a steady rate of units per order item sold in the whole shop, times the number of
order items that the month should bring.  The first leaves out growth and season, which all products share; the
second has them, and isn't moved by single bulk purchases, since it counts items and not units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.aggregates import latest_versions
from orderlens.operators.catalog import compute_once
from orderlens.sources.star import Star


def product_demand_forecast(star: Star, first_month: dt.date = dt.date(2024, 10, 1), months: int = 3, past_months: int = 36) -> DataFrame:
    """Expected units of every product ever ordered, for each of the ``months`` (at most 12) from ``first_month`` on.

    Only order items dated before ``first_month`` are read, in their latest version.  A product's rate is the mean of
    the middle half of its monthly rates over the last ``past_months`` with sales, or since its first sale if that is
    later, with 0 for months without it; so neither a bulk purchase nor a gap moves it much.  A month should bring the
    items of the same month a year earlier (else the mean of the last twelve), times the growth from the year before last
    to the last one.
    """
    columns = ["order_item_id", "loaded_at", "product_key", "order_date_key", "order_item_quantity"]
    dates = star.date.where(F.col("full_date") < F.lit(first_month)).select(
        F.col("date_key").alias("order_date_key"), F.trunc("full_date", "month").alias("month"))
    past = latest_versions(star.fact.select(*columns).join(dates, "order_date_key"))
    sold = compute_once(past.join(star.product, "product_key", "left_semi").groupBy("product_key", "month").agg(
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"), F.count(F.lit(1)).alias("items")))

    # One row a month: place 1 is the latest.
    calendar = sold.groupBy("month").agg(F.sum("items").alias("all_items")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("month"))))
    before = F.months_between(F.lit(first_month), "month")
    last_year = F.sum(F.when(before <= 12, F.col("all_items")))
    year_before = F.sum(F.when((before > 12) & (before <= 24), F.col("all_items")))
    season = calendar.agg(F.struct(
        F.map_from_entries(F.collect_list(F.struct("month", "all_items"))).alias("items"),
        F.coalesce(last_year / 12, F.lit(0.0)).alias("mean"),
        F.coalesce(F.try_divide(last_year, year_before), F.lit(1.0)).alias("growth"))).scalar()

    rates = F.array_sort(F.collect_list(F.when(F.col("place") <= past_months, F.greatest(F.col("units"), F.lit(0)) / F.col("all_items"))))
    known = F.least(F.max("place"), F.lit(past_months))
    products = sold.join(calendar, "month").groupBy("product_key").agg(rates.alias("rates"), known.alias("known"))
    every = F.concat(F.array_repeat(F.lit(0.0), F.col("known") - F.size("rates")), F.col("rates"))
    cut = F.floor(F.col("known") / 4).cast("int")
    middle = F.slice(every, cut + 1, F.col("known") - 2 * cut)
    rate = F.aggregate(middle, F.lit(0.0), lambda total, value: total + value) / F.size(middle)

    ahead = F.explode(F.sequence(F.lit(first_month), F.add_months(F.lit(first_month), months - 1), F.expr("INTERVAL 1 MONTH")))
    items = F.coalesce(F.col("season.items")[F.add_months("month", -12)] * F.col("season.growth"), F.col("season.mean"))
    return products.select("product_key", rate.alias("rate"), season.alias("season"), ahead.alias("month")).select(
        "product_key", "month", (F.col("rate") * items).alias("forecast_units"))
