"""Customers who stay away for longer than they usually do.

A customer's state only changes on a day of purchase: until the next one, the days so far give the usual gap, and
so the day from which the customer counts as at risk.  Every state is therefore one row with the months whose last
day it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import ratio2
from orderlens.operators.catalog import compute_once, write_table
from orderlens.sources.star import Star


def repeat_customer_months(star: Star) -> DataFrame:
    """The state of every customer with two purchase days or more at the end of each month with sales.

    ``away_days`` counts from the latest purchase day to the month's last day, and the customer is ``at_risk`` when
    it exceeds twice the mean number of days between purchase days.
    """
    days = star.fact.select("customer_key", "order_date_key").distinct()
    days = compute_once(
        star.joined("customer", "date", fact=days).select("customer_key", "customer_segment", F.col("full_date").alias("day")))
    own = Window.partitionBy("customer_key").orderBy("day")
    states = days.select(
        "customer_key", "customer_segment", "day", F.lead("day").over(own).alias("next_day"),
        F.datediff("day", F.min("day").over(own)).alias("span"), (F.row_number().over(own) - 1).alias("gaps")).where("gaps > 0")

    months = days.select(F.last_day("day").alias("month_end")).distinct()
    last = months.agg(F.max("month_end")).scalar()
    # The state holds at the ends of the months from its own day's up to the one before the next day's.
    until = F.coalesce(F.add_months(F.trunc("next_day", "month"), -1), last)
    first = F.trunc("day", "month")
    ends = F.when(first <= until, F.sequence(first, until, F.expr("INTERVAL 1 MONTH")))
    away = F.datediff("month_end", "day")
    return states.select("*", F.explode(ends).alias("start")).withColumn("month_end", F.last_day("start")).join(
        months, "month_end", "left_semi").select(
        F.year("month_end").alias("year"), F.month("month_end").alias("month"), "customer_segment", "customer_key",
        F.col("day").alias("last_purchase"), away.alias("away_days"),
        (F.col("span") / F.col("gaps")).alias("usual_gap_days"), (away * F.col("gaps") > 2 * F.col("span")).alias("at_risk"))


def customer_churn_risk(star: Star, path: str) -> DataFrame:
    """Repeat customers per month and segment, and how many of them are at risk.

    The customers at risk are written as a table to ``path``, in one folder a year and month, for whoever wants to win
    them back.
    """
    states = repeat_customer_months(star)
    write_table(states.where("at_risk").drop("at_risk"), path, ["year", "month"])
    at_risk = F.count_if("at_risk")
    return states.groupBy("year", "month", "customer_segment").agg(
        F.count(F.lit(1)).alias("repeat_customers"), at_risk.alias("at_risk_customers"),
        ratio2(at_risk, F.count(F.lit(1))).alias("at_risk_share"))


# DuckDB statement of the same result, used by the tests: every month looks at all purchase days before its end.
CUSTOMER_CHURN_RISK_SQL = f"""
WITH p AS (SELECT DISTINCT c.customer_key, c.customer_segment, d.full_date AS day FROM fact_order_item f
           JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_key = d.date_key),
m AS (SELECT DISTINCT last_day(day) AS e FROM p),
s AS (SELECT e, customer_key, customer_segment, count(*) - 1 AS gaps, max(day) - min(day) AS span, e - max(day) AS away
      FROM m JOIN p ON day <= e GROUP BY e, customer_key, customer_segment HAVING count(*) > 1)
SELECT year, month, customer_segment, repeat_customers, at_risk_customers,
       {duck.ratio2('at_risk_customers', 'repeat_customers', num_scale=0)} AS at_risk_share
FROM (SELECT CAST(year(e) AS INT) AS year, CAST(month(e) AS INT) AS month, customer_segment, count(*) AS repeat_customers,
             count(*) FILTER (away * gaps > 2 * span) AS at_risk_customers FROM s GROUP BY ALL)
"""
