"""Rankings and leaderboards.

* Full rankings of a customer's orders use :func:`~orderlens.operators.ranking.rank_within_groups`,
  which never sorts all of one customer's orders in a single task.
* Top-n per group filters a window rank; Spark limits each group to its first n rows before and after
  the shuffle, so a huge group sends only those rows.
* Fact rows are reduced before joining a dimension that grows with the data (customers, products):
  the join then handles one row per customer or per (location, product) instead of one per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum
from orderlens.operators.ranking import rank_within_groups
from orderlens.operators.topk import top_n_per_group
from orderlens.sources.star import Star


def customer_order_totals(star: Star, name: str) -> DataFrame:
    """One row per (customer, order) with the sum of its non-NULL sales."""
    return star.fact.groupBy("customer_key", "order_id").agg(money_sum("sales").alias(name))


def customer_order_row_numbers(star: Star) -> DataFrame:
    """Each customer's orders numbered 1..n by ascending revenue (NULL last; ties by order id)."""
    totals = customer_order_totals(star, "total_sales")
    return rank_within_groups(
        totals, ["customer_key"], "total_sales", "customer_ranking",
        ascending=True, method="row_number", tie_breaker="order_id",
    )


def customer_order_ranks(star: Star) -> DataFrame:
    """Each customer's orders ranked by ascending revenue; ties share a rank, gaps follow."""
    totals = customer_order_totals(star, "tot_sales")
    return rank_within_groups(totals, ["customer_key"], "tot_sales", "ranking", ascending=True, method="rank")


def customer_smallest_orders(star: Star, n: int = 3, total_col: str = "total_sales",
                             rank_col: str = "customer_ranking", descending: bool = False) -> DataFrame:
    """Each customer's orders whose revenue rank is at most ``n`` (ties kept).

    The rank is ascending (smallest orders first) by default; ``descending=True`` gives the largest
    orders instead (NULL totals first).
    """
    totals = customer_order_totals(star, total_col)
    order = F.col(total_col).desc_nulls_first() if descending else F.col(total_col).asc_nulls_last()
    return top_n_per_group(totals, ["customer_key"], [order], n, rank_col, method="rank")


def top_products_per_country(star: Star, n: int = 5, geography: str = "order_country") -> DataFrame:
    """Highest-revenue product names per order country, ties kept; the place is output as market.

    ``geography="market"`` ranks within the location's market instead of its country.
    """
    # The small location dimension is attached in the map stage, so items are reduced to one row per
    # (place, product) before the join to the growing product dimension.
    pre = star.joined("location").groupBy(geography, "product_key").agg(F.sum("sales").alias("s"))
    joined = star.joined("product", fact=pre)
    per = joined.groupBy(F.col(geography).alias("market"), "product_name").agg(
        money_sum("s").alias("total_revenue")
    )
    return top_n_per_group(per, ["market"], [F.col("total_revenue").desc_nulls_first()], n, "ranking", "rank")


def top_customers_per_segment(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers per segment (ties numbered by customer key)."""
    per_customer = star.fact.groupBy("customer_key").agg(money_sum("sales").alias("total_revenues"))
    joined = per_customer.join(star.customer, "customer_key")
    ranked = top_n_per_group(
        joined, ["customer_segment"],
        [F.col("total_revenues").desc_nulls_first(), F.col("customer_key")], n, "customer_rank", "row_number",
    )
    return ranked.select(
        "customer_key", "customer_segment", "customer_fname", "customer_lname", "total_revenues", "customer_rank"
    )


def _country_mode_revenue(star: Star, name: str) -> DataFrame:
    joined = star.joined("location", "shipment")
    return joined.groupBy("order_country", "shipping_mode").agg(money_sum("sales").alias(name))


def countries_per_shipping_mode(star: Star, n: int = 3, ascending: bool = True) -> DataFrame:
    """The ``n`` lowest-revenue countries per shipping mode (NULL last; ties by country).

    ``ascending=False`` gives the highest-revenue countries (NULL first).
    """
    per = _country_mode_revenue(star, "total_revenues")
    revenue = F.col("total_revenues")
    order = [revenue.asc_nulls_last() if ascending else revenue.desc_nulls_first(), F.col("order_country")]
    return top_n_per_group(per, ["shipping_mode"], order, n, "revenue_ranks", "row_number")


def top_shipping_modes_per_country(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue shipping modes per country, ties kept."""
    per = _country_mode_revenue(star, "total_revenues")
    return top_n_per_group(
        per, ["order_country"], [F.col("total_revenues").desc_nulls_first()], n, "revenue_rank", "rank"
    )


def country_year_product_leaderboard(star: Star, n: int = 5, geography: str = "order_country") -> DataFrame:
    """The ``n`` best (product name, category) pairs per country and year, sorted for display.

    ``geography="market"`` builds the leaderboard per market instead of per country.
    """
    # Location and date are attached in the map stage, so items are reduced to one row per
    # (place, year, product) before the join to the growing product dimension.
    pre = star.joined("location", "date").groupBy(geography, "year", "product_key").agg(F.sum("sales").alias("s"))
    joined = star.joined("product", fact=pre)
    per = joined.groupBy(
        F.col(geography).alias("market"), "year", "product_name", "category_key"
    ).agg(money_sum("s").alias("total_revenue"))
    order = [
        F.col("total_revenue").desc_nulls_first(),
        F.col("product_name"),
        F.col("category_key").asc_nulls_last(),
    ]
    ranked = top_n_per_group(per, ["market", "year"], order, n, "product_ranking", "row_number")
    return ranked.orderBy("market", "year", "product_ranking")


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products per category (NULL category is one), ties kept."""
    per_product = star.fact.groupBy("product_key").agg(money_sum("sales").alias("total_revenue"))
    joined = per_product.join(star.product.select("product_key", "product_name", "category_key"), "product_key")
    ranked = top_n_per_group(
        joined, ["category_key"], [F.col("total_revenue").desc_nulls_first()], n, "product_rank", "rank"
    )
    return ranked.select("category_key", "product_key", "product_name", "total_revenue", "product_rank")


def top_customers_per_market(star: Star, n: int = 2) -> DataFrame:
    """The ``n`` highest-revenue customers (NULL key is one) per market, ties kept."""
    joined = star.joined("location")
    per = joined.groupBy("market", "customer_key").agg(money_sum("sales").alias("total_revenues"))
    return top_n_per_group(per, ["market"], [F.col("total_revenues").desc_nulls_first()], n, "ranking", "rank")


# DuckDB statements of the same results, used by the tests.

_CUSTOMER_ORDERS = (
    "SELECT customer_key, order_id, CAST(sum(sales) AS DECIMAL(28,2)) AS t "
    "FROM fact_order_item GROUP BY customer_key, order_id"
)

CUSTOMER_ORDER_ROW_NUMBERS_SQL = f"""
SELECT customer_key, order_id, t AS total_sales,
       CAST(row_number() OVER (PARTITION BY customer_key ORDER BY t ASC NULLS LAST, order_id) AS INTEGER)
         AS customer_ranking
FROM ({_CUSTOMER_ORDERS})
"""

CUSTOMER_ORDER_RANKS_SQL = f"""
SELECT customer_key, order_id, t AS tot_sales,
       CAST(rank() OVER (PARTITION BY customer_key ORDER BY t ASC NULLS LAST) AS INTEGER) AS ranking
FROM ({_CUSTOMER_ORDERS})
"""

CUSTOMER_SMALLEST_ORDERS_SQL = f"""
SELECT customer_key, order_id, t AS total_sales, customer_ranking FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY customer_key ORDER BY t ASC NULLS LAST) AS INTEGER) AS customer_ranking
  FROM ({_CUSTOMER_ORDERS})) WHERE customer_ranking <= 3
"""

CUSTOMER_ORDERS_RANK_LE2_SQL = f"""
SELECT customer_key, order_id, t AS total_revenues, ranking FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY customer_key ORDER BY t ASC NULLS LAST) AS INTEGER) AS ranking
  FROM ({_CUSTOMER_ORDERS})) WHERE ranking <= 2
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT l.order_country AS market, p.product_name, CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenue,
         CAST(rank() OVER (PARTITION BY l.order_country ORDER BY sum(f.sales) DESC NULLS FIRST) AS INTEGER) AS ranking
  FROM fact_order_item f
  JOIN dim_order_location l ON f.order_location_key = l.order_location_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY l.order_country, p.product_name) WHERE ranking <= 5
"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = """
SELECT customer_key, customer_segment, customer_fname, customer_lname, total_revenues, customer_rank FROM (
  SELECT c.customer_key, c.customer_segment, c.customer_fname, c.customer_lname,
         CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenues,
         CAST(row_number() OVER (PARTITION BY c.customer_segment
                                 ORDER BY sum(f.sales) DESC NULLS FIRST, c.customer_key) AS INTEGER) AS customer_rank
  FROM fact_order_item f JOIN dim_customer c ON f.customer_key = c.customer_key
  GROUP BY c.customer_key, c.customer_segment, c.customer_fname, c.customer_lname) WHERE customer_rank <= 3
"""

_COUNTRY_MODE = """
  SELECT l.order_country, s.shipping_mode, CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenues
  FROM fact_order_item f
  JOIN dim_order_location l ON f.order_location_key = l.order_location_key
  JOIN dim_shipment s ON f.shipment_key = s.shipment_key
  GROUP BY l.order_country, s.shipping_mode
"""

COUNTRIES_PER_SHIPPING_MODE_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shipping_mode
                                    ORDER BY total_revenues ASC NULLS LAST, order_country) AS INTEGER) AS revenue_ranks
  FROM ({_COUNTRY_MODE})) WHERE revenue_ranks <= 3
"""

TOP_SHIPPING_MODES_PER_COUNTRY_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY order_country ORDER BY total_revenues DESC NULLS FIRST) AS INTEGER)
         AS revenue_rank
  FROM ({_COUNTRY_MODE})) WHERE revenue_rank <= 3
"""

COUNTRY_YEAR_PRODUCT_LEADERBOARD_SQL = """
SELECT * FROM (
  SELECT l.order_country AS market, d.year, p.product_name, p.category_key,
         CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenue,
         CAST(row_number() OVER (PARTITION BY l.order_country, d.year
              ORDER BY sum(f.sales) DESC NULLS FIRST, p.product_name, p.category_key ASC NULLS LAST) AS INTEGER)
           AS product_ranking
  FROM fact_order_item f
  JOIN dim_order_location l ON f.order_location_key = l.order_location_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY l.order_country, d.year, p.product_name, p.category_key) WHERE product_ranking <= 5
ORDER BY market, year, product_ranking
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT p.category_key, p.product_key, p.product_name, CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenue,
         CAST(rank() OVER (PARTITION BY p.category_key ORDER BY sum(f.sales) DESC NULLS FIRST) AS INTEGER)
           AS product_rank
  FROM fact_order_item f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.category_key, p.product_key, p.product_name) WHERE product_rank <= 3
"""

TOP_CUSTOMERS_PER_MARKET_SQL = """
SELECT * FROM (
  SELECT l.market, f.customer_key, CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenues,
         CAST(rank() OVER (PARTITION BY l.market ORDER BY sum(f.sales) DESC NULLS FIRST) AS INTEGER) AS ranking
  FROM fact_order_item f JOIN dim_order_location l ON f.order_location_key = l.order_location_key
  GROUP BY l.market, f.customer_key) WHERE ranking <= 2
"""
