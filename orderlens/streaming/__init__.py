"""Incremental jobs over the order-item feed: the current-version upsert and streaming marts."""

from orderlens.streaming.marts import customer_revenue_stream, monthly_market_revenue_stream
from orderlens.streaming.upsert import upsert_order_items

__all__ = ["customer_revenue_stream", "monthly_market_revenue_stream", "upsert_order_items"]
