"""The one-construct queries against their DuckDB statements, on regular and odd-rows tables."""

from __future__ import annotations

from collections import Counter

import pytest

from orderlens import jobs
from orderlens.plans import primitives as p
from tests.compare import assert_same

CASES = [
    ("scan_table", jobs.scan_table, p.SCAN_TABLE_SQL),
    ("create_view", jobs.create_view, p.CREATE_VIEW_SQL),
    ("scan_view", jobs.scan_view, p.SCAN_VIEW_SQL),
    ("drop_view", jobs.drop_view, p.DROP_VIEW_SQL),
    ("temp_table_as", jobs.temp_table_as, p.TEMP_TABLE_AS_SQL),
    ("project_alias", jobs.project_alias, p.PROJECT_ALIAS_SQL),
    ("filter_compare", jobs.filter_compare, p.FILTER_COMPARE_SQL),
    ("filter_and_or", jobs.filter_and_or, p.FILTER_AND_OR_SQL),
    ("filter_ilike", jobs.filter_ilike, p.FILTER_ILIKE_SQL),
    ("filter_between", jobs.filter_between, p.FILTER_BETWEEN_SQL),
    ("filter_is_null", jobs.filter_is_null, p.FILTER_IS_NULL_SQL),
    ("filter_is_true", jobs.filter_is_true, p.FILTER_IS_TRUE_SQL),
    ("case_when", jobs.case_when, p.CASE_WHEN_SQL),
    ("select_distinct", jobs.select_distinct, p.SELECT_DISTINCT_SQL),
    ("derived_table", jobs.derived_table, p.DERIVED_TABLE_SQL),
    ("cte_chain", jobs.cte_chain, p.CTE_CHAIN_SQL),
    ("scalar_subquery", jobs.scalar_subquery, p.SCALAR_SUBQUERY_SQL),
    ("join_inner", jobs.join_inner, p.JOIN_INNER_SQL),
    ("join_star", jobs.join_star, p.JOIN_STAR_SQL),
    ("agg_count_distinct", jobs.agg_count_distinct, p.AGG_COUNT_DISTINCT_SQL),
    ("agg_avg", jobs.agg_avg, p.AGG_AVG_SQL),
    ("agg_min_max", jobs.agg_min_max, p.AGG_MIN_MAX_SQL),
    ("agg_conditional_sum", jobs.agg_conditional_sum, p.AGG_CONDITIONAL_SUM_SQL),
    ("limit_rows", jobs.limit_rows, p.LIMIT_ROWS_SQL),
    ("fn_arithmetic", jobs.fn_arithmetic, p.FN_ARITHMETIC_SQL),
    ("fn_round", jobs.fn_round, p.FN_ROUND_SQL),
    ("fn_cast_numeric", jobs.fn_cast_numeric, p.FN_CAST_NUMERIC_SQL),
    ("fn_coalesce", jobs.fn_coalesce, p.FN_COALESCE_SQL),
    ("fn_nullif", jobs.fn_nullif, p.FN_NULLIF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_block_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_sort_multi_order(spark, odd_dir):
    assert_same(jobs.sort_multi(spark, odd_dir), odd_dir, p.SORT_MULTI_SQL, ordered=True)


def test_view_is_reevaluated_and_snapshot_is_not(spark, odd_dir):
    from pyspark.sql import functions as F

    from orderlens.operators.catalog import replace_view, snapshot
    from orderlens.sources.star import Star

    fact = Star.load(spark, odd_dir).fact
    source = fact.groupBy("shipment_key").agg(F.count(F.lit(1)).alias("n"))
    stored = snapshot(source, "stored_counts")
    view = replace_view(source, "live_counts")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, view.collect()))
    assert "stored_counts" in [t.name for t in spark.catalog.listTables()]
    # The snapshot reads its stored rows, the view goes back to the Parquet files on every read.
    assert stored.inputFiles() == []
    assert any(f.endswith("fact_order_item.parquet") for f in view.inputFiles())
