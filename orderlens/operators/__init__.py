"""Reusable DataFrame operators the analyses are built from."""

from orderlens.operators.aggregates import latest_versions, staged, top_member
from orderlens.operators.catalog import data_state, drop_view, publish_query, replace_view, snapshot, store_once, write_table
from orderlens.operators.ranking import rank_within_groups
from orderlens.operators.sequences import previous_in_sequence, running_total_by_segment
from orderlens.operators.topk import top_k, top_n_per_group, with_rank

__all__ = [
    "data_state",
    "drop_view",
    "latest_versions",
    "previous_in_sequence",
    "rank_within_groups",
    "publish_query",
    "replace_view",
    "running_total_by_segment",
    "snapshot",
    "staged",
    "store_once",
    "top_k",
    "top_member",
    "top_n_per_group",
    "with_rank",
    "write_table",
]
