"""DataFrame operators: filters and splits, column mapping, joins, aggregation,
pivot, windows, ordering and sampling, reshaping and user code."""

from rivulet.operators.aggregate import aggregate, pivot
from rivulet.operators.join import join, lookup
from rivulet.operators.order import sample_first, sample_percent, sample_random, sort, top_k
from rivulet.operators.project import add_columns, map_columns
from rivulet.operators.usercode import apply_user_code, guarded_select, map_rows, run_sql_script
from rivulet.operators.window import (SortKey, deduplicate, number_rows, number_within_groups,
                                      record_id, top_k_per_group)

__all__ = [
    "aggregate", "pivot", "join", "lookup", "sample_first", "sample_percent", "sample_random",
    "sort", "top_k", "add_columns", "map_columns",
    
    "apply_user_code", "guarded_select", "map_rows", "run_sql_script", "SortKey",
    "deduplicate", "number_rows", "number_within_groups", "record_id", "top_k_per_group",
]
