"""Every query with reference SQL returns exactly what the SQL states.

Runs on the sf0.01 sample and on the ``odd`` sample, which adds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import duck_on, rows_of
from sessionlens.plans import activity, logs, reports, searches, shared

QUERIES = [
    (reports, "session_stats"),
    (reports, "session_stats_wide"),
    (reports, "session_stats_int_median"),
    (reports, "sessionize"),
    (reports, "flatten_bag"),
    (reports, "group_count"),
    (reports, "group_average"),
    (reports, "group_min"),
    (reports, "group_max"),
    (reports, "group_variance"),
    (reports, "group_median"),
    (reports, "group_median_int"),
    (reports, "group_summary"),
    (reports, "bucketed_stats"),
    (reports, "daily_session_stats"),
    (reports, "attach_group_stats"),
    (reports, "tagged_union"),
    (reports, "gap_histogram"),
    (reports, "query_length_by_hour"),
    (reports, "computed_column"),
    (reports, "insert_constants"),
    (reports, "project_rename"),
    (reports, "time_bucket"),
    (reports, "text_sink"),
    (reports, "sid_event_pages"),
    (reports, "sid_times"),
    (reports, "sort_within_group"),
    (reports, "top_sids"),
    (reports, "duplicate_rows"),
    (activity, "visits"),
    (activity, "peak_open_sessions"),
    (searches, "near_duplicate_rows"),
    (logs, "log_scan"),
    (logs, "typed_log_scan"),
    (logs, "typed_log_scan_nulls"),
    (logs, "bad_log_lines"),
    (logs, "check_time_order"),
    (logs, "check_group_counts"),
    (logs, "cogroup"),
    (logs, "log_sessionize"),
    (logs, "late_lines"),
    (logs, "delivery_lag"),
    (shared, "events_sessionize"),
    (shared, "events_session_stats"),
    (shared, "events_session_stats_wide"),
    (shared, "orders_check_time_order"),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_query_matches_reference_sql(spark, data_root, sample, module, name):
    folder = f"{data_root}/{sample}"
    df = getattr(module, name)(spark, folder)
    rel = duck_on(folder).sql(getattr(module, name.upper() + "_SQL"))
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())
