"""Compare every query that has an exact expected result with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from signtally.plans import (
    batches,
    commits,
    counting,
    logs,
    registrations,
    routing,
    skew,
    streams,
    traffic,
    windows,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    logs.scan_log_files: logs.UPLOAD_LINES_SQL,
    logs.validate_log: logs.LINE_QUALITY_SQL,
    logs.reconcile_log_with_topic: logs.DELIVERY_FAULTS_SQL,
    logs.republish_lost_lines: logs.LOST_LINES_SQL,
    registrations.label_registrations: registrations.LABELS_SQL,
    registrations.quarantine_rejects: registrations.REJECTS_SQL,
    registrations.reject_rate_by_hour: registrations.REJECT_RATES_SQL,
    registrations.custom_record_map: registrations.REGISTRATION_FIELDS_SQL,
    registrations.app_totals: registrations.APP_SHARES_SQL,
    registrations.daily_registrations: registrations.DAILY_COUNTS_SQL,
    windows.sliding_counts: windows.WINDOW_COUNTS_SQL,
    windows.merge_window_counts: windows.MERGED_WINDOWS_SQL,
    windows.custom_window_reduce: windows.WINDOW_SIZES_SQL,
    windows.peak_windows: windows.DAILY_PEAKS_SQL,
    windows.surge_windows: windows.SURGES_SQL,
    batches.ingest_batches: batches.MESSAGE_BATCHES_SQL,
    batches.batch_offset_ranges: batches.OFFSET_RANGES_SQL,
    batches.batch_code_counts: batches.BATCH_CODES_SQL,
    batches.batch_preview: batches.TOP_CODES_SQL,
    batches.running_totals_by_batch: batches.TOTALS_HISTORY_SQL,
    batches.arrival_window_counts: batches.ARRIVAL_WINDOWS_SQL,
    skew.hot_code_counts: skew.HOT_CODES_SQL,
    skew.salted_counts: skew.CODE_COUNTS_SQL,
    skew.selective_salted_counts: skew.CODE_COUNTS_SQL,
    skew.partition_skew: skew.PARTITION_LOADS_SQL,
    routing.round_robin_assign: routing.ROUND_ROBIN_SQL,
    commits.compact_commits: commits.CONTIGUOUS_RANGES_SQL,
    commits.commit_breaks: commits.COMMIT_DISCONTINUITIES_SQL,
    commits.replay_overcount: commits.OVERCOUNTS_SQL,
    traffic.offset_gaps: traffic.GAPS_SQL,
    traffic.lateness_profile: traffic.LATENESS_SQL,
    traffic.rate_cap_headroom: traffic.CAP_OVERRUNS_SQL,
    traffic.quiet_periods: traffic.INACTIVITY_GAPS_SQL,
    traffic.hourly_forecast: traffic.FORECAST_SQL,
    counting.register_stream: counting.RESUMED_REPORT_SQL,
    counting.register_stream_first_start: counting.FULL_REPORT_SQL,
    counting.register_stream_state_rebuild: counting.REBUILT_TOTALS_SQL,
    counting.stream_multi_topic_totals: counting.TOPIC_TOTALS_SQL,
    counting.stream_capped_catch_up: counting.CATCH_UP_BATCHES_SQL,
    streams.stream_running_totals: streams.TOTALS_SQL,
    streams.stream_dedup_totals: streams.SEND_TOTALS_SQL,
    streams.stream_live_board: streams.DASHBOARD_SQL,
    streams.stream_sliding_counts: windows.WINDOW_COUNTS_SQL,
    streams.stream_closed_windows: streams.CLOSED_WINDOWS_SQL,
    streams.stream_on_time_windows: streams.ON_TIME_WINDOWS_SQL,
    streams.register_stream_idle: streams.CLOCK_REPORTS_SQL,
    streams.stream_custom_state: streams.CODE_OCCURRENCE_STATS_SQL,
    streams.stream_app_sightings: streams.APP_OCCURRENCE_STATS_SQL,
    streams.stream_first_registrations: streams.FIRST_REGISTRATIONS_SQL,
    streams.stream_land_registrations: streams.LANDED_SQL,
    streams.stream_fanout: streams.FAN_OUT_AUDIT_SQL,
    streams.partition_sink: streams.DELIVERIES_SQL,
}

CHECKED_BY_BRUTE_FORCE = {
    commits.consume_delay_quantiles,
    counting.stream_adaptive_intake,
    routing.route_messages,
    skew.hot_keys_approx,
    streams.stream_users_approx,
    streams.stream_wall_clock_windows,
    windows.window_users_approx,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])
