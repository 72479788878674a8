import pytest
from oracle import assert_same_rows, duckdb_rows

from quarry.plans import monitoring as m
from quarry.plans import notifications

CASES = [
    (m.metric_default_ttl, m.METRIC_DEFAULT_TTL_SQL),
    (m.metric_tag_filter, m.METRIC_TAG_FILTER_SQL),
    (m.metric_route_events, m.METRIC_ROUTE_EVENTS_SQL),
    (m.metric_merge_sites, m.METRIC_MERGE_SITES_SQL),
    (m.metric_classify_state, m.METRIC_CLASSIFY_STATE_SQL),
    (m.process_count_check, m.PROCESS_COUNT_CHECK_SQL),
    (m.metric_latest_state, m.METRIC_LATEST_STATE_SQL),
    (m.metric_expirations, m.METRIC_EXPIRATIONS_SQL),
    (m.metric_state_changes, m.METRIC_STATE_CHANGES_SQL),
    (m.window_threshold_alerts, m.WINDOW_THRESHOLD_ALERTS_SQL),
    (m.window_percentiles, m.WINDOW_PERCENTILES_SQL),
    (m.throttle_alerts, m.THROTTLE_ALERTS_SQL),
    (m.rollup_alerts, m.ROLLUP_ALERTS_SQL),
    (m.retention_tiers, m.RETENTION_TIERS_SQL),
    (m.downsample_tiers, m.DOWNSAMPLE_TIERS_SQL),
    (m.rewrite_services, m.REWRITE_SERVICES_SQL),
    (m.extract_process_names, m.EXTRACT_PROCESS_NAMES_SQL),
    (m.metric_series_paths, m.METRIC_SERIES_PATHS_SQL),
    (m.graphite_storage_feed, m.GRAPHITE_STORAGE_FEED_SQL),
    (m.disk_usage_gb, m.DISK_USAGE_GB_SQL),
    (m.disk_share_of_host, m.DISK_SHARE_OF_HOST_SQL),
    (m.host_context_report, m.HOST_CONTEXT_REPORT_SQL),
    (m.alert_host_context, m.ALERT_HOST_CONTEXT_SQL),
    (m.host_resource_shares, m.HOST_RESOURCE_SHARES_SQL),
    (m.service_incidents, m.SERVICE_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_notifications_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    messages = notifications.alert_notifications(spark, data_dir).drop("body")
    assert_same_rows(messages, notifications.ALERT_NOTIFICATIONS_SQL, data_dir)
