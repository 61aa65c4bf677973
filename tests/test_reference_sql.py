"""Each job against its reference SQL over the same stored tables.

Run on the small scale and on the copy of the tables with NULLs, repeated
rows and repeated keys.  Processing-time columns are not compared.
"""

import importlib
import os

import pytest

from tests.compare import assert_same

JOBS = [
    ("silver", "conform_events_job", "CONFORMED_EVENTS_SQL"),
    ("silver", "stage_events_job", "STAGED_ROWS_SQL"),
    ("silver", "silver_valid_job", "VALID_EVENTS_SQL"),
    ("silver", "silver_rejected_job", "REJECTED_EVENTS_SQL"),
    ("silver", "failures_by_dimension_job", "FAILURES_BY_DIMENSION_SQL"),
    ("silver", "failure_report_job", "FAILURE_REPORT_SQL"),
    ("silver", "route_counts_job", "ROUTE_COUNTS_SQL"),
    ("reports", "edit_summary_job", "EDIT_SUMMARY_SQL"),
    ("reports", "late_arrival_rate_job", "LATE_ARRIVAL_RATE_SQL"),
    ("reports", "processing_latency_job", "PROCESSING_LATENCY_SQL"),
    ("reports", "edits_per_wiki_hour_job", "EDITS_PER_WIKI_HOUR_SQL"),
    ("reports", "top_pages_per_day_job", "TOP_PAGES_PER_DAY_SQL"),
    ("reports", "most_active_editors_job", "MOST_ACTIVE_EDITORS_SQL"),
    ("reports", "bot_share_by_wiki_day_job", "BOT_SHARE_BY_WIKI_DAY_SQL"),
    ("reports", "new_pages_per_day_job", "NEW_PAGES_PER_DAY_SQL"),
    ("reports", "page_change_totals_job", "PAGE_CHANGE_TOTALS_SQL"),
    ("reports", "editor_daily_activity_job", "EDITOR_DAILY_ACTIVITY_SQL"),
    ("reports", "new_editors_per_day_job", "NEW_EDITORS_PER_DAY_SQL"),
    ("reports", "quality_scorecard_job", "QUALITY_SCORECARD_SQL"),
    ("reports", "rejection_rate_by_wiki_hour_job", "REJECTION_RATE_BY_WIKI_HOUR_SQL"),
    ("reports", "distinct_editors_nfc_job", "DISTINCT_EDITORS_NFC_SQL"),
    ("reports", "title_form_conflicts_job", "TITLE_FORM_CONFLICTS_SQL"),
    ("reports", "offset_gaps_job", "OFFSET_GAPS_SQL"),
    ("reports", "retry_gap_report_job", "RETRY_GAP_REPORT_SQL"),
    ("reports", "rescued_data_report_job", "RESCUED_DATA_REPORT_SQL"),
    ("reports", "producer_health_job", "PRODUCER_HEALTH_SQL"),
    ("reports", "rejection_spike_detector_job", "REJECTION_SPIKE_DETECTOR_SQL"),
    ("reports", "watermark_lag_job", "WATERMARK_LAG_SQL"),
    ("reports", "watermark_lost_rows_job", "WATERMARK_LOST_ROWS_SQL"),
    ("reports", "min_year_check_job", "MIN_YEAR_CHECK_SQL"),
    ("reports", "partition_hour_check_job", "PARTITION_HOUR_CHECK_SQL"),
    ("reports", "threshold_what_if_job", "THRESHOLD_WHAT_IF_SQL"),
    ("reports", "dedup_survivor_audit_job", "DEDUP_SURVIVOR_AUDIT_SQL"),
    ("reports", "schema_version_mix_job", "SCHEMA_VERSION_MIX_SQL"),
    ("dimension", "dimension_current_job", "DIMENSION_CURRENT_SQL"),
    ("dimension", "dimension_history_job", "DIMENSION_HISTORY_SQL"),
    ("dimension", "snapshot_quality_job", "SNAPSHOT_QUALITY_SQL"),
    ("dimension", "enrich_with_dimension_job", "ENRICH_WITH_DIMENSION_SQL"),
    ("dimension", "closed_wiki_activity_job", "CLOSED_WIKI_ACTIVITY_SQL"),
    ("dimension", "unmatched_wikis_job", "UNMATCHED_WIKIS_SQL"),
    ("changes", "state_as_of_job", "STATE_AS_OF_SQL"),
    ("changes", "change_feed_job", "CHANGE_FEED_SQL"),
    ("changes", "skip_change_commits_job", "SKIP_CHANGE_COMMITS_SQL"),
    ("changes", "commit_summary_job", "COMMIT_SUMMARY_SQL"),
    ("changes", "correction_report_job", "CORRECTION_REPORT_SQL"),
    ("changes", "deleted_events_job", "DELETED_EVENTS_SQL"),
    ("changes", "apply_changes_job", "APPLY_CHANGES_SQL"),
    ("changes", "apply_changes_stream_job", "APPLY_CHANGES_STREAM_SQL"),
    ("changes", "source_reconciliation_job", "SOURCE_RECONCILIATION_SQL"),
    ("upkeep", "summary_restatement_job", "SUMMARY_RESTATEMENT_SQL"),
    ("upkeep", "bronze_erasure_job", "BRONZE_ERASURE_SQL"),
    ("analytics", "bronze_profile_job", "BRONZE_PROFILE_SQL"),
    ("analytics", "edit_context_job", "EDIT_CONTEXT_SQL"),
    ("analytics", "editor_retention_job", "EDITOR_RETENTION_SQL"),
    ("analytics", "wiki_editor_overlap_job", "WIKI_EDITOR_OVERLAP_SQL"),
    ("maintenance", "silver_full_refresh_job", "SILVER_FULL_REFRESH_SQL"),
    ("maintenance", "compact_files_job", "COMPACT_FILES_SQL"),
    ("maintenance", "cluster_files_job", "CLUSTER_FILES_SQL"),
    ("analytics", "heavy_hitter_pages_job", "HEAVY_HITTER_PAGES_SQL"),
    ("streams", "wiki_hourly_window_stream_job", "WIKI_HOURLY_WINDOWS_SQL"),
    ("streams", "sliding_activity_stream_job", "SLIDING_ACTIVITY_SQL"),
    ("streams", "editor_sessions_stream_job", "EDITOR_SESSIONS_SQL"),
    ("streams", "enrich_stream_job", "ENRICH_STREAM_SQL"),
    ("streams", "rejection_alert_stream_job", "REJECTION_ALERT_SQL"),
    ("streams", "late_arrivals_stream_job", "LATE_ARRIVALS_SQL"),
    ("streams", "edit_summary_stream_job", "EDIT_SUMMARY_STREAM_SQL"),
]
SKIP = ("_silver_loaded_at",)
DATASETS = ["odd", "sf0.001"]
# A stream keeps whichever copy of a repeated event arrives first; where copies
# differ (only in the table copy with repeated keys) its result is open.
COPY_DEPENDENT_STREAMS = {"wiki_hourly_window_stream_job", "sliding_activity_stream_job",
                          "editor_sessions_stream_job", "enrich_stream_job",
                          "edit_summary_stream_job"}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [f"{root}/{d}" for d in DATASETS if os.path.exists(f"{root}/{d}/change_events.parquet")]


@pytest.mark.parametrize("tables", _dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_reference_sql(spark, tables, module, job, sql):
    if job in COPY_DEPENDENT_STREAMS and tables.endswith("/odd"):
        pytest.skip("surviving copy of a repeated event is open for streams")
    m = importlib.import_module(f"rillet.plans.{module}")
    assert_same(getattr(m, job)(spark, tables), getattr(m, sql), tables, skip=SKIP)
