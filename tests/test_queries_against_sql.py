"""Compare every query expressible in SQL with its SQL equivalent on realistic, edge-case and empty tables."""

import pytest

from tagloom.plans.rematch import NoCompletedDay
from tagloom.queries import (
    campaigns,
    campaigns_sql,
    catalogue,
    catalogue_sql,
    copywriting,
    copywriting_sql,
    feed,
    feed_reports,
    feed_reports_sql,
    feed_sql,
    group_edits,
    group_edits_sql,
    history,
    history_sql,
    lifecycle,
    lifecycle_sql,
    segmentation,
    segmentation_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_same_table, run_sql

EQUIVALENT_SQL = {
    segmentation.daily_segmentation: segmentation_sql.DAILY_SEGMENTS,
    segmentation.segment_feed_files: segmentation_sql.LOG_OF_FEED_FILES,
    segmentation.resume_segmentation: segmentation_sql.UNINTERRUPTED_LOG_SUMMARY,
    segmentation.rematch_latest: segmentation_sql.REMATCH_LOG,
    segmentation.backfill_assignments: segmentation_sql.BACKFILLED_ASSIGNMENTS,
    segmentation.latest_completed_snapshot: segmentation_sql.LATEST_SNAPSHOT,
    segmentation.preview_assignments: segmentation_sql.ASSIGNMENT_PREVIEW,
    segmentation.score_group_pairs: segmentation_sql.GROUP_PAIRS,
    segmentation.tag_overlap: segmentation_sql.LOGGED_OVERLAPS,
    segmentation.best_group: segmentation_sql.BEST_LOGGED_GROUPS,
    segmentation.enrich_assignments: segmentation_sql.RESTATED_LOG,
    segmentation.upsert_run_status: segmentation_sql.UPSERTED_STATUS,
    segmentation.upsert_current_tags: segmentation_sql.CURRENT_TAGS,
    lifecycle.process_new_files: lifecycle_sql.NOON_RUNS,
    lifecycle.erase_departed_customers: lifecycle_sql.ERASURE_COUNTS,
    feed.read_feature_feed: feed_sql.FEED_RECORDS,
    feed.quarantine_feed_lines: feed_sql.MALFORMED_LINES,
    feed.encode_flags: feed_sql.FLAG_SCORES,
    feed.encode_negated_flags: feed_sql.NEGATED_FLAG_SCORES,
    feed.encode_categories: feed_sql.CATEGORY_SCORES,
    feed.encode_presence: feed_sql.PRESENCE_SCORES,
    feed.score_features: feed_sql.FEATURE_SCORES,
    feed.unpivot_scores: feed_sql.LONG_SCORES,
    feed.apply_thresholds: feed_sql.THRESHOLD_HITS,
    feed.collect_tags: feed_sql.DAILY_TAGS,
    group_edits.sync_groups: group_edits_sql.MERGED_CATALOGUE,
    group_edits.audit_group_changes: group_edits_sql.GROUP_AUDIT_TRAIL,
    group_edits.parse_tag_lists: group_edits_sql.TAG_ENTRIES,
    group_edits.filter_upload_events: group_edits_sql.SHEET_CREATIONS,
    group_edits.attribute_uploads: group_edits_sql.UPLOAD_AUTHORS,
    group_edits.changed_group_rows: group_edits_sql.PROPOSED_ROWS,
    group_edits.change_log: group_edits_sql.PROPOSED_CELLS,
    group_edits.upload_change_counts: group_edits_sql.UPLOAD_REPORTS,
    group_edits.merge_first_changed_column: group_edits_sql.FIRST_CHANGE_CATALOGUE,
    group_edits.group_definition_history: group_edits_sql.GROUP_VERSIONS,
    group_edits.reverted_group_edits: group_edits_sql.REVERTED_CHANGES,
    copywriting.render_prompts: copywriting_sql.GROUP_PROMPTS,
    copywriting.refresh_copy: copywriting_sql.REFRESHED_COPY,
    copywriting.refresh_selected_copy: copywriting_sql.SELECTIVELY_REFRESHED_COPY,
    copywriting.rematch_with_fresh_copy: copywriting_sql.CUSTOMERS_WITH_FRESH_COPY,
    copywriting.personalized_copy: copywriting_sql.PERSONALIZED_COPY,
    copywriting.build_requests: copywriting_sql.CUSTOMER_REQUESTS,
    copywriting.answer_customer_requests: copywriting_sql.TWO_MODEL_RESPONSES,
    copywriting.batch_infer: copywriting_sql.BATCH_RESPONSES,
    copywriting.parse_model_responses: copywriting_sql.PARSED_RESPONSES,
    copywriting.apply_generated_copy: copywriting_sql.NEWEST_COPY,
    copywriting.retry_unanswered_requests: copywriting_sql.UNANSWERED_REQUESTS,
    copywriting.stale_group_copy: copywriting_sql.STALE_COPY,
    copywriting.model_usage_daily: copywriting_sql.DAILY_USAGE,
    feed_reports.profile_feed_columns: feed_reports_sql.COLUMN_PROFILES,
    feed_reports.conflicting_feed_rows: feed_reports_sql.CONFLICTING_ROWS,
    feed_reports.score_change_log: feed_reports_sql.SCORE_CHANGES,
    feed_reports.score_drift: feed_reports_sql.SCORE_DRIFT,
    feed_reports.threshold_sweep: feed_reports_sql.THRESHOLD_SWEEP,
    feed_reports.calibrate_thresholds: feed_reports_sql.CALIBRATED_THRESHOLDS,
    feed_reports.threshold_change_impact: feed_reports_sql.THRESHOLD_CHANGE_IMPACT,
    catalogue.top_groups_per_customer: catalogue_sql.TOP_GROUPS,
    catalogue.jaccard_group_match: catalogue_sql.JACCARD_MATCHES,
    catalogue.group_contest_report: catalogue_sql.GROUP_COMPETITION,
    catalogue.full_and_near_matches: catalogue_sql.FULL_AND_NEAR_MATCHES,
    catalogue.unserved_tags: catalogue_sql.TAG_COVERAGE,
    catalogue.lint_group_tags: catalogue_sql.GROUP_TAG_VERDICTS,
    catalogue.group_edit_impact: catalogue_sql.EDIT_IMPACT,
    catalogue.group_score_profile: catalogue_sql.GROUP_SCORE_PROFILES,
    catalogue.group_audience_overlap: catalogue_sql.AUDIENCE_OVERLAPS,
    catalogue.group_families: catalogue_sql.GROUP_COMPONENTS,
    catalogue.greedy_group_cover: catalogue_sql.GREEDY_COVER,
    campaigns.campaign_export: campaigns_sql.CONTACTABLE_CUSTOMERS,
    campaigns.assignment_delta: campaigns_sql.ASSIGNMENT_CHANGES,
    campaigns.frequent_tag_sets: campaigns_sql.FREQUENT_TAG_SETS,
    campaigns.tag_association_rules: campaigns_sql.ASSOCIATION_RULES,
    history.tag_reach_daily: history_sql.DAILY_TAG_REACH,
    history.tag_cooccurrence: history_sql.TAG_PAIRS,
    history.tag_spells: history_sql.TAG_STREAKS,
    history.group_size_trend: history_sql.GROUP_SIZES,
    history.group_migration: history_sql.GROUP_TRANSITIONS,
    history.assignment_history: history_sql.ASSIGNMENT_PERIODS,
    history.group_retention: history_sql.GROUP_RETENTION,
    history.verify_assignment_log: history_sql.LOG_VIOLATIONS,
    history.opt_out_exposure: history_sql.OPTED_OUT_MEMBERS,
    history.compact_assignment_log: history_sql.COMPACTED_LOG_SIZES,
    history.run_completeness: history_sql.DAILY_RECONCILIATION,
    streams.stream_segmentation: streams_sql.CURRENT_SEGMENTS,
    streams.stream_tag_changes: streams_sql.TAG_EVENTS,
    streams.stream_group_sizes: streams_sql.DISTINCT_GROUP_SIZES,
    streams.stream_group_sync: streams_sql.CATALOGUE_WITH_LAST_UPLOAD,
    streams.stream_upload_attribution: streams_sql.RECENT_UPLOAD_AUTHORS,
    streams.stream_editor_sessions: streams_sql.EDITOR_SESSIONS,
    streams.stream_request_deadlines: streams_sql.REQUEST_DEADLINES,
}

QUERIES_REQUIRING_COMPLETED_DAY = [
    segmentation.rematch_latest,
    copywriting.rematch_with_fresh_copy,
]

EMPTY_CATALOGUE_QUERIES = [
    segmentation.daily_segmentation,
    segmentation.rematch_latest,
    catalogue.jaccard_group_match,
    catalogue.unserved_tags,
    campaigns.assignment_delta,
    streams.stream_segmentation,
]


def name_of(query):
    return query.__name__


def assert_matches_sql(query, data):
    expected = run_sql(data.folder, EQUIVALENT_SQL[query])
    assert_same_table(query(data.spark, data.folder), expected)
    return expected


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=name_of)
def test_matches_sql_on_edge_case_tables(query, awkward):
    assert_matches_sql(query, awkward)


@pytest.mark.exhaustive
@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=name_of)
def test_matches_sql_on_realistic_tables(query, medium):
    assert assert_matches_sql(query, medium).num_rows > 0


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "query",
    [query for query in EQUIVALENT_SQL if query not in QUERIES_REQUIRING_COMPLETED_DAY],
    ids=name_of,
)
def test_matches_sql_on_empty_tables(query, empty):
    assert_matches_sql(query, empty)


@pytest.mark.parametrize("query", QUERIES_REQUIRING_COMPLETED_DAY, ids=name_of)
def test_rematch_raises_without_completed_day(query, empty):
    with pytest.raises(NoCompletedDay):
        query(empty.spark, empty.folder)


@pytest.mark.parametrize("query", EMPTY_CATALOGUE_QUERIES, ids=name_of)
def test_matches_sql_on_empty_catalogue(query, without_groups):
    assert_matches_sql(query, without_groups)
