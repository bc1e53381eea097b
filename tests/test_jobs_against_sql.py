"""Every job that has an SQL statement of its result is compared with DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from eventmix.plans import analysis, daily, mix, quality, ranking, revisions, robustness, same_events, specs, store, trends

JOBS = {
    "event_flags": (daily.event_flags, daily.EVENT_FLAGS_SQL),
    "daily_counts": (daily.daily_counts, daily.DAILY_COUNTS_SQL),
    "daily_prevalence": (daily.daily_prevalence, daily.DAILY_PREVALENCE_SQL),
    "all_group_daily_prevalence": (daily.all_group_daily_prevalence, daily.ALL_GROUP_DAILY_PREVALENCE_SQL),
    "region_daily_prevalence": (daily.region_daily_prevalence, daily.REGION_DAILY_PREVALENCE_SQL),
    "root_code_prevalence": (daily.root_code_prevalence, daily.ROOT_CODE_PREVALENCE_SQL),
    "prevalence_by_file_day": (daily.prevalence_by_file_day, daily.PREVALENCE_BY_FILE_DAY_SQL),
    "slice_means": (analysis.slice_means, analysis.SLICE_MEANS_SQL),
    "slice_means_all_files": (analysis.slice_means_all_files, analysis.SLICE_MEANS_ALL_FILES_SQL),
    "slice_day_coverage": (analysis.slice_day_coverage, analysis.SLICE_DAY_COVERAGE_SQL),
    "missing_slices": (analysis.missing_slices, analysis.MISSING_SLICES_SQL),
    "prevalence_matrix": (analysis.prevalence_matrix, analysis.PREVALENCE_MATRIX_SQL),
    "nearest_slice": (analysis.nearest_slice, analysis.NEAREST_SLICE_SQL),
    "adjacent_pairs": (analysis.adjacent_pairs, analysis.ADJACENT_PAIRS_SQL),
    "adjacent_similarity": (analysis.adjacent_similarity, analysis.ADJACENT_SIMILARITY_SQL),
    "block_pairs": (analysis.block_pairs, analysis.BLOCK_PAIRS_SQL),
    "block_similarity": (analysis.block_similarity, analysis.BLOCK_SIMILARITY_SQL),
    "similarity_report": (analysis.similarity_report, analysis.SIMILARITY_REPORT_SQL),
    "slice_pair_similarity": (analysis.slice_pair_similarity, analysis.SLICE_PAIR_SIMILARITY_SQL),
    "most_changed_slices": (analysis.most_changed_slices, analysis.MOST_CHANGED_SLICES_SQL),
    "year_over_year_group_change": (analysis.year_over_year_group_change, analysis.YEAR_OVER_YEAR_GROUP_CHANGE_SQL),
    "group_pair_similarity": (analysis.group_pair_similarity, analysis.GROUP_PAIR_SIMILARITY_SQL),
    "group_prevalence_trend": (analysis.group_prevalence_trend, analysis.GROUP_PREVALENCE_TREND_SQL),
    "top_groups_per_slice": (analysis.top_groups_per_slice, analysis.TOP_GROUPS_PER_SLICE_SQL),
    "spec_validation": (specs.spec_validation, specs.SPEC_VALIDATION_SQL),
    "block_anchors": (specs.block_anchors, specs.BLOCK_ANCHORS_SQL),
    "slice_calendar": (specs.slice_calendar, specs.SLICE_CALENDAR_SQL),
    "calendar_days": (specs.calendar_days, specs.CALENDAR_DAYS_SQL),
    "multi_spec_slice_means": (specs.multi_spec_slice_means, specs.MULTI_SPEC_SLICE_MEANS_SQL),
    "multi_spec_similarity_report": (specs.multi_spec_similarity_report, specs.MULTI_SPEC_SIMILARITY_REPORT_SQL),
    "spec_pending_days": (specs.spec_pending_days, specs.SPEC_PENDING_DAYS_SQL),
    "pending_days": (store.pending_days, store.PENDING_DAYS_SQL),
    "calendar_file_list": (store.calendar_file_list, store.CALENDAR_FILE_LIST_SQL),
    "store_day_status": (store.store_day_status, store.STORE_DAY_STATUS_SQL),
    "pruned_day_scan": (store.pruned_day_scan, store.PRUNED_DAY_SCAN_SQL),
    "write_day_partitions": (store.write_day_partitions, store.WRITE_DAY_PARTITIONS_SQL),
    "ingest_pending_days": (store.ingest_pending_days, store.INGEST_PENDING_DAYS_SQL),
    "event_day_lag": (quality.event_day_lag, quality.EVENT_DAY_LAG_SQL),
    "sql_date_lag": (quality.sql_date_lag, quality.SQL_DATE_LAG_SQL),
    "file_day_profile": (quality.file_day_profile, quality.FILE_DAY_PROFILE_SQL),
    "repeated_event_ids": (quality.repeated_event_ids, quality.REPEATED_EVENT_IDS_SQL),
    "latest_event_version": (quality.latest_event_version, quality.LATEST_EVENT_VERSION_SQL),
    "unknown_event_codes": (quality.unknown_event_codes, quality.UNKNOWN_EVENT_CODES_SQL),
    "group_code_variants": (quality.group_code_variants, quality.GROUP_CODE_VARIANTS_SQL),
    "validate_event_rows": (quality.validate_event_rows, quality.VALIDATE_EVENT_ROWS_SQL),
    "ranking_table_rows": (ranking.ranking_table_rows, ranking.RANKING_TABLE_ROWS_SQL),
    "ranking_sections": (ranking.ranking_sections, ranking.RANKING_SECTIONS_SQL),
    "ranking_top": (ranking.ranking_top, ranking.RANKING_TOP_SQL),
    "ranking_bottom": (ranking.ranking_bottom, ranking.RANKING_BOTTOM_SQL),
    "ranking_one_section": (ranking.ranking_one_section, ranking.RANKING_ONE_SECTION_SQL),
    "ranking_top_first_section": (ranking.ranking_top_first_section, ranking.RANKING_TOP_FIRST_SECTION_SQL),
    "latest_ranking_per_url": (ranking.latest_ranking_per_url, ranking.LATEST_RANKING_PER_URL_SQL),
    "ranking_changes": (ranking.ranking_changes, ranking.RANKING_CHANGES_SQL),
    "ranking_page_quarantine": (ranking.ranking_page_quarantine, ranking.RANKING_PAGE_QUARANTINE_SQL),
    "clean_events": (quality.clean_events, quality.CLEAN_EVENTS_SQL),
    "missing_segments": (quality.missing_segments, quality.MISSING_SEGMENTS_SQL),
    "slice_means_by_region": (trends.slice_means_by_region, trends.SLICE_MEANS_BY_REGION_SQL),
    "block_prevalence_change": (trends.block_prevalence_change, trends.BLOCK_PREVALENCE_CHANGE_SQL),
    "prevalence_break": (trends.prevalence_break, trends.PREVALENCE_BREAK_SQL),
    "event_mix_change": (mix.event_mix_change, mix.EVENT_MIX_CHANGE_SQL),
    "outlet_mix_effect": (mix.outlet_mix_effect, mix.OUTLET_MIX_EFFECT_SQL),
    "similarity_as_first_reported": (revisions.similarity_as_first_reported, revisions.SIMILARITY_AS_FIRST_REPORTED_SQL),
    "code_choice_similarity": (robustness.code_choice_similarity, robustness.CODE_CHOICE_SIMILARITY_SQL),
    "same_event_reports": (same_events.same_event_reports, same_events.SAME_EVENT_REPORTS_SQL),
    "country_pair_meetings": (trends.country_pair_meetings, trends.COUNTRY_PAIR_MEETINGS_SQL),
}


# Jobs where rows equal in their ordering columns may resolve either way: only
# the leading columns that decide the choice are compared.
TIES_ANY = {"latest_event_version": 4}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duckdb(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    job, sql = JOBS[name]
    df = job(spark, folder)
    got = df.collect()
    con = _duckdb(folder)
    expected = con.execute(sql).fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.description]
    if name in TIES_ANY:
        keep = TIES_ANY[name]
        got, expected = [r[:keep] for r in got], [r[:keep] for r in expected]
    assert _rows(got) == _rows(expected)
