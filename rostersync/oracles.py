"""SQL expectations of the jobs, for DuckDB over the same tables registered as views under their names.

Each statement states independently what a job returns; tests run both and compare.
"""

from __future__ import annotations

from rostersync.operators import appearances, audit, diff, graph, ingest, publish
from rostersync.sources import landed


def all_sql() -> dict[str, str]:
    return {
        "since_cutoff": publish.SINCE_CUTOFF_SQL,
        "order_schedules": publish.ORDER_SCHEDULES_SQL,
        "roster_sets": diff.ROSTER_SETS_SQL,
        "detail_response_dedup": ingest.DETAIL_RESPONSE_DEDUP_SQL,
        "member_monthly_appearances": appearances.MEMBER_MONTHLY_APPEARANCES_SQL,
        "top_members_by_month": appearances.TOP_MEMBERS_BY_MONTH_SQL,
        "member_first_last_appearance": appearances.MEMBER_FIRST_LAST_APPEARANCE_SQL,
        "member_type_roster_mix": appearances.MEMBER_TYPE_ROSTER_MIX_SQL,
        "member_appearance_streaks": appearances.MEMBER_APPEARANCE_STREAKS_SQL,
        "roster_size_by_month": appearances.ROSTER_SIZE_BY_MONTH_SQL,
        "empty_roster_schedules": appearances.EMPTY_ROSTER_SCHEDULES_SQL,
        "type_mix_by_month": appearances.TYPE_MIX_BY_MONTH_SQL,
        "hot_codes": audit.HOT_CODES_SQL,
        "fetch_status_summary": audit.FETCH_STATUS_SUMMARY_SQL,
        "duplicate_responses": audit.DUPLICATE_RESPONSES_SQL,
        "late_responses": audit.LATE_RESPONSES_SQL,
        "state_quality_report": audit.STATE_QUALITY_REPORT_SQL,
        "dangling_links": audit.DANGLING_LINKS_SQL,
        "duplicate_links": audit.DUPLICATE_LINKS_SQL,
        "members_never_linked": audit.MEMBERS_NEVER_LINKED_SQL,
        "listing_detail_reconciliation": audit.LISTING_DETAIL_RECONCILIATION_SQL,
        "scan_listings": landed.LISTING_ENTRIES_SQL,
        "select_period": ingest.SELECT_PERIOD_SQL,
        "drop_blank_codes": ingest.DROP_BLANK_CODES_SQL,
        "union_feeds": ingest.UNION_FEEDS_SQL,
        "member_co_appearance_pairs": graph.MEMBER_CO_APPEARANCE_PAIRS_SQL,
    }
