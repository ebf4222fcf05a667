"""Audits of landed responses and stored tables: skew, retries, lateness, drift and defects.

All are grouped aggregates; where a join is needed the large side is aggregated first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from rostersync import schemas as S
from rostersync.functions import payload as P
from rostersync.sources.landed import LISTING_ENTRIES_SQL


def hot_codes(detail_responses: DataFrame, k: int = 10) -> DataFrame:
    """The k codes with most landed responses, ties by code in UTF-8 byte order, with their share."""
    total = detail_responses.agg(F.count(F.lit(1))).scalar()
    counts = detail_responses.groupBy("reference_code").agg(F.count(F.lit(1)).alias("responses"))
    # The top k are taken per partition and merged, so the final numbering sees k rows only.
    top = counts.orderBy(F.col("responses").desc(), F.col("reference_code").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("responses").desc(), F.col("reference_code").asc())).cast("int").alias("rank"),
        "reference_code", "responses", (F.col("responses") / total).alias("share"),
    )


def fetch_status_summary(listing_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Responses per batch, endpoint, schedule type and status, with how many had no body."""
    both = listing_responses.select("batch_id", F.lit("listing").alias("endpoint"), "schedule_type", "status", "body").unionByName(
        detail_responses.select("batch_id", F.lit("detail").alias("endpoint"), "schedule_type", "status", "body")
    )
    return both.groupBy("batch_id", "endpoint", "schedule_type", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.col("body").isNull().cast("bigint")).alias("null_bodies"),
    )


def duplicate_responses(detail_responses: DataFrame) -> DataFrame:
    """Request keys with two or more responses: all rows, distinct rows, and distinct statuses."""
    distinct_row = F.struct("status", "fetched_at", F.sha2("body", 256).alias("body_hash"), F.col("body").isNull().alias("no_body"))
    return detail_responses.groupBy(*S.REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(distinct_row).alias("distinct_responses"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    ).where(F.col("responses") >= 2)


def late_responses(listing_responses: DataFrame, detail_responses: DataFrame, limit: _dt.timedelta = _dt.timedelta(hours=6)) -> DataFrame:
    """Batches with detail responses landing more than ``limit`` after the batch's first listing."""
    starts = listing_responses.groupBy("batch_id").agg(F.min("fetched_at").alias("_start"))
    delay_us = F.unix_micros("fetched_at") - F.unix_micros("_start")
    limit_us = int(limit.total_seconds() * 1_000_000)
    late = detail_responses.select("batch_id", "fetched_at").join(starts, "batch_id").where(delay_us > limit_us)
    return late.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.floor((F.unix_micros("fetched_at") - F.unix_micros("_start")) / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def listing_detail_reconciliation(records: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Per batch and type: listed keys, landed keys, listed-not-landed, landed-not-listed, landed rows."""
    listed = records.select(*S.REQUEST_KEY).distinct().withColumn("_listed", F.lit(True))
    landed = detail_responses.groupBy(*S.REQUEST_KEY).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_landed", F.lit(True))
    keys = listed.join(landed, S.REQUEST_KEY, "full")
    is_listed, is_landed = F.coalesce("_listed", F.lit(False)), F.coalesce("_landed", F.lit(False))
    return keys.groupBy("batch_id", "schedule_type").agg(
        F.sum(is_listed.cast("bigint")).alias("listed_keys"),
        F.sum(is_landed.cast("bigint")).alias("landed_keys"),
        F.sum((is_listed & ~is_landed).cast("bigint")).alias("missing"),
        F.sum((is_landed & ~is_listed).cast("bigint")).alias("orphans"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
    )


def reject_report(rejects: DataFrame) -> DataFrame:
    """Rejects per batch, schedule type and reason."""
    return rejects.groupBy("batch_id", "schedule_type", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def detail_field_profile(detail_responses: DataFrame) -> DataFrame:
    """Per schedule type and top-level data member: rows having it, rows where it is null, kinds seen."""
    data = F.try_variant_get(P.parse(F.col("body")), "$.data", "map<string,variant>")
    members = detail_responses.select("schedule_type", F.explode(data).alias("field", "value"))
    return members.groupBy("schedule_type", "field").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.is_variant_null("value").cast("bigint")).alias("nulls"),
        F.array_sort(F.collect_set(P.kind(F.col("value")))).alias("kinds"),
    )


def state_quality_report(shows: DataFrame, show_members: DataFrame, members: DataFrame) -> DataFrame:
    """Eight defect counts over the stored tables, zeros included."""
    def nulls(df, col):
        return F.sum(F.col(col).isNull().cast("bigint"))

    show_checks = shows.agg(
        nulls(shows, "title").alias("shows_null_title"),
        nulls(shows, "show_date").alias("shows_null_date"),
        nulls(shows, "event_type").alias("shows_null_type"),
    )
    member_checks = members.agg(nulls(members, "name").alias("members_null_name"), nulls(members, "member_type").alias("members_null_type"))
    repeated = show_members.groupBy("schedule_id", "member_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") - 1).alias("links_repeated")
    )
    unknown_member = show_members.join(members.select("member_id"), "member_id", "left_anti").agg(F.count(F.lit(1)).alias("links_unknown_member"))
    unknown_schedule = show_members.join(shows.select("schedule_id"), "schedule_id", "left_anti").agg(
        F.count(F.lit(1)).alias("links_unknown_schedule")
    )

    def rows(df):
        return [df.select(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failing")) for c in df.columns]

    parts = rows(show_checks) + rows(member_checks) + rows(repeated) + rows(unknown_member) + rows(unknown_schedule)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_counts(show_members: DataFrame) -> DataFrame:
    return show_members.groupBy("schedule_id", "member_id").agg(F.count(F.lit(1)).alias("links"))


def dangling_links(show_members: DataFrame, members: DataFrame, shows: DataFrame) -> DataFrame:
    """Distinct stored links whose member or schedule is not stored."""
    pairs = link_counts(show_members)
    marked = pairs.join(members.select("member_id", F.lit(True).alias("_m")), "member_id", "left").join(
        shows.select("schedule_id", F.lit(True).alias("_s")), "schedule_id", "left"
    )
    return marked.select(
        "schedule_id", "member_id",
        F.col("_m").isNull().alias("missing_member"), F.col("_s").isNull().alias("missing_schedule"), "links",
    ).where(F.col("missing_member") | F.col("missing_schedule"))


def duplicate_links(show_members: DataFrame) -> DataFrame:
    """Stored links held more than once."""
    return link_counts(show_members).where(F.col("links") >= 2).withColumnRenamed("links", "copies")


def members_never_linked(members: DataFrame, show_members: DataFrame) -> DataFrame:
    """Stored members linked to no schedule."""
    return members.join(show_members.select("member_id"), "member_id", "left_anti")


def code_drift(valid: DataFrame, shows: DataFrame) -> DataFrame:
    """Stored schedules listed with another code than the stored one (the merge keeps the stored code)."""
    per_code = valid.groupBy("schedule_id", "code").agg(F.count(F.lit(1)).alias("records"))
    stored = shows.select("schedule_id", F.col("reference_code").alias("stored_code"))
    return per_code.join(stored, "schedule_id").where(~F.col("code").eqNullSafe(F.col("stored_code"))).select(
        "schedule_id", "code", "stored_code", "records"
    )


def id_collisions(valid: DataFrame, shows: DataFrame) -> DataFrame:
    """Schedule ids used by both a show and an event across valid records and the stored row."""
    order = F.struct(*[F.col(c) for c in S.RECORD_KEY])
    per_id = valid.groupBy("schedule_id").agg(
        F.sum((F.col("schedule_type") == "SHOW").cast("bigint")).alias("show_records"),
        F.sum((F.col("schedule_type") == "EVENT").cast("bigint")).alias("event_records"),
        F.max_by("schedule_type", order).alias("final_type"),
    )
    joined = per_id.join(shows.select("schedule_id", F.col("event_type").alias("stored_type"), F.lit(True).alias("_stored")), "schedule_id", "left")
    stored_kind = F.when(F.col("_stored"), F.coalesce("stored_type", F.lit("SHOW")))
    has_show = (F.col("show_records") > 0) | (stored_kind == "SHOW")
    has_event = (F.col("event_records") > 0) | (stored_kind == "EVENT")
    return joined.where(F.coalesce(has_show, F.lit(False)) & F.coalesce(has_event, F.lit(False))).select(
        "schedule_id", "show_records", "event_records", "stored_type", "final_type"
    )


def member_name_drift(roster_elements: DataFrame, members: DataFrame) -> DataFrame:
    """Members whose feed name differs from the stored one, or who are not stored."""
    per_name = roster_elements.groupBy("member_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_name.join(
        members.select("member_id", F.col("name").alias("stored_name"), F.lit(True).alias("_stored")), "member_id", "left"
    )
    stored = F.coalesce("_stored", F.lit(False))
    differs = ~stored | ~F.col("name").eqNullSafe(F.col("stored_name"))
    return joined.groupBy("member_id").agg(
        F.first(stored).alias("stored"),
        F.first("stored_name").alias("stored_name"),
        F.array_sort(F.collect_list(F.when(differs, F.col("name")))).alias("feed_names"),
        F.sum("_n").alias("mentions"),
    ).where(F.size("feed_names") > 0)


# Expectations in DuckDB SQL over the landed and stored tables.
HOT_CODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY responses DESC, reference_code) AS INTEGER) AS rank,
       reference_code, responses, responses / (SELECT count(*) FROM detail_responses) AS share
FROM (SELECT reference_code, count(*) AS responses FROM detail_responses GROUP BY 1)
ORDER BY responses DESC, reference_code LIMIT 10
"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT batch_id, endpoint, schedule_type, status, count(*) AS responses,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies
FROM (SELECT batch_id, 'listing' AS endpoint, schedule_type, status, body FROM listing_responses
      UNION ALL SELECT batch_id, 'detail', schedule_type, status, body FROM detail_responses)
GROUP BY ALL
"""

DUPLICATE_RESPONSES_SQL = """
SELECT batch_id, schedule_type, reference_code, count(*) AS responses,
       count(DISTINCT (status, fetched_at, COALESCE(body, chr(0) || 'null'))) AS distinct_responses,
       list_sort(list(DISTINCT status)) AS statuses
FROM detail_responses GROUP BY ALL HAVING count(*) >= 2
"""

LATE_RESPONSES_SQL = """
WITH starts AS (SELECT batch_id, min(fetched_at) AS start FROM listing_responses GROUP BY 1)
SELECT d.batch_id, count(*) AS late_rows,
       CAST(max(floor((epoch_us(d.fetched_at) - epoch_us(s.start)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM detail_responses d JOIN starts s ON s.batch_id = d.batch_id
WHERE epoch_us(d.fetched_at) - epoch_us(s.start) > CAST(21600000000 AS BIGINT)
GROUP BY 1
"""

STATE_QUALITY_REPORT_SQL = """
SELECT 'shows_null_title' AS check_name, count(*) FILTER (WHERE title IS NULL) AS failing FROM shows
UNION ALL SELECT 'shows_null_date', count(*) FILTER (WHERE show_date IS NULL) FROM shows
UNION ALL SELECT 'shows_null_type', count(*) FILTER (WHERE event_type IS NULL) FROM shows
UNION ALL SELECT 'members_null_name', count(*) FILTER (WHERE name IS NULL) FROM members
UNION ALL SELECT 'members_null_type', count(*) FILTER (WHERE member_type IS NULL) FROM members
UNION ALL SELECT 'links_repeated', (SELECT count(*) FROM show_members) - (SELECT count(*) FROM (SELECT DISTINCT schedule_id, member_id FROM show_members))
UNION ALL SELECT 'links_unknown_member', count(*) FROM show_members sm WHERE sm.member_id NOT IN (SELECT member_id FROM members)
UNION ALL SELECT 'links_unknown_schedule', count(*) FROM show_members sm WHERE sm.schedule_id NOT IN (SELECT schedule_id FROM shows)
"""

DANGLING_LINKS_SQL = """
SELECT schedule_id, member_id,
       member_id NOT IN (SELECT member_id FROM members) AS missing_member,
       schedule_id NOT IN (SELECT schedule_id FROM shows) AS missing_schedule,
       count(*) AS links
FROM show_members GROUP BY schedule_id, member_id
HAVING member_id NOT IN (SELECT member_id FROM members) OR schedule_id NOT IN (SELECT schedule_id FROM shows)
"""

DUPLICATE_LINKS_SQL = """
SELECT schedule_id, member_id, count(*) AS copies FROM show_members GROUP BY 1, 2 HAVING count(*) >= 2
"""

MEMBERS_NEVER_LINKED_SQL = """
SELECT member_id, name, member_type FROM members m
WHERE NOT EXISTS (SELECT 1 FROM show_members sm WHERE sm.member_id = m.member_id)
"""

LISTING_DETAIL_RECONCILIATION_SQL = f"""
WITH listed AS (
  SELECT DISTINCT batch_id, schedule_type, reference_code FROM ({LISTING_ENTRIES_SQL})
  WHERE reference_code IS NOT NULL AND length(reference_code) > 0
), landed AS (
  SELECT batch_id, schedule_type, reference_code, count(*) AS n FROM detail_responses GROUP BY ALL
), keyed AS (
  SELECT coalesce(l.batch_id, d.batch_id) AS batch_id, coalesce(l.schedule_type, d.schedule_type) AS schedule_type,
         l.reference_code IS NOT NULL AS is_listed, d.reference_code IS NOT NULL AS is_landed, coalesce(d.n, 0) AS n
  FROM listed l FULL JOIN landed d
    ON l.batch_id = d.batch_id AND l.schedule_type = d.schedule_type AND l.reference_code = d.reference_code
)
SELECT batch_id, schedule_type,
       count(*) FILTER (WHERE is_listed) AS listed_keys,
       count(*) FILTER (WHERE is_landed) AS landed_keys,
       count(*) FILTER (WHERE is_listed AND NOT is_landed) AS missing,
       count(*) FILTER (WHERE is_landed AND NOT is_listed) AS orphans,
       CAST(sum(n) AS BIGINT) AS landed_rows
FROM keyed GROUP BY 1, 2
"""


def listing_gaps(listing_responses: DataFrame) -> DataFrame:
    """Months inside the requested range that no readable status-200 listing covers, per type.

    A month is covered when some listing response for it has status 200 and a body that is
    a JSON object with ``data`` an array (an empty array counts: the month was seen empty).
    Requests counts every listing response for that month and type, failures included.
    """
    body = P.parse(F.col("body"))
    readable = (F.col("status") == 200) & F.try_variant_get(body, "$.data", "array<variant>").isNotNull()
    month_index = F.col("year") * 12 + F.col("month") - 1
    per_month = listing_responses.groupBy("schedule_type", month_index.alias("m")).agg(
        F.count(F.lit(1)).alias("requests"), F.max(readable.cast("int")).alias("_covered")
    )
    bounds = listing_responses.groupBy("schedule_type").agg(F.min(month_index).alias("lo"), F.max(month_index).alias("hi"))
    calendar = bounds.select("schedule_type", F.explode(F.sequence("lo", "hi")).alias("m"))
    gaps = calendar.join(per_month, ["schedule_type", "m"], "left").where(F.coalesce(F.col("_covered"), F.lit(0)) == 0)
    return gaps.select(
        "schedule_type",
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int")).alias("year_month"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
    )
