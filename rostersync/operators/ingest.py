"""From landed responses to valid records.

A *record* is a listing entry with a non-blank code.  Its place in processing order is
(batch_id, year, month, type_rank, position), SHOW listings (rank 0) before EVENT ones.
Each record is matched with one chosen detail response, checked, and either dropped (an
event held outside the theatre), rejected with the first reason that applies, or kept as a
valid record with one schema for both kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rostersync import schemas as S
from rostersync.functions import payload as P
from rostersync.functions.dates import parse_instant
from rostersync.functions.records import id_set
from rostersync.operators.ordering import rank_in_order
from rostersync.sources.landed import LISTING_ENTRIES_SQL, scan_listings


def type_rank() -> Column:
    """0 for SHOW listings and 1 for EVENT listings: shows are processed first."""
    return F.when(F.col("schedule_type") == "SHOW", 0).when(F.col("schedule_type") == "EVENT", 1)


# Reasons in the order they are tested; the first that applies wins.
REJECT_REASONS = ["no_detail", "http_error", "bad_body", "missing_field", "bad_date", "bad_roster"]


def select_period(entries: DataFrame, year: int, month: int) -> DataFrame:
    """Entries of listings requested for exactly one year and month."""
    return entries.where((F.col("year") == year) & (F.col("month") == month))


def drop_blank_codes(entries: DataFrame) -> DataFrame:
    """Drop entries whose code is missing, null or empty; whitespace is not blank."""
    return entries.where(F.col("reference_code").isNotNull() & (F.length("reference_code") > 0))


def to_records(entries: DataFrame) -> DataFrame:
    """Non-blank entries with their processing-order key."""
    return drop_blank_codes(entries).select(
        "batch_id", "year", "month", type_rank().cast("int").alias("type_rank"), "position",
        "schedule_type", "reference_code",
    )


def union_feeds(entries: DataFrame) -> DataFrame:
    """Records of show and event listings in one feed, with ``seq_no``, the 1-based processing rank."""
    return rank_in_order(to_records(entries), S.SEGMENT, "position", "seq_no")


def choose_details(detail_responses: DataFrame) -> DataFrame:
    """One response per request key: latest fetched_at, then greatest status, then greatest body.

    A plain aggregate, so repeats of a hot key are combined before the shuffle.
    """
    return (
        detail_responses.groupBy(*S.REQUEST_KEY)
        .agg(F.max(F.struct("fetched_at", "status", "body")).alias("_pick"), F.count(F.lit(1)).alias("responses"))
        .select(*S.REQUEST_KEY, "_pick.status", "_pick.fetched_at", "_pick.body", "responses")
    )


def attach_details(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each record with its chosen detail response; ``has_detail`` is false when none landed."""
    return records.join(
        chosen.select(*S.REQUEST_KEY, "status", "body", F.lit(True).alias("has_detail")),
        on=S.REQUEST_KEY, how="left",
    ).withColumn("has_detail", F.coalesce("has_detail", F.lit(False)))


def _roster_is_bad(v: Column, path: str, typed: Column) -> Column:
    """A present roster that is null, not an array, or has an element that is not an object
    or lacks member_id, name or type (missing or null).

    ``typed`` is the roster at ``path`` in the declared schema.  Only where that is null or
    has a null is the payload looked at again, to tell what is missing from what is of
    another kind.
    """
    elements = F.try_variant_get(v, path, "array<struct<member_id:variant,name:variant,type:variant>>")

    def bad_member(e: Column) -> Column:
        return (
            e.isNull()
            | P.missing_or_null(e["member_id"]) | P.missing_or_null(e["name"]) | P.missing_or_null(e["type"])
        )

    def has_null(e: Column) -> Column:
        return e.isNull() | e["member_id"].isNull() | e["name"].isNull() | e["type"].isNull()

    return F.when(typed.isNull(), P.member(v, path).isNotNull()).otherwise(
        F.exists(typed, has_null) & F.exists(elements, bad_member)
    )


def detail_facts(chosen: DataFrame) -> DataFrame:
    """Parse each chosen detail response once into the few typed facts the checks need.

    Runs before the join with records, so the join shuffles these small columns instead of
    raw bodies, and no later filter can re-evaluate the parse.  Values are taken from the
    whole payload by path, since taking out an object or array as a VARIANT copies it.
    """
    parsed = chosen.select(*S.REQUEST_KEY, "status", P.parse(F.col("body")).alias("_payload"))
    v = F.col("_payload")
    is_event = F.col("schedule_type") == "EVENT"
    id_v = F.when(is_event, P.member(v, "$.data.event_id")).otherwise(P.member(v, "$.data.theater_show_id"))
    members = parsed.select(
        *S.REQUEST_KEY, "status", "_payload",
        F.try_variant_get(v, "$.data", "struct<probe:variant>").isNotNull().alias("data_ok"),
        P.truthy(P.member(v, "$.data.is_in_theater")).alias("in_theater"),
        id_v.alias("_id"),
        P.member(v, "$.data.title").alias("_title"),
        P.member(v, "$.data.date").alias("_date"),
        P.member(v, "$.data.code").alias("_code"),
        F.try_variant_get(v, "$.data.roster", S.ROSTER).alias("_roster"),
    )
    title, date, code, roster = F.col("_title"), F.col("_date"), F.col("_code"), F.col("_roster")
    schedule_id = F.try_variant_get(F.col("_id"), "$", "bigint")
    date_raw = P.as_string(date)
    missing = (
        P.missing_or_null(F.col("_id")) | schedule_id.isNull()
        | P.missing_or_null(title) | P.missing_or_null(date) | P.missing_or_null(code)
    )
    return members.select(
        *S.REQUEST_KEY, "status", "data_ok", "in_theater",
        missing.alias("fields_missing"),
        schedule_id.alias("schedule_id"),
        P.as_string(code).alias("code"),
        P.as_string(title).alias("title"),
        date_raw.alias("date_raw"),
        parse_instant(date_raw).alias("show_date"),
        _roster_is_bad(v, "$.data.roster", roster).alias("roster_bad"),
        F.coalesce(roster, F.array().cast(S.ROSTER)).alias("roster"),
    )


def evaluate(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Each record with its detail's facts and its ``outcome``.

    ``outcome`` is 'valid', 'out_of_scope' or a reject reason.  An event is out of scope
    when its detail is readable and it is not held in the theatre; that test sits between
    the body checks and the field checks, so a skipped event is never a reject.
    """
    joined = records.join(facts.withColumn("has_detail", F.lit(True)), on=S.REQUEST_KEY, how="left")
    has_detail = F.coalesce(F.col("has_detail"), F.lit(False))
    outcome = (
        F.when(~has_detail, "no_detail")
        .when(F.col("status").between(400, 599), "http_error")
        .when(~F.col("data_ok"), "bad_body")
        .when((F.col("schedule_type") == "EVENT") & ~F.col("in_theater"), "out_of_scope")
        .when(F.col("fields_missing"), "missing_field")
        .when(F.col("show_date").isNull(), "bad_date")
        .when(F.col("roster_bad"), "bad_roster")
        .otherwise("valid")
    )
    return joined.select(
        *records.columns, has_detail.alias("has_detail"), "status", outcome.alias("outcome"),
        "schedule_id", "code", "title", "date_raw", "show_date", "roster", "in_theater",
    )


def in_scope(evaluated: DataFrame) -> DataFrame:
    """All records except events held outside the theatre; bad records pass through."""
    return evaluated.where(F.col("outcome") != "out_of_scope")


def split_rejects(evaluated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejects with their reason)."""
    rejects = evaluated.where(F.col("outcome").isin(REJECT_REASONS)).select(
        *S.RECORD_KEY, "schedule_type", "reference_code", F.col("outcome").alias("reason")
    )
    return normalize(evaluated), rejects


def normalize(evaluated: DataFrame) -> DataFrame:
    """Valid records in one schema: schedule_id by type, parsed date, roster and its id set."""
    return evaluated.where(F.col("outcome") == "valid").select(
        *S.RECORD_KEY, "schedule_type", "schedule_id", "code", "title", "date_raw", "show_date", "roster",
        id_set(F.col("roster")).alias("member_ids"),
    )


def explode_roster(valid: DataFrame) -> DataFrame:
    """One row per roster element of each valid record, repeats kept, with its 0-based position."""
    return valid.select(
        *S.RECORD_KEY, "schedule_id", F.posexplode("roster").alias("member_position", "m")
    ).select(
        *S.RECORD_KEY, "schedule_id", F.col("member_position").cast("int").alias("member_position"),
        "m.member_id", "m.name", "m.type",
    )


def evaluate_landed(listing_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Landed responses to evaluated records (the common start of every sync job)."""
    records = to_records(scan_listings(listing_responses))
    return evaluate(records, detail_facts(choose_details(detail_responses)))


# Expectation in DuckDB SQL over the landed detail responses.
DETAIL_RESPONSE_DEDUP_SQL = """
SELECT batch_id, schedule_type, reference_code, status, fetched_at, body, responses
FROM (
  SELECT *, count(*) OVER (PARTITION BY batch_id, schedule_type, reference_code) AS responses,
         row_number() OVER (PARTITION BY batch_id, schedule_type, reference_code
                            ORDER BY fetched_at DESC, status DESC, body DESC NULLS LAST) AS rn
  FROM detail_responses
) WHERE rn = 1
"""

SELECT_PERIOD_SQL = f"""
SELECT * FROM ({LISTING_ENTRIES_SQL}) WHERE year = 2025 AND month = 3
"""

DROP_BLANK_CODES_SQL = f"""
SELECT * FROM ({LISTING_ENTRIES_SQL}) WHERE reference_code IS NOT NULL AND length(reference_code) > 0
"""

UNION_FEEDS_SQL = f"""
WITH records AS (
  SELECT batch_id, year, month, CASE schedule_type WHEN 'SHOW' THEN 0 WHEN 'EVENT' THEN 1 END AS type_rank,
         position, schedule_type, reference_code
  FROM ({DROP_BLANK_CODES_SQL})
)
SELECT batch_id, year, month, type_rank, position, schedule_type, reference_code,
       row_number() OVER (ORDER BY batch_id, year, month, type_rank, position) AS seq_no
FROM records
"""
