"""Member appearances in the stored state: per month, per member, streaks and roster sizes.

An appearance is a distinct (schedule, member) link whose schedule is stored with a date;
links stored twice count once and members missing from the directory still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rostersync.functions.dates import month_key


def dated_shows(shows: DataFrame) -> DataFrame:
    return shows.where(F.col("show_date").isNotNull()).select(
        "schedule_id", "show_date", "event_type", month_key(F.col("show_date")).alias("year_month")
    )


def appearances(shows: DataFrame, show_members: DataFrame) -> DataFrame:
    """(schedule_id, member_id, show_date, event_type, year_month), one row per distinct link."""
    return show_members.select("schedule_id", "member_id").distinct().join(dated_shows(shows), "schedule_id")


def member_monthly_appearances(app: DataFrame) -> DataFrame:
    is_event = (F.col("event_type") == "EVENT").cast("bigint")
    return app.groupBy("member_id", "year_month").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum(F.lit(1) - F.coalesce(is_event, F.lit(0))).cast("bigint").alias("shows"),
        F.sum(F.coalesce(is_event, F.lit(0))).cast("bigint").alias("events"),
    )


def top_members_by_month(app: DataFrame, k: int = 5) -> DataFrame:
    """The k members with most appearances per month; a month ranks at most its members."""
    counts = app.groupBy("year_month", "member_id").agg(F.count(F.lit(1)).alias("appearances"))
    w = Window.partitionBy("year_month").orderBy(F.col("appearances").desc(), F.col("member_id").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "year_month", "rank", "member_id", "appearances"
    )


def member_first_last_appearance(app: DataFrame, members: DataFrame) -> DataFrame:
    per_member = app.groupBy("member_id").agg(
        F.min("show_date").alias("first_date"),
        F.max("show_date").alias("last_date"),
        F.min_by("schedule_id", F.struct("show_date", "schedule_id")).alias("first_schedule_id"),
        F.count(F.lit(1)).alias("appearances"),
    )
    return per_member.join(members.select("member_id", "name"), "member_id", "left").select(
        "member_id", "name", "first_date", "last_date", "first_schedule_id", "appearances"
    )


def member_appearance_streaks(app: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar months with an appearance, its first month, and the run count."""
    months = app.select(
        "member_id", (F.year("show_date") * 12 + F.month("show_date") - 1).alias("m")
    ).distinct()
    w = Window.partitionBy("member_id").orderBy("m")
    runs = months.withColumn("_run", F.col("m") - F.row_number().over(w)).groupBy("member_id", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min("m").alias("_start")
    )
    best = F.max_by(F.struct("_len", "_start"), F.struct(F.col("_len"), -F.col("_start")))
    per_member = runs.groupBy("member_id").agg(best.alias("_best"), F.count(F.lit(1)).alias("streaks"))
    start = F.col("_best._start")
    return per_member.select(
        "member_id",
        F.col("_best._len").cast("int").alias("longest_streak"),
        F.format_string("%04d-%02d", F.floor(start / 12).cast("int"), (start % 12 + 1).cast("int")).alias("streak_start"),
        F.col("streaks").cast("int").alias("streaks"),
    )


def roster_sizes(shows: DataFrame, show_members: DataFrame) -> DataFrame:
    """Dated schedules with their number of distinct linked members (0 without links)."""
    sizes = show_members.groupBy("schedule_id").agg(F.count_distinct("member_id").alias("_size"))
    return dated_shows(shows).join(sizes, "schedule_id", "left").withColumn("size", F.coalesce("_size", F.lit(0)).cast("int"))


def roster_size_by_month(shows: DataFrame, show_members: DataFrame) -> DataFrame:
    return roster_sizes(shows, show_members).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("schedules"),
        F.sum((F.col("size") == 0).cast("bigint")).alias("empty_rosters"),
        F.avg("size").alias("avg_size"),
        F.max("size").cast("int").alias("max_size"),
    )


def empty_roster_schedules(shows: DataFrame, show_members: DataFrame) -> DataFrame:
    return shows.join(show_members.select("schedule_id"), "schedule_id", "left_anti").select(
        "schedule_id", "reference_code", month_key(F.col("show_date")).alias("year_month"), "event_type"
    )


def type_mix_by_month(shows: DataFrame) -> DataFrame:
    is_event = F.coalesce((F.col("event_type") == "EVENT").cast("bigint"), F.lit(0))
    return dated_shows(shows).groupBy("year_month").agg(
        F.sum(F.lit(1) - is_event).cast("bigint").alias("shows"),
        F.sum(is_event).cast("bigint").alias("events"),
        (F.sum(is_event) / F.count(F.lit(1))).alias("event_share"),
    )


def member_type_roster_mix(app: DataFrame, members: DataFrame) -> DataFrame:
    typed = app.join(members.select("member_id", "member_type"), "member_id", "left")
    return typed.groupBy("year_month", F.coalesce("member_type", F.lit("unknown")).alias("member_type")).agg(
        F.count(F.lit(1)).alias("appearances")
    )


# Expectations in DuckDB SQL over the stored tables.
_APPEARANCES_SQL = """
WITH app AS (
  SELECT DISTINCT sm.schedule_id, sm.member_id, s.show_date, s.event_type,
         strftime(s.show_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month
  FROM show_members sm JOIN shows s ON s.schedule_id = sm.schedule_id
  WHERE s.show_date IS NOT NULL
)
"""

MEMBER_MONTHLY_APPEARANCES_SQL = _APPEARANCES_SQL + """
SELECT member_id, year_month, count(*) AS appearances,
       sum(CASE WHEN event_type = 'EVENT' THEN 0 ELSE 1 END)::BIGINT AS shows,
       sum(CASE WHEN event_type = 'EVENT' THEN 1 ELSE 0 END)::BIGINT AS events
FROM app GROUP BY member_id, year_month
"""

TOP_MEMBERS_BY_MONTH_SQL = _APPEARANCES_SQL + """
SELECT year_month, rank, member_id, appearances FROM (
  SELECT year_month, member_id, count(*) AS appearances,
         CAST(row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, member_id) AS INTEGER) AS rank
  FROM app GROUP BY year_month, member_id
) WHERE rank <= 5
"""

MEMBER_FIRST_LAST_APPEARANCE_SQL = _APPEARANCES_SQL + """
SELECT a.member_id, m.name, min(a.show_date) AS first_date, max(a.show_date) AS last_date,
       arg_min(a.schedule_id, (a.show_date, a.schedule_id)) AS first_schedule_id, count(*) AS appearances
FROM app a LEFT JOIN members m ON m.member_id = a.member_id
GROUP BY a.member_id, m.name
"""

MEMBER_TYPE_ROSTER_MIX_SQL = _APPEARANCES_SQL + """
SELECT a.year_month, COALESCE(m.member_type, 'unknown') AS member_type, count(*) AS appearances
FROM app a LEFT JOIN members m ON m.member_id = a.member_id
GROUP BY 1, 2
"""

ROSTER_SIZE_BY_MONTH_SQL = """
WITH sizes AS (
  SELECT s.schedule_id, strftime(s.show_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
         count(DISTINCT sm.member_id) AS size
  FROM shows s LEFT JOIN show_members sm ON sm.schedule_id = s.schedule_id
  WHERE s.show_date IS NOT NULL GROUP BY 1, 2
)
SELECT year_month, count(*) AS schedules, count(*) FILTER (WHERE size = 0) AS empty_rosters,
       avg(size) AS avg_size, CAST(max(size) AS INTEGER) AS max_size
FROM sizes GROUP BY year_month
"""

EMPTY_ROSTER_SCHEDULES_SQL = """
SELECT schedule_id, reference_code, strftime(show_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month, event_type
FROM shows s WHERE NOT EXISTS (SELECT 1 FROM show_members sm WHERE sm.schedule_id = s.schedule_id)
"""

TYPE_MIX_BY_MONTH_SQL = """
SELECT strftime(show_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'EVENT') AS shows,
       count(*) FILTER (WHERE event_type = 'EVENT') AS events,
       (count(*) FILTER (WHERE event_type = 'EVENT')) / count(*) AS event_share
FROM shows WHERE show_date IS NOT NULL GROUP BY 1
"""

MEMBER_APPEARANCE_STREAKS_SQL = _APPEARANCES_SQL + """
, months AS (
  SELECT DISTINCT member_id,
         year(show_date AT TIME ZONE 'UTC') * 12 + month(show_date AT TIME ZONE 'UTC') - 1 AS m
  FROM app
), islands AS (
  SELECT member_id, m, m - row_number() OVER (PARTITION BY member_id ORDER BY m) AS run FROM months
), runs AS (
  SELECT member_id, run, count(*) AS len, min(m) AS start FROM islands GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY len DESC, start) AS pick,
         count(*) OVER (PARTITION BY member_id) AS streaks
  FROM runs
)
SELECT member_id, CAST(len AS INTEGER) AS longest_streak,
       printf('%04d-%02d', start // 12, start % 12 + 1) AS streak_start, CAST(streaks AS INTEGER) AS streaks
FROM ranked WHERE pick = 1
"""
