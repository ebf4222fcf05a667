"""Recaps: what members, fans and titles had most of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rostersync.operators.pairs import pairs_within

# Unicode's White_Space characters.
_SPACES = r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def most_frequent(rows: DataFrame, by: list[str], item: str, top: str) -> DataFrame:
    """Per group the non-null item that occurs most often, ties to the smallest, as ``top`` with its number
    ``<top>_count``, and how many different items there are as ``<top>_of``.

    Items are counted before they are compared, so a group of any size stays small.
    """
    counts = rows.where(F.col(item).isNotNull()).groupBy(*by, item).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min_by(F.struct(F.col(item).alias("item"), "_n"), F.struct(-F.col("_n"), F.col(item)))
    return counts.groupBy(*by).agg(best.alias("_best"), F.count(F.lit(1)).alias(f"{top}_of")).select(
        *by, F.col("_best.item").alias(top), F.col("_best._n").alias(f"{top}_count"), f"{top}_of")


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def member_year_recap(shows: DataFrame, show_members: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and year: appearances, the title performed most and the partner on stage most often.

    A repeated link is one appearance.  Members without a row in the directory count, with no name.
    """
    dated = shows.where("show_date IS NOT NULL").select("schedule_id", F.year("show_date").alias("year"), "title", "event_type")
    own, by = show_members.distinct().join(dated, "schedule_id"), ["member_id", "year"]
    events = F.count(F.when(F.col("event_type") == "EVENT", 1))
    totals = own.groupBy(*by).agg(F.count(F.lit(1)).alias("appearances"), events.alias("events"))
    pairs = pairs_within(own, ["schedule_id", "year"], "member_id")
    partners = pairs.select(F.col("item_a").alias("member_id"), "year", F.col("item_b").alias("partner")).unionByName(
        pairs.select(F.col("item_b").alias("member_id"), "year", F.col("item_a").alias("partner")))
    joined = totals.join(most_frequent(own, by, "title", "top_title"), by, "left").join(
        most_frequent(partners, by, "partner", "top_partner"), by, "left").join(members.select("member_id", "name"), "member_id", "left")
    return joined.select(
        "member_id", "year", "name", "appearances", (F.col("appearances") - F.col("events")).alias("shows"), "events",
        "top_title", _count("top_title_count").alias("top_title_count"),
        F.col("top_partner").alias("top_partner_id"), _count("top_partner_count").alias("top_partner_count"))


def fan_year_recap(tickets: DataFrame, published: DataFrame, members: DataFrame) -> DataFrame:
    """Per fan and year: published schedules attended, and the member and title seen most.

    ``tickets`` has fan_id and schedule_id; several tickets for one schedule are one visit.
    """
    rows = published.select("schedule_id", F.year("show_date").alias("year"), "title", "member_ids")
    visits, by = tickets.select("fan_id", "schedule_id").distinct().join(rows, "schedule_id"), ["fan_id", "year"]
    seen = visits.select(*by, F.explode(F.array_distinct("member_ids")).alias("member_id"))
    joined = visits.groupBy(*by).agg(F.count(F.lit(1)).alias("attended")).join(
        most_frequent(seen, by, "member_id", "top_member"), by, "left").join(
        most_frequent(visits, by, "title", "top_title"), by, "left")
    names = members.select(F.col("member_id").alias("top_member"), F.col("name").alias("top_member_name"))
    return joined.join(names, "top_member", "left").select(
        *by, "attended", _count("top_member_of").alias("members_seen"), F.col("top_member").alias("top_member_id"),
        "top_member_name", _count("top_member_count").alias("top_member_count"),
        "top_title", _count("top_title_count").alias("top_title_count"))


def title_recap(shows: DataFrame, show_members: DataFrame) -> DataFrame:
    """Per title, however it was spelt: how often and when it was on stage, and who performed it most.

    Spellings that differ only in case and white space are one title, named by its most
    frequent spelling.  Rows without a title or date are left out.
    """
    key = F.trim(F.regexp_replace(F.lower("title"), _SPACES, " "))
    staged = shows.where("title IS NOT NULL AND show_date IS NOT NULL").select("schedule_id", "title", "show_date", key.alias("key"))
    cast = show_members.distinct().join(staged.select("schedule_id", "key"), "schedule_id")
    totals = staged.groupBy("key").agg(
        F.count(F.lit(1)).alias("performances"), F.min("show_date").alias("first_date"), F.max("show_date").alias("last_date"))
    joined = totals.join(most_frequent(staged, ["key"], "title", "spelling"), "key").join(
        most_frequent(cast, ["key"], "member_id", "top_member"), "key", "left")
    return joined.select(
        F.col("spelling").alias("title"), F.col("spelling_of").alias("spellings"), "performances", "first_date", "last_date",
        _count("top_member_of").alias("performers"), F.col("top_member").alias("top_member_id"),
        _count("top_member_count").alias("top_member_count"))
