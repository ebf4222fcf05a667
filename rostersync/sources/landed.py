"""Decoding landed HTTP responses: month listings and schedule details."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rostersync.functions import payload as P


def scan_listings(listing_responses: DataFrame) -> DataFrame:
    """One row per entry of each listing response, in listing order.

    Only status-200 responses whose body is a JSON object with ``data`` an array give
    entries; anything else looks like an empty month.  ``reference_code`` is the entry's
    code when it is a JSON string, verbatim, else null.  Repeats stay repeated.

    A listing file has few rows, whatever the length of their bodies, and is read by one
    task; the rows are dealt out before the bodies are parsed.
    """
    body = P.parse(F.col("body"))
    entries = F.try_variant_get(body, "$.data", "array<variant>")
    return (
        listing_responses.where(F.col("status") == 200)
        .repartition("batch_id", "schedule_type", "year", "month")
        .select("batch_id", "schedule_type", "year", "month", F.posexplode(entries).alias("position", "entry"))
        .select(
            "batch_id", "schedule_type", "year", "month",
            F.col("position").cast("int").alias("position"),
            P.string_or_null(P.member(F.col("entry"), "$.reference_code")).alias("reference_code"),
        )
    )


def detail_error(status, body_variant) -> "F.Column":
    """'http_error' for status 400-599, else 'bad_body' unless the body is an object whose data is an object."""
    data = P.member(body_variant, "$.data")
    return (
        F.when(F.col("status").between(400, 599), F.lit("http_error"))
        .when(~P.is_object(data), F.lit("bad_body"))
    )


def scan_details(detail_responses: DataFrame) -> DataFrame:
    """Every landed detail response with its error mark and its data object as compact JSON."""
    v = P.parse(F.col("body"))
    with_v = detail_responses.select("*", v.alias("_v"))
    error = detail_error(F.col("status"), F.col("_v"))
    return with_v.select(
        "batch_id", "schedule_type", "reference_code", "status", "fetched_at",
        error.alias("error"),
        F.when(error.isNull(), F.to_json(P.member(F.col("_v"), "$.data"))).alias("data_json"),
    )


# Expectation in DuckDB SQL over the landed listing responses: one row per listed entry.
LISTING_ENTRIES_SQL = """
WITH parsed AS (
  SELECT batch_id, schedule_type, year, month, try_cast(body AS JSON) AS j
  FROM listing_responses WHERE status = 200
), arrays AS (
  SELECT batch_id, schedule_type, year, month, j -> 'data' AS data
  FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j -> 'data') = 'ARRAY'
), numbered AS (
  SELECT batch_id, schedule_type, year, month, data,
         unnest(range(CAST(json_array_length(data) AS BIGINT))) AS i
  FROM arrays
), entries AS (
  SELECT batch_id, schedule_type, year, month, CAST(i AS INTEGER) AS position,
         json_extract(data, '$[' || i || ']') AS entry
  FROM numbered
)
SELECT batch_id, schedule_type, year, month, position,
       CASE WHEN json_type(entry -> 'reference_code') = 'VARCHAR' THEN entry ->> 'reference_code' END AS reference_code
FROM entries
"""
