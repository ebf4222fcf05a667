"""Access to raw JSON payloads through the VARIANT type.

A VARIANT keeps the difference between a member that is missing (SQL NULL) and one that
holds JSON null (a variant null), which decides between "clear the roster" and "reject".
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse(text: Column) -> Column:
    """Raw JSON text to a VARIANT; text that is not JSON gives null."""
    return F.try_parse_json(text)


def member(v: Column, path: str) -> Column:
    """The sub-value at a literal JSON path, as a VARIANT; null when absent."""
    return F.try_variant_get(v, path, "variant")


def missing_or_null(v: Column) -> Column:
    """True when a sub-value is absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def kind(v: Column) -> Column:
    """JSON kind of a value: string, number, boolean, object, array or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    """Null-safe: true only for a JSON object.

    Casting to a struct succeeds for any object and fails for every other kind; unlike
    ``schema_of_variant`` it does not walk and render the whole nested value.
    """
    return F.try_variant_get(v, "$", "struct<probe:variant>").isNotNull()


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def string_or_null(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", as_string(v))


def truthy(v: Column) -> Column:
    """JSON true, a non-zero number, or the string "true" in any case; everything else is false."""
    k = kind(v)
    return (
        F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(k == "number", F.try_variant_get(v, "$", "double") != 0)
        .when(k == "string", F.lower(as_string(v)) == "true")
        .otherwise(F.lit(False))
    )
