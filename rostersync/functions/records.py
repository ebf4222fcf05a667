"""Small record-level expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def type_flag(event_type: Column) -> Column:
    """'E' for EVENT; 'S' for anything else, null included."""
    return F.when(event_type == "EVENT", "E").otherwise("S")


def id_set(roster: Column) -> Column:
    """Distinct member ids of a roster, ascending."""
    return F.array_sort(F.array_distinct(roster["member_id"]))
