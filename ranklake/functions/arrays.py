"""Array functions over arrays of structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(arr: Column, key: str, value: str, take: str) -> Column:
    """``take`` of the first element whose ``key`` equals ``value`` exactly, else null."""
    return F.get(F.filter(arr, lambda e: e[key] == F.lit(value)), 0)[take]


def array_pluck(arr: Column, name: str) -> Column:
    """One field of each struct, keeping order and duplicates."""
    return F.transform(arr, lambda e: e[name])
