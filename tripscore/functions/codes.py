"""Typed code lists: ``"ord, mdw"`` becomes the codes ``ORD`` and ``MDW``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank_field(field: Column) -> Column:
    """A null or exactly empty field means "any"."""
    return field.isNull() | (field == "")


def split_codes(field: Column) -> Column:
    """Upper-case, remove every space, split on commas and drop repeats.

    Empty elements are kept as ``''`` (a trailing comma gives one); they name nothing.
    """
    return F.array_distinct(F.split(F.translate(F.upper(field), " ", ""), ",", -1))
