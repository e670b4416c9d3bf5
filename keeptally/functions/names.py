"""User names: the canonical name of an age, and comparison of raw names with it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The counting job's name list, indexed by age modulo 5 (zero-based).
CANONICAL_NAMES = ["Kate", "Jon", "Bob", "Peter", "Rob"]

VALID_AGE_MIN = 1
VALID_AGE_MAX = 10


def canonical_name(age: Column) -> Column:
    """``CANONICAL_NAMES[pmod(age, 5)]`` for any integer age; null for a null age."""
    names = F.array(*[F.lit(n) for n in CANONICAL_NAMES])
    return F.when(age.isNotNull(),
                  F.element_at(names, (F.pmod(age, F.lit(5)) + 1).cast("int")))


def clean_name(raw: Column) -> Column:
    """A raw name with U+200B removed and surrounding white space (U+00A0 too) trimmed."""
    no_zwsp = F.regexp_replace(raw, "\\x{200B}", "")
    return F.regexp_replace(no_zwsp, "^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$", "")


def raw_name_matches(raw: Column, age: Column) -> Column:
    """Whether a raw name equals the canonical name of ``age``, ignoring case and padding.

    Null when the raw name or the age is null.
    """
    return F.when(raw.isNull() | age.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(clean_name(raw)) == F.lower(canonical_name(age)))


def is_valid_age(age: Column) -> Column:
    """True for ages the counters accept (1..10); false for null or out-of-range ages."""
    return F.coalesce(age.between(VALID_AGE_MIN, VALID_AGE_MAX), F.lit(False))
