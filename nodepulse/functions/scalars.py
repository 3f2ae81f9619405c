"""Scalar cleaning and coding expressions for telemetry and tickets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "sanitize_text", "strip_quotes", "site_id_text", "site_id_number", "duration_hours",
    "positive_flag", "map_codes", "truncate_to_long", "coerce_long", "nan_to_null",
    "blank_to_null", "fault_type_id", "ticket_type_id", "criticality_id", "strict_whole_number",
]

# Fault category names and their codes; anything else (variants, NULL) is 5.
FAULT_TYPE_CODES = {"Servicios": 1, "Física": 2, "Lógica": 3, "Revision": 4}
FAULT_TYPE_DEFAULT = 5
# Resolution category that marks a failure-cause ticket (code 1); others are 2.
TICKET_TYPE_CODES = {"Causa de falla": 1}
TICKET_TYPE_DEFAULT = 2
# Impact values and their criticality codes; others are 1.
CRITICALITY_CODES = {3000: 3, 2000: 2}
CRITICALITY_DEFAULT = 1

# Markers that introduce a site id in a ticket description, checked in order,
# with how many digits each keeps from the 12 characters that follow it.
SITE_MARKERS = (("CID: ID", 6), ("ID", 3))
SITE_WINDOW = 12
SITE_FALLBACK_DIGITS = 3


def nan_to_null(c: Column) -> Column:
    """Double column with NaN replaced by NULL, so there is one missing-value marker."""
    return F.nanvl(c, F.lit(None).cast("double"))


def sanitize_text(c: Column) -> Column:
    """Delete every character except ASCII letters, digits, colon and space."""
    return F.regexp_replace(c, "[^a-zA-Z0-9: ]", "")


def strip_quotes(c: Column) -> Column:
    """Delete single and double quotes; NULL stays NULL."""
    return F.translate(c, "'\"", "")


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def site_id_text(description: Column) -> Column:
    """Digits naming the site in a raw description, by the marker rules.

    The first marker found (in :data:`SITE_MARKERS` order) decides the rule:
    keep the ASCII digits among the 12 characters after its first occurrence,
    limited to that marker's digit count.  Without a marker, the first three
    digits of the whole text.  A rule that finds no digits gives ``''``; it
    does not fall through to the next rule.  NULL stays NULL.
    """
    expr = F.substring(_digits(description), 1, SITE_FALLBACK_DIGITS)
    for marker, keep in reversed(SITE_MARKERS):
        pos = F.instr(description, marker)
        window = F.substring(description, pos + F.lit(len(marker)), F.lit(SITE_WINDOW))
        expr = F.when(pos > 0, F.substring(_digits(window), 1, keep)).otherwise(expr)
    return F.when(description.isNull(), F.lit(None).cast("string")).otherwise(expr)


def site_id_number(site_text: Column) -> Column:
    """The site number of :func:`site_id_text`; 0 when empty or NULL."""
    return F.coalesce(F.nullif(site_text, F.lit("")).cast("long"), F.lit(0).cast("long"))


def duration_hours(submitted: Column, closed: Column) -> Column:
    """``(closed - submitted) / 3600`` when positive, else 0 (open tickets too)."""
    d = closed - submitted
    return F.when(d > 0, d / F.lit(3600.0)).otherwise(F.lit(0.0))


def positive_flag(c: Column) -> Column:
    """1 when the value is above 0 (NaN counts as above), else 0; NULL gives 0."""
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0))


def map_codes(c: Column, mapping: dict, default: int) -> Column:
    """Chained exact-match lookup; NULL and unknown values take ``default``."""
    expr = F.lit(default)
    for key, code in reversed(list(mapping.items())):
        expr = F.when(c == F.lit(key), F.lit(code)).otherwise(expr)
    return expr


def fault_type_id(c: Column) -> Column:
    return map_codes(c, FAULT_TYPE_CODES, FAULT_TYPE_DEFAULT)


def ticket_type_id(c: Column) -> Column:
    return map_codes(c, TICKET_TYPE_CODES, TICKET_TYPE_DEFAULT)


def criticality_id(c: Column) -> Column:
    return map_codes(c, CRITICALITY_CODES, CRITICALITY_DEFAULT)


def truncate_to_long(c: Column) -> Column:
    """Truncate a double toward zero; NULL, NaN and infinities give NULL."""
    return c.try_cast("long")


def coerce_long(c: Column, default: int = 0) -> Column:
    """Parse a number, truncate toward zero, ``default`` for NULL or junk."""
    return F.coalesce(c.try_cast("double").try_cast("long"), F.lit(default).cast("long"))


def blank_to_null(c: Column) -> Column:
    """NULL for empty or white-space-only text (Unicode white space included)."""
    return F.when(c.rlike(r"(?U)^\s*$"), F.lit(None).cast("string")).otherwise(c)


def strict_whole_number(c: Column) -> Column:
    """Digit text as a long, surrounding white space ignored; NULL gives NULL.

    Anything that is not a whole number raises at execution (ANSI cast), so a
    job using it fails instead of writing partial results.
    """
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    checked = F.when(trimmed.rlike(r"^[+-]?[0-9]+$") | c.isNull(), trimmed).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number: "), c))
    )
    return checked.cast("long")
