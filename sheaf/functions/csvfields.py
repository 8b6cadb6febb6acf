"""CSV field rules as column expressions: splitting, unquoting, validation, type levels.

A field is either double-quoted (it may hold commas, and ``""`` inside it is one quote)
or unquoted text without commas or quotes. Lines are parsed one by one, so a bad line
never affects its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field with "" as an escaped quote, or unquoted text. The
# quantifiers are possessive, so a long or unbalanced field never backtracks.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# A whole line made of well-formed fields; anything else (e.g. an unbalanced quote) fails.
WELL_FORMED_LINE = rf'^(?:{FIELD})(?:,(?:{FIELD}))*$'
# Each field with the comma before it, on the line prefixed by a comma; group 1 is the
# raw field text. Every match holds at least its comma, so no match is empty and no
# character is skipped after one (an empty first field keeps the field after it).
_EACH_FIELD = rf',({FIELD})'
# A whole number: optional minus sign and digits, nothing else.
WHOLE_NUMBER = r"^-?[0-9]+$"
# A decimal or scientific number, surrounding spaces allowed.
DECIMAL_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

# Inferred type levels, narrowest first; a column takes the widest level of its values.
TYPE_LEVELS = ["int", "bigint", "double", "string"]


def well_formed(line: Column) -> Column:
    """True when the line splits into well-formed fields (quotes balanced and closed)."""
    return line.rlike(WELL_FORMED_LINE)


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_EACH_FIELD), 1)


def unquote(raw: Column) -> Column:
    """Field value: outer quotes removed and ``""`` read as one quote; empty is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.regexp_replace(raw, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def field_values(line: Column) -> Column:
    """The line's field values: unquoted, with empty and quoted-empty fields as NULL."""
    return F.transform(raw_fields(line), unquote)


def int_or_null_valid(value: Column) -> Column:
    """True when ``value`` is NULL or a whole number within the 32-bit signed range."""
    return value.isNull() | (value.rlike(WHOLE_NUMBER) & value.try_cast("int").isNotNull())


def type_level(value: Column) -> Column:
    """Index into :data:`TYPE_LEVELS` of the narrowest type that reads ``value``."""
    whole = value.rlike(WHOLE_NUMBER)
    return (F.when(whole & value.try_cast("int").isNotNull(), F.lit(0))
             .when(whole & value.try_cast("bigint").isNotNull(), F.lit(1))
             .when(value.rlike(DECIMAL_NUMBER), F.lit(2))
             .otherwise(F.lit(3)))


def level_name(level: Column) -> Column:
    """Type name for a level from :func:`type_level`; no values at all reads as string."""
    names = F.array(*[F.lit(n) for n in TYPE_LEVELS])
    return F.coalesce(F.element_at(names, level + 1), F.lit("string"))


# Types that reading with inference tries, in this order, with what a value of each looks like.
INFERRED_TYPES = {
    "int": r"^[-+]?[0-9]+$",
    "bigint": r"^[-+]?[0-9]+$",
    "decimal": r"^[-+]?[0-9]{1,38}$",
    "double": r"^\s*[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?[dDfF]?|NaN|Inf|Infinity)\s*$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[-+][0-9]{2}:?[0-9]{2})?$",
    "boolean": r"(?i)^(true|false)$",
}
# Types whose values must also be in range or exist in the calendar.
_CHECKED = ("int", "bigint", "date", "timestamp")


def fits_type(value: Column, name: str) -> Column:
    """True when ``value`` reads as the type ``name`` of :data:`INFERRED_TYPES`."""
    looks = value.rlike(INFERRED_TYPES[name])
    return looks & value.try_cast(name).isNotNull() if name in _CHECKED else looks
