"""JSON handling on Spark's VARIANT type.

Request bodies arrive as text. They are parsed once with ``try_parse_json``
(NULL for malformed text) and then inspected with higher-order functions on
``array<variant>``, so that checking a body and reading its elements stay
row-local expressions: no explode, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent; blanks around it are allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# ISO-8601 date and time with seconds, optional fraction, and an offset of
# Z, +hhmm or +hh:mm.
ISO_INSTANT_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                    r"(Z|[+-][0-9]{2}:?[0-9]{2})$")


def parse(text: Column) -> Column:
    """Text to VARIANT; NULL unless the whole text is one JSON value.

    The parser stops after the first value. So the text is parsed as the first
    element of an array whose second is a hash of the text: whatever follows the value
    makes the array invalid or puts something else in second place.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # Bound to a variable, the parsed array is used twice and computed once.
    return F.get(F.transform(F.array(both), lambda pair: F.when(
        F.try_variant_get(pair, "$[1]", "bigint") == mark, F.variant_get(pair, "$[0]", "variant"))), 0)


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, name: str) -> Column:
    """A top-level member as VARIANT: SQL NULL when absent (or ``v`` is no object)."""
    return F.variant_get(v, f"$['{name}']", "variant") if "." in name else \
        F.variant_get(v, f"$.{name}", "variant")


# JSON type by the first two letters of the value's variant schema
# (VOID for JSON null; every other scalar schema names a number type).
_KIND_BY_SCHEMA_PREFIX = {"OB": "object", "AR": "array", "ST": "string", "BO": "boolean", "VO": "null"}


def kind(v: Column) -> Column:
    """JSON type of a value: object, array, string, number, boolean or null.

    SQL NULL (an absent member) gives SQL NULL. The variant schema is computed
    once per call; inside higher-order functions nothing is shared between
    repeated sub-expressions, so this matters for large records.
    """
    tag = F.substring(F.schema_of_variant(v), 1, 2)
    table = F.create_map(*[F.lit(x) for pair in _KIND_BY_SCHEMA_PREFIX.items() for x in pair])
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(table, tag), F.lit("number")))


def present(v: Column) -> Column:
    """Member present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def text(v: Column) -> Column:
    """A JSON string's text (NULL for other types)."""
    return F.when(kind(v) == "string", F.variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """A value as JSON text (``null`` for JSON null)."""
    return F.to_json(v)


def rounded_decimal(v: Column, precision: int = 38, scale: int = 0) -> Column:
    """A JSON number, or a string holding a decimal number, rounded half away from
    zero to ``decimal(precision, scale)``; NULL when it is neither or does not fit."""
    k = kind(v)
    target = f"decimal({precision},{scale})"
    string_value = F.when((k == "string") & F.variant_get(v, "$", "string").rlike(DECIMAL_TEXT),
                          F.trim(F.variant_get(v, "$", "string")))
    return F.coalesce(F.when(k == "number", F.try_variant_get(v, "$", target)),
                      string_value.try_cast(target))


def rounded_integer(v: Column) -> Column:
    """:func:`rounded_decimal` at scale 0, as bigint; NULL when out of range."""
    return rounded_decimal(v).try_cast("bigint")


def instant_text(v: Column) -> Column:
    """An ISO-8601 instant with offset from a JSON string; NULL otherwise.

    Numbers, booleans and containers read as text never match the pattern,
    so no separate type test is needed.
    """
    t = F.try_variant_get(v, "$", "string")
    return F.when(t.rlike(ISO_INSTANT_TEXT), t.try_cast("timestamp"))


# JSON text in parts: strings, numbers, and all between them.
_TOKENS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
# How numbers are written that came with an exponent.
_EXPONENT_OR_POINT_ZERO = r"[0-9][eE][+-]?[0-9]|\.0(?![0-9])"


def _written_out(number: Column) -> Column:
    """A JSON number without an exponent, a needless zero or a sign before zero."""
    whole_and_fraction = F.regexp_extract(number, r"([0-9]+(?:\.[0-9]*)?)", 1)
    fraction = F.regexp_extract(whole_and_fraction, r"\.([0-9]*)$", 1)
    digits = F.replace(whole_and_fraction, F.lit("."), F.lit(""))
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    places = F.length(fraction) - exponent  # digits after the point
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(places + 1 - F.length(digits), F.lit(0))), digits,
                      F.repeat(F.lit("0"), F.greatest(-places, F.lit(0))))
    after = F.greatest(places, F.lit(0))
    whole = F.regexp_replace(padded.substr(F.lit(1), F.length(padded) - after), "^0+(?=[0-9])", "")
    rest = F.regexp_replace(padded.substr(F.length(padded) - after + 1, after), "0+$", "")
    text = F.concat(whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(number.startswith("-") & (text != "0"), F.concat(F.lit("-"), text)).otherwise(text)


def comparable_text(v: Column) -> Column:
    """A value as text in which numbers of equal value are equal, at every depth: ``1e3`` and ``1000.0`` become ``1000``."""
    def spelled(text: Column) -> Column:
        parts = F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)),
                            lambda part: F.when(part.rlike("^-?[0-9]"), _written_out(part)).otherwise(part))
        return F.when(text.rlike(_EXPONENT_OR_POINT_ZERO), F.array_join(parts, "")).otherwise(text)

    # Bound to a variable, the text is used several times and computed once.
    return F.get(F.transform(F.array(F.to_json(v)), lambda text: spelled(text)), 0)
