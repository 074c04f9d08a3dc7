"""Typing of raw JSON records.

Records are parsed once with ``json_tuple`` over the declared keys: only
those keys are materialised (a large geometry object is skipped by the
streaming parser), and every value keeps its JSON text, so the rules below
can tell a numeric text from a boolean or an object.  Nothing is ever
inferred.  ``json_tuple`` is a generator, so the optimizer cannot copy the
parse into every predicate that uses a field, as it does with the fields of
a ``from_json`` struct.

Rules
-----
* a missing key, JSON ``null`` and ``""`` give NULL;
* strings keep the delivered text; a JSON number becomes its text;
* integers accept a JSON number or numeric text and round half away from
  zero (``12.5`` gives 13), going through a decimal so that no binary
  floating-point error decides the rounding;
* a month is ``yyyy-MM`` with a month from 01 to 12 and becomes its first day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a decimal number.  Spark renders JSON floats the way Java
# prints doubles (``1.04E7``), so an exponent is accepted as well.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A month as the feeds deliver it: four-digit year, dash, month 01 to 12.
MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# Wide enough for any bigint plus ten fractional digits.
_ROUNDING_DECIMAL = "decimal(38,10)"


def json_fields(raw: Column, names: Iterable[str], prefix: str = "") -> Column:
    """Generator of the named keys' values as text, one output column per key.

    Use it in a ``select``; the outputs are named ``prefix + key``.
    """
    names = list(names)
    return F.json_tuple(raw, *names).alias(*[prefix + n for n in names])


def is_json_object(raw: Column, has_fields: Column | None = None) -> Column:
    """True when the whole text is one JSON object.

    The parser stops where the object ends, so text that goes on after a brace is
    read once more, as the only element of an array.  ``has_fields`` says that some
    value was found in the text, which settles all texts with a single closing brace.
    """
    whole = raw.rlike(r"^\s*\{") & (F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1)
    whole = F.coalesce(whole, F.lit(False))
    return whole if has_fields is None else F.when(has_fields & raw.rlike(r"^[^}]*\}\s*\z"), F.lit(True)).otherwise(whole)


def delivered_text(raw: Column, key: str, value: Column) -> Column:
    """A key's text, with plain decimals for numbers that the parser wrote with an exponent (``1.04E7``).

    Text that was delivered in quotes stays as it is, whatever it looks like.
    """
    written = (value < ":") & value.rlike(r"^-?[0-9]+\.[0-9]+E-?[0-9]+\z")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), f"$.{key}", "variant"))
    plain = F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    return F.when(written & (kind != "STRING"), F.coalesce(plain, value)).otherwise(value)


def json_elements(text: Column, field: str | None = None) -> Column:
    """Elements of a JSON array (or of an object's array ``field``) as variants.

    An element that cannot be a variant, such as an object that has a key
    twice, is NULL and leaves the others as they are.  Text that is no such
    array gives NULL.
    """

    def parsed(element: str) -> Column:
        if field is None:
            return F.from_json(text, f"array<{element}>")
        return F.from_json(text, f"struct<{field}: array<{element}>>")[field]

    return F.coalesce(parsed("variant"), F.transform(parsed("string"), F.try_parse_json))


def blank_to_null(value: Column) -> Column:
    """The file format declares the empty string NULL."""
    return F.when(value != F.lit(""), value)


def is_bad_number(value: Column) -> Column:
    """A value that cannot be read as a number: text other than '' or a decimal."""
    return value.isNotNull() & (value != F.lit("")) & ~value.rlike(NUMERIC_TEXT)


def is_bad_month(value: Column) -> Column:
    """A month value that is neither NULL, '' nor ``yyyy-MM``."""
    return value.isNotNull() & (value != F.lit("")) & ~value.rlike(MONTH_TEXT)


def to_long(value: Column) -> Column:
    """Numeric text to bigint, rounding half away from zero through a decimal."""
    clean = F.when(value.rlike(NUMERIC_TEXT), value)
    return F.round(clean.try_cast(_ROUNDING_DECIMAL), 0).try_cast("bigint")


def to_double(value: Column) -> Column:
    """Numeric text to double; anything else gives NULL."""
    return F.when(value.rlike(NUMERIC_TEXT), value).try_cast("double")


def month_start(value: Column) -> Column:
    """``yyyy-MM`` text to the first day of that month; other text gives NULL."""
    return F.when(
        value.rlike(MONTH_TEXT),
        F.make_date(
            F.substring(value, 1, 4).cast("int"),
            F.substring(value, 6, 2).cast("int"),
            F.lit(1),
        ),
    )
