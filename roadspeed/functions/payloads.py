"""Message payloads: bytes to text, text to a JSON array, elements to records.

A payload is one whole snapshot: UTF-8 bytes of a JSON array with one flat
object per region.  Everything here is a Column expression built from Spark
built-ins, so it stays inside whole-stage code generation and works the same
in batch and streaming plans.

Strictness rules:

* bytes that are not UTF-8 give NULL text (never replacement characters);
* the text must be exactly one JSON array, double quotes only: single quotes,
  truncated text, an object, ``null`` or blank text give NULL;
* an element is a record only when it is a JSON object;
* every record field must be a present, non-null JSON *string*; a number sent
  for an edge is not text and is rejected rather than re-formatted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadspeed.functions.text import as_double, as_long
from roadspeed.schemas import FEED_FIELDS

_JSON_BLANKS = " \t\n\r"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(value: Column) -> Column:
    """UTF-8 bytes to text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_lossy(value: Column) -> Column:
    """UTF-8 bytes to text with invalid sequences replaced, for reports only."""
    return F.make_valid_utf8(value.cast("string"))


def strict_array(text: Column) -> Column:
    """The payload as ARRAY<VARIANT> when it is one strict JSON array, else NULL.

    The variant parser rejects single quotes, truncation and blank text, but
    ignores whatever follows the first value.  So the text is parsed as the
    first of two array elements, the second being a checksum of the text: any
    text after its own closing bracket moves the checksum or breaks the array.
    The bracket check rejects a byte-order mark.

    The parser also refuses an object that repeats a key, and arrays beyond the
    size of one VARIANT.  Only what it refuses is split into elements first.
    """
    core = F.btrim(text, F.lit(_JSON_BLANKS))
    mark = F.xxhash64(core)
    looks_like_array = core.startswith(F.lit("[")) & core.endswith(F.lit("]"))
    pair_text = F.concat(F.lit("["), core, F.lit(","), mark.cast("string"), F.lit("]"))
    whole = _once(F.try_parse_json(pair_text), lambda pair: F.when(
        (F.try_variant_get(pair, "$[1]", "bigint") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull(),
        F.try_variant_get(pair, "$[0]", "array<variant>")))
    by_element = _once(F.from_json(pair_text, "array<string>", _STRICT), lambda pair: F.when(
        (F.size(pair) == 2) & (pair[1] == mark.cast("string")), F.transform(element_texts(pair[0]), _element_variant)))
    return F.when(looks_like_array, F.coalesce(whole, by_element))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _element_variant(element: Column) -> Column:
    """One element's VARIANT; of an object only the record fields, each with its last value."""
    fields = F.from_json(element, ", ".join(f"{name} variant" for name in FEED_FIELDS), _STRICT)
    return F.when(element.startswith(F.lit("{")), F.to_variant_object(fields)).otherwise(F.try_parse_json(element))


def element_texts(text: Column) -> Column:
    """Compact JSON text of each element, keys in their original order."""
    return F.from_json(text, "array<string>", _STRICT)


def is_object(element: Column) -> Column:
    """True when a VARIANT element is a JSON object."""
    return F.try_variant_get(element, "$", "struct<region variant>").isNotNull()


def field_string(element: Column, name: str) -> Column:
    """A field's text when it is present and a JSON string, else NULL."""
    value = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.try_variant_get(element, f"$.{name}", "string"))


def field_strings(element: Column) -> dict[str, Column]:
    """Each record field's text (NULL when missing, null or not a string)."""
    return {name: field_string(element, name) for name in FEED_FIELDS}


def typed_fields(strings: dict[str, Column]) -> dict[str, Column]:
    """Record fields with their rules applied; NULL where a rule fails."""
    out = dict(strings)
    out["_region_id"] = as_long(strings["_region_id"])
    out["current_speed"] = as_double(strings["current_speed"])
    return out


def bad_columns_of(fields: dict[str, Column]) -> Column:
    """Sorted names of fields that are missing, null, not strings or do not convert."""
    flags = [F.when(fields[name].isNull(), F.lit(name)) for name in FEED_FIELDS]
    return F.array_sort(F.array_compact(F.array(*flags)))


def all_fields_ok(fields: dict[str, Column]) -> Column:
    cond = F.lit(True)
    for name in FEED_FIELDS:
        cond = cond & fields[name].isNotNull()
    return cond


def record_ok(element: Column) -> Column:
    """True when a VARIANT element is an object that passes every field rule."""
    return is_object(element) & all_fields_ok(typed_fields(field_strings(element)))


def corner(lat: Column, lon: Column) -> Column:
    """A corner point as text: latitude, comma, space, longitude, both verbatim.

    ``concat`` (not ``concat_ws``) so that a NULL edge gives a NULL point,
    never half of one.
    """
    return F.concat(lat, F.lit(", "), lon)


def main_row_of(fields: dict[str, Column]) -> list[Column]:
    """The seven main-table columns of an accepted record."""
    return [
        fields["current_speed"].alias("current_speed"),
        fields["_region_id"].alias("_region_id"),
        fields["region"].alias("region"),
        fields["_description"].alias("_description"),
        corner(fields["_north"], fields["_west"]).alias("p1"),
        corner(fields["_south"], fields["_east"]).alias("p2"),
        fields["_last_updt"].alias("_last_updt"),
    ]


def string_columns(prefix: str = "s_") -> dict[str, Column]:
    """Field texts held in columns named ``<prefix><field>``."""
    return {name: F.col(prefix + name) for name in FEED_FIELDS}
