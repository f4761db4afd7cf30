"""Lenient JSON decoding of ping messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jackson options for device JSON: single quotes and unquoted field names are
# accepted; field names match case-sensitively.
JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}

PING_FIELDS = "struct<dt:string,sim:string,lonlat:string>"

# Follows the message in the array it is parsed in. Text that closes the array early leaves it out.
END = "\u0001end"

# White space Jackson skips around a JSON value.
JSON_SPACE = " \t\r\n"


def _whole_object(value: Column) -> Column:
    """True when ``value`` looks like one object: '{' first and '}' last, ignoring white space."""
    stripped = F.btrim(value, F.lit(JSON_SPACE))
    return stripped.startswith("{") & stripped.endswith("}")


def decode_array(value: Column) -> Column:
    """The message parsed as ``array<struct<dt, sim, lonlat>>``, followed by an element that marks the end.

    Trailing text after the object, a second object or a top-level array show up
    as other than these two elements, instead of being ignored by the parser.
    """
    end = ',{"sim":"\\u0001end"}]'
    return F.from_json(F.concat(F.lit("["), value, F.lit(end)), f"array<{PING_FIELDS}>", JSON_OPTIONS)


def decoded_ok(value: Column, decoded: Column) -> Column:
    """True when ``value`` is exactly one JSON object, given its ``decode_array``."""
    ok = value.isNotNull() & (F.size(decoded) == 2) & F.get(decoded, 0).isNotNull() & (F.get(decoded, 1)["sim"] == END) & _whole_object(value)
    return F.coalesce(ok, F.lit(False))


def parse_message(value: Column) -> Column:
    """Decode a message into ``struct<ok, dt, sim, lonlat>``.

    ``ok`` is true when the text is exactly one JSON object. Non-string values
    are kept as their JSON text, JSON null as SQL null, and a repeated field
    takes its last value. For large inputs prefer ``parse_pings``, which
    parses the text once in its own projection.
    """
    decoded = decode_array(value)
    first = F.get(decoded, 0)
    ok = decoded_ok(value, decoded)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, first["dt"]).alias("dt"),
        F.when(ok, first["sim"]).alias("sim"),
        F.when(ok, first["lonlat"]).alias("lonlat"),
    )


def parse_fields_variant(value: Column) -> Column:
    """Decode a message into ``map<string, variant>`` keeping every top-level field.

    Used for schema-drift reports: repeated names stay as repeated entries in
    arrival order, and ``schema_of_variant`` tells strings from other types.
    Null when the text is not exactly one JSON object.
    """
    parsed = F.from_json(value, "map<string,variant>", JSON_OPTIONS)
    wrapped_ok = parse_message(value)["ok"]
    return F.when(wrapped_ok, parsed)
