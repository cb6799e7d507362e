"""The message codec: a feed line travels through the log as one JSON string
literal in ASCII bytes.  Both directions are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_JSON = {"writeNonAsciiCharacterAsCodePoint": "true"}


def encode_json_string(line: Column) -> Column:
    """Encode text as an ASCII JSON string literal, as bytes.

    Non-ASCII characters become ``\\uXXXX`` escapes, astral characters a
    surrogate pair.  The text is wrapped in a one-element array so the JSON
    writer quotes and escapes it, and the brackets are then cut off.
    """
    as_array = F.to_json(F.array(line), _ASCII_JSON)
    literal = F.substring(as_array, F.lit(2), F.length(as_array) - F.lit(2))
    return F.when(line.isNotNull(), literal.cast("binary"))


def end_mark(text: Column) -> Column:
    """A mark put behind a JSON text to see that the text is one whole value.

    It is a hash of that text, so no text can hold its own mark and pass off
    what follows a value as the end of the input.
    """
    return F.xxhash64(text).cast("string")


def parse_json_string(value: Column) -> Column:
    """Parse bytes that should be one JSON string; read the result with :func:`sole_string`.

    The value is read as the first element of an array that the mark closes.
    """
    text = value.cast("string")
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), end_mark(text), F.lit('"]')), "array<string>")


def sole_string(parsed: Column, value: Column) -> Column:
    """The text that :func:`parse_json_string` read, or null unless ``value`` is
    one JSON string with nothing but white space around it."""
    text = value.cast("string")
    alone = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == end_mark(text))
    return F.when(F.ltrim(text).startswith('"') & alone, F.get(parsed, F.lit(0)))


def decode_json_string(value: Column) -> Column:
    """Decode bytes holding exactly one JSON string literal back to its text.

    Gives null when the bytes are anything else: a number, an object, two
    strings, an unterminated string, or JSON null.
    """
    return sole_string(parse_json_string(value), value)


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse text that should be one JSON object; read the result with :func:`sole_object`.

    ``fields`` is a DDL list of the fields to read.  A field of another type
    than asked for becomes null; ``variant`` fields keep their JSON type.
    """
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":"'), end_mark(text), F.lit('"}]'))
    return F.from_json(framed, f"array<struct<{fields}, _end: string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def sole_object(parsed: Column, text: Column) -> Column:
    """The object that :func:`parse_json_object` read, or null unless ``text`` is
    one JSON object with nothing but white space around it."""
    alone = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["_end"] == end_mark(text))
    return F.when(alone, F.get(parsed, F.lit(0)))


def json_text(value: Column) -> Column:
    """The text of a ``variant`` that is a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(value, "$", "string"))


def json_array(text: Column) -> Column:
    """Text that is one JSON array as an array of variants; null for any other text."""
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(',["'), end_mark(text), F.lit('"]]')),
        "array<array<variant>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    mark = F.try_variant_get(F.get(F.get(parsed, F.lit(1)), F.lit(0)), "$", "string")
    return F.when((F.size(parsed) == 2) & (mark == end_mark(text)), F.get(parsed, F.lit(0)))
