"""Column expressions for message payloads: strict base64, UTF-8 and JSON fields.

JSON is parsed once per record into a Variant, which keeps each value's JSON type.
Fields are then read by path: integers stay exact to every digit (a 19-digit card
number never passes through a double), numbers sent as strings are accepted, and a
field of the wrong JSON type reads as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard base64: alphabet characters, then at most two '=' of end padding.
# Patterns end in \z (the absolute end): $ would also accept a trailing newline.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_BAD_BASE64 = "bad_base64"
STATUS_BAD_UTF8 = "bad_utf8"


def is_strict_base64(data: Column) -> Column:
    """True when `data` is standard base64 with a length that is a multiple of 4."""
    return (F.length(data) % 4 == 0) & data.rlike(BASE64_TEXT)


def decode_status(data: Column) -> Column:
    """`empty`, `bad_base64`, `bad_utf8` or `ok` for a base64 payload."""
    decoded = F.try_to_binary(data, F.lit("base64"))
    return (
        F.when(data.isNull() | (data == ""), F.lit(STATUS_EMPTY))
        .when(~is_strict_base64(data) | decoded.isNull(), F.lit(STATUS_BAD_BASE64))
        .when(~F.is_valid_utf8(decoded.cast("string")), F.lit(STATUS_BAD_UTF8))
        .otherwise(F.lit(STATUS_OK))
    )


def decode_text(data: Column, status: Column) -> Column:
    """The decoded UTF-8 text of a base64 payload whose status is `ok`, else null."""
    return F.when(status == STATUS_OK, F.try_to_binary(data, F.lit("base64")).cast("string"))


def parse_json(text: Column) -> Column:
    """JSON text to a Variant; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def json_type(value: Column, path: str) -> Column:
    """The JSON type at `path` (`STRING`, `BIGINT`, `DECIMAL(..)`, `DOUBLE`, `OBJECT<..>`, `VOID`...)."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def json_string(value: Column, path: str) -> Column:
    """The string at `path`; null when absent, JSON null or not a string."""
    return F.when(json_type(value, path) == "STRING", F.try_variant_get(value, path, "string"))


def json_text(value: Column, path: str) -> Column:
    """The scalar at `path` as text: strings unchanged, numbers as written in digits."""
    return F.try_variant_get(value, path, "string")


def integer_from_text(text: Column, whole_decimals: bool = True) -> Column:
    """Exact 64-bit integer from number text; a number that is not whole gives null.

    Digit strings are cast directly, so no precision is lost. With `whole_decimals`,
    texts such as `7000001467.0` or `7.0E3` count when their value is whole.
    """
    exact = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if not whole_decimals:
        return exact
    dec = text.try_cast("decimal(38,9)")
    whole = F.when(text.rlike(NUMBER_TEXT) & (dec == F.floor(dec)), dec.try_cast("bigint"))
    return F.coalesce(exact, whole)


def json_integer(value: Column, path: str, whole_decimals: bool = True) -> Column:
    """Exact integer at `path` from a JSON number or numeric string, else null."""
    return integer_from_text(json_text(value, path), whole_decimals)


def json_double(value: Column, path: str) -> Column:
    """Double at `path` from a JSON number or numeric string, else null."""
    text = json_text(value, path)
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]


def is_json_number(value: Column, path: str) -> Column:
    """True when the value at `path` is a JSON number (not a string, boolean or null)."""
    kind = json_type(value, path)
    return kind.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | kind.startswith("DECIMAL")


def json_number(value: Column, path: str) -> Column:
    """Double at `path` when it is a JSON number; strings and other types give null."""
    return F.when(is_json_number(value, path), F.try_variant_get(value, path, "double"))


def json_whole_number(value: Column, path: str) -> Column:
    """Exact integer at `path` when it is a whole JSON number (`1`, `1.0`, `7000001467.0`), else null."""
    return F.when(is_json_number(value, path), json_integer(value, path))


def json_records(text: Column) -> Column:
    """Array of (pos, record) structs: one for a JSON object, one per element of an array of objects.

    Non-object elements, invalid JSON and other top-level values give no record.
    """
    value = parse_json(text)
    as_array = F.try_variant_get(value, "$", "array<variant>")
    elements = F.when(as_array.isNotNull(), as_array).otherwise(F.array(value))
    indexed = F.transform(elements, lambda e, i: F.struct(i.alias("pos"), e.alias("record")))
    return F.filter(indexed, lambda r: F.schema_of_variant(r["record"]).startswith("OBJECT"))


def json_object(text: Column) -> Column:
    """The text parsed into a Variant when it is a JSON object, else null.

    A text that starts with `{` and parses as JSON is an object, so one parse suffices.
    """
    return F.when(text.rlike(r"^\s*\{"), parse_json(text))


def with_parsed(
    df: DataFrame, text: Column, derive: Callable[[Column], dict[str, Column]] | None = None
) -> DataFrame:
    """Attach `_doc` (the text as a JSON object Variant) and columns derived from it.

    The parse and the derived columns are computed once per row inside a
    one-element generator. A later filter on a derived column (accepted,
    rejected, usable) cannot be pushed below the generator, so the optimizer
    never copies the parse into the filter condition and parses twice.
    """
    def fields(doc: Column) -> Column:
        cols = {"_doc": doc, **(derive(doc) if derive else {})}
        return F.struct(*[c.alias(name) for name, c in cols.items()])

    return df.select("*", F.inline(F.transform(F.array(json_object(text)), fields)))
