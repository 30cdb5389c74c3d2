"""Parse JSON lines, and encode and decode topic messages."""

from __future__ import annotations

from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from tickermood.functions.expressions import bind

MESSAGE_SCHEMA = "created_at string, text string"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# The field name is random so that input cannot collide with it, accidentally or deliberately.
_END_SENTINEL = f"end_{token_hex(8)}"


def parse_json_object(line: Column, schema: str) -> Column:
    """Parse ``line`` with ``schema``, returning null unless it is exactly one valid JSON object.

    A field with a type mismatch is null, except that string fields accept any value as JSON text.

    On its own, ``from_json`` ignores trailing content and returns partial results for truncated objects.
    The line is therefore wrapped in a two-element array whose second element, a sentinel, is only reached
    after a complete object. The parser reports type mismatches and syntax errors within a field the same
    way, so the few affected lines are reparsed without the schema's fields to distinguish the two.
    """
    # Parse errors cost far more than successful parses, and checking the last character catches most malformed lines.
    has_valid_ending = reduce(or_, map(line.endswith, "} \t\r\n"))
    wrapped_json = when(
        has_valid_ending,
        concat(lit('{"_pair":['), line, lit(f',{{"{_END_SENTINEL}":true}}]}}')),
    )

    def parse(element_schema: str) -> Column:
        return from_json(
            wrapped_json,
            f"_pair array<struct<{element_schema}>>, _error string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_if_complete(parsed: Column) -> Column:
        is_well_formed = (
            parsed["_error"].isNull()
            | parse(f"{_END_SENTINEL} boolean")["_error"].isNull()
        )
        return when(
            get(parsed["_pair"], 1)[_END_SENTINEL] & is_well_formed,
            parsed["_pair"][0].dropFields(_END_SENTINEL),
        )

    return bind(parse(f"{schema}, {_END_SENTINEL} boolean"), extract_if_complete)


def encode_message(created_at: Column, text: Column) -> Column:
    """Encode a post as a single-line UTF-8 JSON message, omitting null fields."""
    post = struct(created_at.alias("created_at"), text.alias("text"))
    return to_json(post, {"ignoreNullFields": "true"}).cast("binary")


def decode_message_text(value: Column) -> Column:
    """Decode a message as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(value.cast("string"))
