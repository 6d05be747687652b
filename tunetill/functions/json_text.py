"""Parse the top-level members of a JSON object, preserving each value's JSON type.

With a string schema, ``from_json`` cannot distinguish ``"12"`` from ``12``, normalizes ``1.50`` to
``1.5`` and ignores content after the first object. To avoid this, every string and number is
rewritten as a tagged string before parsing, and the line is parsed as the first element of an array
that ends with an untagged sentinel object.

A *token* is a value produced by that parse: tagged text for a string or number, null for null, and
JSON text for anything else.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tunetill.schemas import STRING, build_schema

_STRING_TAG = "s"
_NUMBER_TAG = "#"
_END_MARKER = "end"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Resume at the previous match and skip string literals to find the next number that ends a value.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_tokens(line: Column, field_names: Sequence[str]) -> Column:
    """Return an array of the named fields' tokens, or null unless the line is a single object."""
    tagged_names = [_STRING_TAG + name for name in field_names]
    object_schema = build_schema(**dict.fromkeys([*tagged_names, _END_MARKER], STRING))
    return _parse_object(
        line, object_schema, lambda obj: F.array(*[obj[name] for name in tagged_names])
    )


def parse_json_members(line: Column) -> Column:
    """Return (key, value) tokens in source order, or null unless the line is a single object."""
    return _parse_object(line, MapType(STRING, STRING), F.map_entries)


def token_type(token: Column) -> Column:
    """Return a token's type name: null, string, object, array, boolean, integer or float."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_TAG), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(rf"\A{_NUMBER_TAG}-?[0-9]++\z"), "integer")
        .otherwise("float")
    )


def token_value(token: Column, data_type: DataType) -> Column:
    """Cast a token to ``data_type``, returning null if it is incompatible.

    Any token can be cast to string, as JSON text with its original number formatting. Only numbers
    can be cast to double, and only 64-bit integer literals to bigint.
    """
    is_number = token.startswith(_NUMBER_TAG)
    untagged = F.substr(token, F.lit(2))
    if data_type != STRING:
        return F.when(is_number, untagged.try_cast(data_type))
    # Strip tags inside objects and arrays, unquoting numbers and leaving strings quoted.
    tagged_literal_pattern = (
        f'"(?:{_NUMBER_TAG}([^"]*+)"|{_STRING_TAG}{_STRING_BODY_PATTERN}("))'
    )
    untagged_json = F.regexp_replace(token, tagged_literal_pattern, "$1$3$2$3")
    return F.when(is_number | token.startswith(_STRING_TAG), untagged).otherwise(
        untagged_json
    )


def _parse_object(
    line: Column, object_schema: DataType, extract: Callable[[Column], Column]
) -> Column:
    def extract_if_valid(parsed: Column) -> Column:
        obj = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)[_END_MARKER]
        # An invalid escape can still yield a partial result, so check the corrupt record column.
        return F.when(
            obj.isNotNull() & sentinel.isNotNull() & parsed["damage"].isNull(),
            extract(obj),
        )

    tagged = F.regexp_replace(line, f'"{_STRING_BODY_PATTERN}"', f'"{_STRING_TAG}$1"')
    tagged = F.regexp_replace(tagged, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(f',{{"{_END_MARKER}":0}}]}}'))
    parse_expr = F.from_json(
        wrapped,
        build_schema(items=ArrayType(object_schema), damage=STRING),
        _STRICT_JSON_OPTIONS,
    )
    # Wrap the result in a one-element array so validation and extraction share a single parse.
    return F.transform(F.array(parse_expr), extract_if_valid)[0]
