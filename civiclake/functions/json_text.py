"""Strict JSON object parsing on top of ``from_json``.

``from_json`` coerces the number 5 to the string "5" and ignores trailing content after the first value. The payload
is preprocessed in two ways to prevent this. First, every string is prefixed with a space so that strings can be
distinguished from other types after parsing. Second, the payload is wrapped in an array and followed by a sentinel,
which is the second element only if the payload is exactly one complete value. The sentinel's key has no prefix, so
it can't collide with a payload key.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_PREFIX = " "
_END_SENTINEL = "end"

# Once escaped backslashes and quotes are rewritten as Unicode escapes, every remaining quote is a string delimiter.
# The added space is the prefix after an opening quote and insignificant whitespace after a closing one.
_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', f'"{_STRING_PREFIX}'))

# An uppercase I outside a string literal can only be part of an Infinity token.
_BARE_INFINITY_PATTERN = r'(?s)\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'

# The default parser limits reject long numbers, long strings and deep nesting, all of which are valid JSON.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}


def encode_object(names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"})


def _parse(payload: Column, element_type: DataType) -> Column:
    """Return a single-element array containing the parsed object, or a null element if the payload is malformed."""
    # Some producers write missing values as NaN. Spark's option to allow NaN also allows Infinity, so reject that here.
    prefixed = F.when(
        ~(payload.contains("I") & payload.rlike(_BARE_INFINITY_PATTERN)), payload
    )
    for old, new in _REPLACEMENTS:
        prefixed = F.replace(prefixed, F.lit(old), F.lit(new))
    wrapped = F.concat(
        F.lit('{"values":['), prefixed, F.lit(f',{{"{_END_SENTINEL}":0}}]}}')
    )
    # Spark may keep parsing after an error and report it only in the corrupt record column.
    schema = (
        StructType().add("values", ArrayType(element_type)).add("error", StringType())
    )
    parsed = F.from_json(wrapped, schema, _PARSER_OPTIONS)

    def extract_if_valid(result: Column) -> Column:
        has_sentinel = F.get(result["values"], 1)[_END_SENTINEL].isNotNull()
        return F.when(result["error"].isNull() & has_sentinel, result["values"][0])

    return F.transform(F.array(parsed), extract_if_valid)


def parse_members(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named members. Explode the result and read it with `string_member`. Malformed payloads yield null."""
    prefixed_names = [_STRING_PREFIX + name for name in names]
    return _parse(
        payload,
        StructType(
            [
                StructField(member, StringType())
                for member in (*prefixed_names, _END_SENTINEL)
            ]
        ),
    )


def string_member(parsed: Column, name: str) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    value = parsed[_STRING_PREFIX + name]
    return F.when(value.startswith(_STRING_PREFIX), _strip_prefix(value))


def parse_all_members(payload: Column) -> Column:
    """Parse all members. Explode the result and read it with `member_types`. Malformed payloads yield null."""
    return _parse(payload, MapType(StringType(), StringType()))


def member_types(parsed: Column) -> Column:
    """Return an object's members as ``array<struct<member, json_type>>``, keeping the last of any duplicate keys."""
    names = F.map_keys(parsed)
    distinct_names = F.array_distinct(names)
    entries = F.map_entries(parsed)
    deduplicated_entries = F.transform(
        distinct_names,
        lambda name: F.element_at(
            F.filter(entries, lambda entry: entry["key"] == name), -1
        ),
    )
    return F.transform(
        F.when(F.size(distinct_names) == F.size(names), entries).otherwise(
            deduplicated_entries
        ),
        lambda entry: F.struct(
            _strip_prefix(entry["key"]).alias("member"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _strip_prefix(value: Column) -> Column:
    return F.substr(value, F.lit(len(_STRING_PREFIX) + 1))


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
