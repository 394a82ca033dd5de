"""Strict, lossless parsing of the JSON returned by contract reads.

Spark's JSON functions preserve every digit of a 256-bit integer, but they do not distinguish
``"12"`` from ``12`` and ignore text after the first value. :func:`parse_array` handles both cases.
It prefixes every string value with a marker to preserve its JSON type, and appends an unmarked
sentinel element that is parsed only if the input is exactly one array.
"""

from yieldloom.functions.literals import quote

_STRING_MARKER = "s"
_LEADING_MARKER_PATTERN = quote(rf"\A{_STRING_MARKER}")
_STRING_PATTERN = quote(r'"((?:[^"\\]++|\\.)*+)"')
_MARKED_STRING_REPLACEMENT = quote(f'"{_STRING_MARKER}$1"')
_UNSIGNED_INTEGER_PATTERN = quote(r"\A[ \t\r\n]*(0|[1-9][0-9]{0,37})[ \t\r\n]*\z")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_array(text: str) -> str:
    """The marked items of a JSON array as ``array<string>``; null for any other text."""
    marked = f"regexp_replace({text}, {_STRING_PATTERN}, {_MARKED_STRING_REPLACEMENT})"
    with_sentinel = f"""concat('[', {marked}, ',["end"]]')"""
    parsed = (
        f"from_json({with_sentinel}, 'array<array<string>>', {_STRICT_JSON_OPTIONS})"
    )
    is_single_array = "parts -> size(parts) = 2 AND get(parts, 1) = array('end')"
    return f"get(get(filter(array({parsed}), {is_single_array}), 0), 0)"


def nested_array(item: str) -> str:
    """Parse an element returned by :func:`parse_array` as a nested array; null if it is not one."""
    return f"from_json({item}, 'array<string>')"


def item_at(items: str, position: tuple[int, ...]) -> str:
    """Return the value at a nested, zero-based position, or null if it is out of bounds."""
    item = f"get({items}, {position[0]})"
    path = "".join(f"[{index}]" for index in position[1:])
    return f"get_json_object({item}, '${path}')" if path else item


def validated_value(item: str, sql_type: str) -> str:
    """Return ``item`` as a string if it is valid for ``sql_type``, otherwise null.

    String columns require a JSON string. Other types require a non-negative JSON integer in range.
    """
    if sql_type == "string":
        return f"get(split({item}, {_LEADING_MARKER_PATTERN}, 2), 1)"
    digits = f"regexp_extract({item}, {_UNSIGNED_INTEGER_PATTERN}, 1)"
    return f"string(try_cast({digits} AS {sql_type}))"
