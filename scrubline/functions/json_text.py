"""Strict parsing of JSON objects stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, regexp_replace, transform_values, when

from scrubline.functions.text import quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# The parser would convert numbers to doubles and lose precision. To avoid this, each number is wrapped in a string
# delimited by two Unicode noncharacters (reserved for internal use) and unwrapped after parsing.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_HINT_PATTERN = r":\s*+[-0-9\[]"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)
_WRAP_NUMBER_REPLACEMENT = '$1"\ufdd0$2\ufdd1"'
_WRAPPED_NUMBER_PATTERN = f'"?\ufdd0({_NUMBER_PATTERN})\ufdd1"?'


def parse_with_sentinel(json_col: str) -> Column:
    """Parse ``json_col`` as the first element of an array whose second element is a sentinel.

    Spark stops parsing after the first JSON value and ignores trailing text. The sentinel, a hash of the input,
    is only reached when there is no trailing text. Pass the result to :func:`extract_json_object`.
    """
    wrapped = f"regexp_replace({json_col}, {quoted(_NEXT_NUMBER_PATTERN)}, {quoted(_WRAP_NUMBER_REPLACEMENT)})"
    prepared = (
        f"IF({json_col} RLIKE {quoted(_NUMBER_HINT_PATTERN)}, {wrapped}, {json_col})"
    )
    with_sentinel = (
        f"""concat('[', {prepared}, ',{{"seal":', xxhash64({json_col}), '}}]')"""
    )
    return expr(
        f"IF(startswith({json_col}, '{{'), from_json({with_sentinel}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS}), NULL)"
    )


def extract_json_object(parsed_col: str, json_col: str) -> Column:
    """Return the parsed object as a map, or null unless ``json_col`` contains exactly one JSON object."""
    is_valid = f"size({parsed_col}) = 2 AND get({parsed_col}, 1)['seal'] = CAST(xxhash64({json_col}) AS STRING)"
    members = get(parsed_col, 0)
    unwrapped = transform_values(
        members, lambda _, value: regexp_replace(value, _WRAPPED_NUMBER_PATTERN, "$1")
    )
    return when(
        expr(is_valid),
        when(col(json_col).rlike(_NUMBER_HINT_PATTERN), unwrapped).otherwise(members),
    )


def member(map_col: str, key: str, default: str) -> Column:
    """Return the last value for ``key``, or ``default`` if it is missing or the map is null. JSON null stays null."""
    reverse_index = f"int(array_position(reverse(map_keys({map_col})), {quoted(key)}))"
    return expr(
        f"IF({reverse_index} > 0, element_at(map_values({map_col}), -{reverse_index}), {quoted(default)})"
    )
