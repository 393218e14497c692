"""SQL expressions that parse semi-structured JSON without losing type information.

``from_json`` with string fields is Spark's way to read JSON with unreliable types, but it discards information
needed here: the string ``"[2]"`` and the array ``[2]`` become indistinguishable, ``12.50`` becomes ``12.5``, and
trailing text after the first value is ignored.

The ``parse_*`` functions therefore add type markers to these rare values before Spark parses the text. They return
*nodes*, strings that preserve the JSON type of their value:

====================  =============================================
``{...}``, ``[...]``  an object or an array
``true``, ``12``      a boolean or an integer
``~#12.50``           any other number, in its original format
``~=[2]``             a string that looks like one of the above
anything else         a string
NULL                  a missing value or JSON null
====================  =============================================

Read nodes with ``scalar``, ``members``, ``elements`` and ``to_json_text``; never write them to storage.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from secrets import token_hex

from ridelake.functions.sql_text import bind, identifier, literal

# JSON token patterns: a complete string literal and an unescaped quote.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_QUOTE = r'"(?<!\\")'
# Unquoted values that the parser preserves verbatim.
_PRESERVED_VALUE = r"(?:true|false|-?\d++)"
# Numbers that the parser reformats: those with a fraction or an exponent, and negative zero.
_REFORMATTED_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?+|[eE][+-]?\d++)|-0)"
)
_REFORMATTED_NUMBER_START = r"\s*+(?:-0|-?\d++[.eE])"
# The start of a string that could be mistaken for another type. Never matches after a closing quote.
_AMBIGUOUS_STRING = rf'[\[{{~]|\\u00[2-7]|{_PRESERVED_VALUE}"'

# Matches an ambiguous string after its opening quote, or a reformatted number after a field name, comma or bracket.
_NEEDS_MARKERS = literal(
    rf'[",\[](?:(?<=")(?:{_AMBIGUOUS_STRING}|\s*+:{_REFORMATTED_NUMBER_START})|(?<!"){_REFORMATTED_NUMBER_START})'
)
_AMBIGUOUS_STRING_START = literal(f"{_QUOTE}(?={_AMBIGUOUS_STRING})")
# Group 2 captures the number. Group 1 consumes preceding strings whole, so digits inside them are left unchanged.
_NEXT_REFORMATTED_NUMBER = literal(
    rf'\G((?:{_STRING}|[^"\d-]++|(?!{_REFORMATTED_NUMBER})[\d-]++)*+)({_REFORMATTED_NUMBER})(?!\s*:)'
)
# Matches either marker type; the two groups capture the text to keep when stripping it.
_MARKER = literal(f'{_QUOTE}~#([^"]++)"|({_QUOTE})~=')

# Matches parser output for an unmarked container or reformatted number, and strings indistinguishable from those.
_REWRITTEN = rf'[\[{{]|(?:{_REFORMATTED_NUMBER}|0|"-?Infinity")\z'

# Randomly generated so that input data cannot spoof it.
_SENTINEL = f"s{token_hex(12)}"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"


# Path to a string nested in a value. Each segment is 0 for an array element, or a field name.
SentinelPath = Sequence[int | str]


def _if_single_json_value(
    text: str,
    sql_type: str,
    sentinel_path: SentinelPath,
    build_result: Callable[[str], str],
) -> str:
    """Parse ``text`` as the first element of a two-element array whose second has the sentinel at ``sentinel_path``.

    Input that closes the array early leaves the sentinel outside it, and cannot reopen it without its random key.
    """
    sentinel_value = _SENTINEL
    sentinel_expr = f"get(parsed.{_SENTINEL}, 1)"
    for segment in reversed(sentinel_path):
        sentinel_value = [sentinel_value] if segment == 0 else {segment: sentinel_value}
    for segment in sentinel_path:
        sentinel_expr = (
            f"get({sentinel_expr}, 0)"
            if segment == 0
            else f"{sentinel_expr}[{literal(segment)}]"
        )

    envelope = f"""concat('{{"{_SENTINEL}":[', {text}, {literal(f",{json.dumps(sentinel_value)}]}}")})"""
    schema = literal(f"{_SENTINEL} ARRAY<{sql_type}>, misfit STRING")
    is_valid = f"parsed.misfit IS NULL AND array_size(parsed.{_SENTINEL}) = 2 AND {sentinel_expr} = '{_SENTINEL}'"
    parsed = f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})"
    return bind(
        "parsed",
        parsed,
        f"IF({is_valid}, {build_result(f'parsed.{_SENTINEL}[0]')}, NULL)",
    )


def parse_strict(
    text: str,
    sql_type: str,
    sentinel_path: SentinelPath,
    unless: Callable[[str], str] = lambda value: "false",
) -> str:
    """Parse ``text`` as ``sql_type``; NULL if it is not exactly one JSON value of that type or ``unless`` is true."""
    return _if_single_json_value(
        text,
        sql_type,
        sentinel_path,
        lambda value: f"IF({unless(value)}, NULL, {value})",
    )


def string_struct_type(field_names: Iterable[str]) -> str:
    """Return the DDL for a struct with a STRING field for each of ``field_names``."""
    return f"STRUCT<{', '.join(f'{identifier(name)}: STRING' for name in field_names)}>"


def is_valid_json(text: str) -> str:
    """Check that ``text`` is exactly one well-formed JSON value; never NULL. Objects are validated without copying."""
    object_check = _if_single_json_value(
        text, string_struct_type(["unused"]), ["unused"], lambda value: "true"
    )
    any_value_check = _if_single_json_value(text, "STRING", [], lambda value: "true")
    return (
        f"(IF(startswith({text}, '{{'), {object_check}, {any_value_check}) IS NOT NULL)"
    )


def may_be_no_string(parsed: str) -> str:
    """Check whether a string field parsed by ``from_json`` could have come from a non-string JSON value.

    Most names and timestamps are ruled out by their first or last character, which is much cheaper than the regex.
    """
    ambiguous_pattern = literal(rf"^(?:{_REWRITTEN}|{_PRESERVED_VALUE}\z)")
    is_capitalised = f"{parsed} >= 'A' AND {parsed} < '['"
    return f"(NOT ({is_capitalised} OR endswith({parsed}, 'Z')) AND {parsed} RLIKE {ambiguous_pattern})"


def _add_markers(text: str) -> str:
    """Add type markers to ambiguous strings and to numbers the parser would reformat; most documents have neither."""
    strings_marked = f"""regexp_replace({text}, {_AMBIGUOUS_STRING_START}, '"~=')"""
    fully_marked = (
        f"""regexp_replace({strings_marked}, {_NEXT_REFORMATTED_NUMBER}, '$1"~#$2"')"""
    )
    return f"IF({text} RLIKE {_NEEDS_MARKERS}, {fully_marked}, {text})"


def parse_object(text: str, field_names: Iterable[str]) -> str:
    """Parse the given fields into a struct of nodes; NULL unless ``text`` is a single JSON object."""
    field_names = list(field_names)
    return parse_strict(
        _add_markers(text), string_struct_type(field_names), field_names[:1]
    )


def parse_map(text: str) -> str:
    """Parse a single JSON object into a map of nodes, preserving order and duplicate keys; NULL for other input."""
    return parse_strict(_add_markers(text), "MAP<STRING, STRING>", ["any"])


def parse_array(text: str) -> str:
    """Parse a single JSON array into an array of nodes; NULL for other input."""
    return parse_strict(_add_markers(text), "ARRAY<STRING>", [0])


def members(node: str, field_names: Iterable[str]) -> str:
    """Extract the given fields of an object node as a struct of nodes; NULL for any other node."""
    return f"IF(startswith({node}, '{{'), from_json({node}, {literal(string_struct_type(field_names))}), NULL)"


def all_members(node: str) -> str:
    """Extract all fields of an object node as a map, like ``parse_map``; NULL for any other node."""
    return (
        f"IF(startswith({node}, '{{'), from_json({node}, 'MAP<STRING, STRING>'), NULL)"
    )


def elements(node: str) -> str:
    """Extract the elements of an array node as nodes; NULL for any other node."""
    return f"IF(startswith({node}, '['), from_json({node}, 'ARRAY<STRING>'), NULL)"


def array_length(node: str) -> str:
    """Count the elements of an array node; NULL for any other node."""
    return f"IF(startswith({node}, '['), bigint(json_array_length({node})), NULL)"


def _is_container(node: str) -> str:
    return f"(startswith({node}, '{{') OR startswith({node}, '['))"


def scalar(node: str) -> str:
    """Extract a string's value, or the original text of a number or boolean; NULL for objects and arrays."""
    return f"CASE WHEN startswith({node}, '~') THEN substr({node}, 3) WHEN NOT {_is_container(node)} THEN {node} END"


def string(node: str) -> str:
    """Extract the value of a string node; NULL for any other node."""
    non_string_pattern = literal(rf"^(?:~#|{_PRESERVED_VALUE}\z)")
    return f"IF({node} RLIKE {non_string_pattern}, NULL, {scalar(node)})"


def to_json_text(node: str) -> str:
    """Serialize a node as single-line JSON."""
    unmarked = (
        f"IF(contains({node}, '~'), regexp_replace({node}, {_MARKER}, '$1$2'), {node})"
    )
    quoted = f"""regexp_substr(to_json(array({string(node)})), '(?s)".*"')"""
    return f"IF({_is_container(node)}, {unmarked}, coalesce({quoted}, {scalar(node)}))"
