"""SQL expressions that parse a JSON array of objects into typed records using a declared schema.

Nearly all documents match the schema and take the fast path, a single pass of Spark's parser. Documents with unexpected
content, such as a quoted number or a non-object element, fall back to value-by-value parsing. The fallback is several
times slower, and produces the same records for any input that both paths can handle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from ridelake.functions import convert, json_sql

# Record field that stores the raw text of values that failed conversion, keyed by field name.
CORRUPT_RECORD_FIELD = "_rejected"


@dataclass(frozen=True)
class Kind:
    """A scalar field type: how to read it from a node, and when the parser's ``sql_type`` value needs the fallback."""

    sql_type: str = "STRING"
    text_of: Callable[[str], str] = json_sql.scalar
    conversion: Callable[[str], str] | None = None
    is_doubtful: Callable[[str], str] | None = None

    def from_text(self, text: str) -> str:
        return self.conversion(text) if self.conversion else text

    def from_node(self, node: str) -> str:
        return self.from_text(self.text_of(node))


INTEGER = Kind("BIGINT", conversion=convert.integer)
BOOLEAN = Kind("BOOLEAN", conversion=convert.boolean)
# Accepts any scalar and preserves its original text.
TEXT = Kind(is_doubtful=json_sql.may_be_no_string)
# Accepts only JSON strings.
QUOTED_TEXT = Kind(text_of=json_sql.string, is_doubtful=json_sql.may_be_no_string)
# Accepts any scalar, but may reformat numbers. Text starting with a sign, point or digit cannot be an object or array.
NUMBER_TEXT = Kind(
    is_doubtful=lambda parsed: f"NOT ({parsed} >= '+' AND {parsed} < ':')"
)

# Maps field names to their types. An array-of-objects field maps to the schema of its elements.
RecordSchema = Mapping[str, "Kind | Shape"]


def get_scalar_fields(schema: RecordSchema) -> dict[str, Kind]:
    """Return the scalar fields of ``schema``."""
    return {name: field for name, field in schema.items() if isinstance(field, Kind)}


def get_array_fields(schema: RecordSchema) -> dict[str, RecordSchema]:
    """Return the array-of-objects fields of ``schema``."""
    return {
        name: field for name, field in schema.items() if not isinstance(field, Kind)
    }


def parse_records(text: str, schema: RecordSchema) -> str:
    """Parse one record per element, with NULL fields for non-objects; NULL unless ``text`` is a single JSON array."""
    fast_path = json_sql.parse_strict(
        text,
        _array_type(schema),
        _get_sentinel_path(schema),
        unless=lambda records: _needs_fallback_parse(records, schema),
    )
    return f"coalesce({fast_path}, {_parse_from_nodes(json_sql.parse_array(text), schema)})"


def _get_converted_fields(schema: RecordSchema) -> list[str]:
    return [name for name, kind in get_scalar_fields(schema).items() if kind.conversion]


def _array_type(schema: RecordSchema) -> str:
    fields = {name: kind.sql_type for name, kind in get_scalar_fields(schema).items()}
    fields |= {
        name: _array_type(nested_schema)
        for name, nested_schema in get_array_fields(schema).items()
    }
    fields[CORRUPT_RECORD_FIELD] = json_sql.string_struct_type(
        _get_converted_fields(schema)
    )
    return f"ARRAY<STRUCT<{', '.join(map(': '.join, fields.items()))}>>"


def _get_sentinel_path(schema: RecordSchema) -> json_sql.SentinelPath:
    """Return the path to a string field in ``_array_type(schema)`` that can hold the sentinel."""
    name, field = next(iter(schema.items()))
    if not isinstance(field, Kind):
        return [0, name, *_get_sentinel_path(field)]
    return [0, CORRUPT_RECORD_FIELD, name] if field.conversion else [0, name]


def _needs_fallback_parse(records: str, schema: RecordSchema) -> str:
    conditions = [
        kind.is_doubtful(f"item.{name}")
        for name, kind in get_scalar_fields(schema).items()
        if kind.is_doubtful
    ]
    conditions += [
        _needs_fallback_parse(f"item.{name}", nested_schema)
        for name, nested_schema in get_array_fields(schema).items()
    ]
    return f"exists({records}, item -> {' OR '.join([*conditions, f'item.{CORRUPT_RECORD_FIELD} IS NOT NULL'])})"


def _parse_from_nodes(nodes: str, schema: RecordSchema) -> str:
    """Parse records in three steps: extract each element's field nodes, read their raw text, then cast it."""
    raw_values = {
        name: kind.text_of(f"item.{name}")
        for name, kind in get_scalar_fields(schema).items()
    }
    raw_values |= {
        name: _parse_from_nodes(json_sql.elements(f"item.{name}"), nested_schema)
        for name, nested_schema in get_array_fields(schema).items()
    }
    typed_values = {
        name: kind.from_text(f"item.{name}")
        for name, kind in get_scalar_fields(schema).items()
    }
    typed_values |= {name: f"item.{name}" for name in get_array_fields(schema)}
    typed_values[CORRUPT_RECORD_FIELD] = _struct_sql(
        {
            name: f"IF({typed_values[name]} IS NULL, item.{name}, NULL)"
            for name in _get_converted_fields(schema)
        }
    )
    for step in (
        json_sql.members("item", schema),
        _struct_sql(raw_values),
        _struct_sql(typed_values),
    ):
        nodes = f"transform({nodes}, item -> {step})"
    return nodes


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
