"""Fallback JSON parser, with no size or depth limit, for the rare inputs Spark rejects or alters.

Spark's parser rejects very long strings, keys and numbers, deep nesting and duplicate keys, and
it replaces unpaired surrogates with ``?``. Python's built-in parser is recursive, so this one
tracks nesting with an explicit stack. Normalized output matches what ``json_text`` produces in
the JVM.
"""

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_WHITESPACE = r"[ \t\n\r]*+"
_VALUE = re.compile(
    rf"{_WHITESPACE}(?:({_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}})|([\[{{]))"
)
_KEY = re.compile(rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_AFTER_VALUE = re.compile(rf"{_WHITESPACE}([,\]}}]|\Z)")
_ESCAPED = re.compile(r'["\\\x00-\x1f\ud800-\udfff]')
_JSON_TYPE_BY_FIRST_CHAR = {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def _quote_string(content: str) -> str:
    def escape(match: re.Match) -> str:
        escaped = json.dumps(match[0])[1:-1]
        return escaped[:2] + escaped[2:].upper()

    return f'"{_ESCAPED.sub(escape, content)}"'


def _parse_leaf(token: str) -> str | list | dict:
    return json.loads(token) if token[0] in "[{" else token


def _normalize_scalar(value: str | list | dict) -> str | list | dict:
    """Normalize string escapes and strip trailing zeros from decimals of up to 38 characters."""
    if not isinstance(value, str):
        return value
    if value[0] == '"':
        return _quote_string(json.loads(value))
    if "." in value and re.fullmatch(r"-?[0-9.]{1,38}", value):
        value = value.rstrip("0").rstrip(".")
    return "0" if value == "-0" else value


def parse(text: str) -> str | list | dict | None:
    """Parse JSON into lists and dicts, keeping scalars as raw tokens. Return None if malformed."""
    root, pos = [], 0
    stack: list[list | dict] = [root]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            if not (key := _KEY.match(text, pos)):
                return None
            pos = key.end()
        if not (token := _VALUE.match(text, pos)):
            return None
        value = _parse_leaf(token[1] or {"[": "[]", "{": "{}"}[token[2]])
        pos = token.end()
        if isinstance(parent, dict):
            parent[json.loads(key[1])] = value
        else:
            parent.append(value)
        if token[2]:
            stack.append(value)
            continue

        while True:
            if not (delimiter := _AFTER_VALUE.match(text, pos)):
                return None
            pos = delimiter.end()
            if stack[-1] is root:
                return None if delimiter[1] else root[0]
            if delimiter[1] == ",":
                break
            if delimiter[1] != ("}" if isinstance(stack.pop(), dict) else "]"):
                return None


def _iter_container_parts(container: list | dict) -> Iterator:
    if isinstance(container, dict):
        keys = sorted(
            container, key=lambda key: key.encode("utf-16-be", "surrogatepass")
        )
        brackets = "{}"
        members = [(f"{_quote_string(key)}:", container[key]) for key in keys]
    else:
        brackets = "[]"
        members = [("", value) for value in container]
    yield brackets[0]
    for index, (prefix, value) in enumerate(members):
        yield from (f",{prefix}" if index else prefix, _normalize_scalar(value))
    yield brackets[1]


def normal_text(value: str | list | dict) -> str:
    """Serialize a parsed value as compact JSON with sorted keys."""
    fragments, stack = [], [_normalize_scalar(value)]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            fragments.append(part)
        else:
            stack += reversed(list(_iter_container_parts(part)))
    return "".join(fragments)


def _get_json_type(value: str | list | dict) -> str:
    if isinstance(value, str):
        return _JSON_TYPE_BY_FIRST_CHAR.get(value[0], "number")
    return "object" if isinstance(value, dict) else "array"


def _escape_surrogates(content: str) -> str:
    """Escape unpaired surrogates, which UTF-8 cannot encode, so that they remain distinct."""
    return content.encode(errors="backslashreplace").decode()


def _column(text: Column, to_record, return_type: pa.StructType) -> Column:
    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        values = (text and parse(text) for text in texts.to_pylist())
        return pa.array(
            [None if v in (None, "") else to_record(v) for v in values], return_type
        )

    return arrow_udf(parse_batch, from_arrow_type(return_type))(text)


def parse_document_exact(text: Column) -> Column:
    """Parse JSON into a struct with its normalized text (``normal``) and type (``kind``).

    The struct also holds the top-level ``keys``, ``kinds`` and ``elements``, where applicable.
    """

    def to_record(value) -> dict:
        record = {"normal": normal_text(value), "kind": _get_json_type(value)}
        if isinstance(value, dict):
            record |= {
                "keys": [*map(_escape_surrogates, value)],
                "kinds": [*map(_get_json_type, value.values())],
            }
        elif isinstance(value, list):
            record |= {
                "kinds": [*map(_get_json_type, value)],
                "elements": [*map(normal_text, value)],
            }
        return record

    list_fields = dict.fromkeys(("keys", "kinds", "elements"), pa.list_(pa.string()))
    return _column(
        text,
        to_record,
        pa.struct({"normal": pa.string(), "kind": pa.string(), **list_fields}),
    )


def extract_fields_exact(
    text: Column, keys: Sequence[str], type_codes: dict[str, str]
) -> Column:
    """Extract ``keys`` from a JSON object into a struct of ``types`` and ``texts``.

    Strings are unquoted; other non-null values are returned as JSON text.
    """

    def to_text(value) -> str | None:
        if _get_json_type(value) == "string":
            return _escape_surrogates(json.loads(value))
        if _get_json_type(value) in ("array", "object"):
            return normal_text(value)
        return None if value == "null" else value

    def to_record(value) -> dict:
        members = {
            key: value[key] for key in keys if isinstance(value, dict) and key in value
        }
        return {
            "types": {
                key: type_codes[_get_json_type(member)]
                for key, member in members.items()
            },
            "texts": {key: to_text(member) for key, member in members.items()},
        }

    fields_type = pa.struct(dict.fromkeys(keys, pa.string()))
    return _column(
        text, to_record, pa.struct({"types": fields_type, "texts": fields_type})
    )
