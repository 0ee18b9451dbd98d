"""Strict JSON parsing with no loss of numeric precision, built on Spark's variant type.

This module works around three limitations of Spark's parser that matter for financial data:

* it stops after the first value and ignores trailing content;
* it parses numbers with an exponent, or with more than 38 digits, as doubles;
* it rejects or alters some valid JSON. Only those inputs, and malformed ones, fall back to
  ``exact_json``, so a document's validity never depends on its size or nesting depth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from marketlake.functions.exact_json import parse_document_exact, extract_fields_exact

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SHORT_DECIMAL = r"-?[\d.]{1,38}+(?![\d.eE])"
_STRING_OR_NUMBER = rf'"({_STRING_CONTENT})"|({_NUMBER})'
# Group 1 is the text since the previous match; group 2 is a number that would parse as a double.
_NEXT_LOSSY_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"|{_SHORT_DECIMAL})*+)({_NUMBER})(?=\s*+(?:[,\]}}]|\z))'
# Prefix for numbers passed through the parser as strings. Unicode reserves both noncharacters for
# internal use; any input that does contain the first one uses the fallback parser instead.
_NUMBER_SENTINEL = "\ufdd0number\ufdd1"
# Matches a Unicode escape for the sentinel's first character or for an unpaired surrogate.
_UNSAFE_ESCAPE = r"(?i)\\u(?:fdd0|d[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\u)d[c-f])"

# Maps each JSON type to the prefixes of the SQL types reported by schema_of_variant.
_JSON_TYPE_CODES = {
    "string": ("STR",),
    "number": ("BIG", "DEC", "DOU"),
    "null": ("VOI",),
    "boolean": ("BOO",),
    "array": ("ARR",),
    "object": ("OBJ",),
}


def _text_for_fallback_parser(text: Column, parsed_col: str) -> Column:
    """Return ``text`` if Spark's parser rejected it or may have altered a string, else NULL."""
    masked_text = replace(text, lit("\\\\"), lit(" "))
    has_unsafe_chars = text.contains(_NUMBER_SENTINEL[0]) | (
        text.contains("\\u") & masked_text.rlike(_UNSAFE_ESCAPE)
    )
    return when(isnull(parsed_col) | has_unsafe_chars, make_valid_utf8(text))


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _sealed(text: Column) -> Column:
    """Parse ``[text, checksum]`` so that trailing content can be detected.

    The checksum is the second element only if ``text`` is a single JSON value.
    """
    return try_parse_json(concat(lit("["), text, lit(","), _checksum(text), lit("]")))


def _unwrap_variant(wrapped_col: str, text: Column, target_type: str) -> Column:
    checksum_matches = to_json(
        try_variant_get(wrapped_col, "$[1]", "variant")
    ) == _checksum(text)
    return when(checksum_matches, try_variant_get(wrapped_col, "$[0]", target_type))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters do not re-evaluate it.

    When pushing a predicate through a projection, the optimizer inlines the projected expression
    once per reference. It cannot push the predicate through a generator.
    """
    return explode(array(value))


def _type_code(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _get_json_type(value: Column) -> Column:
    pairs = [
        (code, json_type)
        for json_type, codes in _JSON_TYPE_CODES.items()
        for code in codes
    ]
    json_type = create_map(*[lit(item) for pair in pairs for item in pair])[
        _type_code(value)
    ]

    def restore_number_type(parsed_type: Column) -> Column:
        has_sentinel = (parsed_type == "string") & value.cast("string").startswith(
            _NUMBER_SENTINEL
        )
        return when(has_sentinel, "number").otherwise(parsed_type)

    return transform(array(json_type), restore_number_type)[0]


def _to_normalized_json(value: Column) -> Column:
    return regexp_replace(to_json(value), f'"{_NUMBER_SENTINEL}([^"]*)"', "$1")


def with_parsed_document(df: DataFrame, json_col: str, *field_names: str) -> DataFrame:
    """Parse ``json_col`` once and add a ``document`` struct with the requested ``field_names``.

    ``kind`` is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``. ``normal``
    is compact JSON with sorted keys, full precision and normalized escapes; duplicate keys keep
    their last value. Objects have ``keys`` and value types in ``kinds``. Arrays have ``kinds`` and
    ``elements`` as normalized JSON. All fields are NULL for malformed input.
    """
    value, fallback = col("_value"), col("_exact")
    members = try_variant_get(value, "$", "map<string,variant>")
    elements = try_variant_get(value, "$", "array<variant>")
    field_exprs = {
        "kind": _get_json_type(value),
        "normal": _to_normalized_json(value),
        "keys": map_keys(members),
        "kinds": transform(coalesce(elements, map_values(members)), _get_json_type),
        "elements": transform(elements, _to_normalized_json),
    }
    fields = [
        when(fallback.isNull(), field_exprs[name]).otherwise(fallback[name]).alias(name)
        for name in field_names
    ]
    return (
        df.withColumn(
            "_shielded",
            regexp_replace(json_col, _NEXT_LOSSY_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"'),
        )
        .withColumn("_sealed", _sealed(col("_shielded")))
        .withColumn("_value", _unwrap_variant("_sealed", col("_shielded"), "variant"))
        .withColumn(
            "_refused",
            with_pushdown_barrier(_text_for_fallback_parser(col(json_col), "_value")),
        )
        .withColumn("_exact", parse_document_exact(col("_refused")))
        .withColumn("document", struct(*fields))
        .withColumn("document", with_pushdown_barrier(col("document")))
        .drop("_shielded", "_sealed", "_value", "_refused", "_exact")
    )


@cache
def _build_field_projections(
    strings: tuple[str, ...], numbers: tuple[str, ...]
) -> dict[str, Column]:
    """Build ordered projections, each small enough for the JVM to compile its generated code."""
    keys = strings + numbers
    payload, values, types, texts = map(col, ("payload", "_values", "_types", "_texts"))

    def build_struct_ddl(field_type: str) -> str:
        return "struct<" + ",".join(f"`{key}`:{field_type}" for key in keys) + ">"

    def build_struct(field_fn: Callable[[str], Column]) -> Column:
        return struct(*[field_fn(key).alias(key) for key in keys])

    def extract_text(key: str) -> Column:
        string_value = values[key].cast("string")
        if key in strings:
            return string_value
        # For numbers, to_json is several times faster than casting to string.
        return when(
            types[key].isin(*_JSON_TYPE_CODES["number"]), to_json(values[key])
        ).otherwise(string_value)

    # Reparse the few rows containing a number that would not round-trip, quoting every number to
    # preserve its original text.
    needs_reparse = lit(False)
    for key in strings:
        needs_reparse |= types[key].isin("DEC", "DOU")
    for key in numbers:
        needs_reparse |= (types[key] == "DOU") | (
            (types[key] == "DEC") & ~texts[key].contains(".")
        )
    reparsed = try_parse_json(regexp_replace(payload, _STRING_OR_NUMBER, '"$1$2"'))
    raw_texts = col("_written")
    exact_texts = build_struct(
        lambda key: when(types[key].isin("DEC", "DOU"), raw_texts[key]).otherwise(
            texts[key]
        )
    )
    return {
        "_sealed": _sealed(payload),
        "_values": _unwrap_variant("_sealed", payload, build_struct_ddl("variant")),
        "_types": build_struct(lambda key: _type_code(values[key])),
        "_texts": build_struct(extract_text),
        "_written": when(
            needs_reparse, try_variant_get(reparsed, "$", build_struct_ddl("string"))
        ),
        "_read": with_pushdown_barrier(
            struct(
                types.alias("types"),
                when(raw_texts.isNull(), texts).otherwise(exact_texts).alias("texts"),
                _text_for_fallback_parser(payload, "_sealed").alias("refused"),
            )
        ),
    }


def with_payload_fields(
    df: DataFrame, strings: tuple[str, ...] = (), numbers: tuple[str, ...] = ()
) -> DataFrame:
    """Parse ``payload`` once and add a ``fields`` struct with the given top-level keys.

    ``strings`` and ``numbers`` list the keys by expected type, but any JSON type is accepted; use
    ``field_has_type`` and ``field_text`` to inspect a field. A payload that is NULL, malformed or
    not an object has no fields.
    """
    projections = _build_field_projections(strings, numbers)
    for name, value in projections.items():
        df = df.withColumn(name, value)
    type_codes = {json_type: codes[0] for json_type, codes in _JSON_TYPE_CODES.items()}
    fallback = extract_fields_exact(col("_read.refused"), strings + numbers, type_codes)
    fields = coalesce("_exact", col("_read").dropFields("refused"))
    df = (
        df.withColumn("_exact", fallback)
        .withColumn("fields", fields)
        .drop(*projections, "_exact")
    )
    return df.withColumn("fields", with_pushdown_barrier(col("fields")))


def field_has_type(key: str, *json_types: str) -> Column:
    """Return whether a field's type is one of ``json_types``, or NULL if the key is missing."""
    return col("fields.types")[key].isin(
        [code for json_type in json_types for code in _JSON_TYPE_CODES[json_type]]
    )


def field_text(key: str) -> Column:
    """Return a field as text (unquoted for strings, JSON otherwise), or NULL if missing or null."""
    return col("fields.texts")[key]


def string_field(key: str) -> Column:
    """Return a field's value if it is a JSON string, otherwise NULL."""
    return when(field_has_type(key, "string"), field_text(key))


def is_quoted_number(key: str) -> Column:
    """Return whether a field is a string consisting entirely of a valid JSON number."""
    return string_field(key).rlike(rf"\A{_NUMBER}\z")


def unquote_numbers(keys: Iterable[str]) -> Column:
    """Return ``fields`` with any numeric strings among ``keys`` coerced to numbers."""
    fields = col("fields")
    for key in keys:
        type_code = when(is_quoted_number(key), "DEC").otherwise(
            col("fields.types")[key]
        )
        fields = fields.withField(f"types.`{key}`", type_code)
    return fields
