"""Strict JSON parsing that accepts every valid document.

Spark's built-in parsers stop after the first value and ignore trailing content. To detect this, the input is
wrapped as the array ``[input, hash(input)]``: the hash is the second element only if nothing follows the value.

They also reject valid documents that are deeply nested or contain a very long string, key or number. Rejected
inputs fall back to ``json_scan``, whose result is authoritative. Only those inputs are sent to Python workers.

Each parse is wrapped in a generator expression, because a filter on a plain projection would evaluate it twice.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logrove.functions.json_scan import decode_member, parse_raw_members

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches numbers that lose precision in a variant: too long for a decimal, or too long or too large for a double.
_INEXACT_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?+(?=[0-9])(?:[0-9.]{38}|[0-9.]{16,}+[eE]|[0-9.]++[eE][-+]?+[0-9]{3})"
)

_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_FALLBACK_RESULT_TYPE = pa.struct(
    [
        ("is_object", pa.bool_()),
        ("size", pa.int32()),
        ("texts", _STRING_MAP_TYPE),
        ("types", _STRING_MAP_TYPE),
    ]
)
_TYPE_BY_FIRST_CHARACTER = {'"': "STRING", "n": "VOID", "{": "OBJECT"}


def with_json_fields(
    df: DataFrame, json_col: str, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, with ``is_json``, ``is_object`` and one field per key.

    Strings are returned verbatim and other values as compact JSON. This is about twice as fast as
    ``with_parsed_json``, but cannot distinguish ``1`` from ``"1"`` or a missing key from a null value.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, "_seal"))
    wrapped = F.expr(
        f"""concat('{{"pair":[', {json_col}, ',{{"_seal":"', xxhash64({json_col}), '"}}]}}')"""
    )
    parsed = F.from_json(
        wrapped,
        f"pair array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_sql = f"_parsed.corrupt IS NULL AND get(_parsed.pair, 1)._seal = string(xxhash64({json_col}))"
    result = F.struct(
        F.expr("_fields IS NOT NULL OR _reread IS NOT NULL AS is_json"),
        F.expr("_fields IS NOT NULL OR _reread.is_object <=> true AS is_object"),
        *(
            F.coalesce(F.col("_fields")[key], F.col("_reread.texts")[key]).alias(key)
            for key in keys
        ),
    )
    return (
        df.withColumn("_parsed", _evaluate_once(parsed))
        .withColumn(
            "_fields", F.expr(f"if({is_valid_sql}, get(_parsed.pair, 0), NULL)")
        )
        .withColumn(
            "_reread",
            _evaluate_once(
                _parse_with_fallback(F.when(F.isnull("_fields"), F.col(json_col)), keys)
            ),
        )
        .withColumn(output_col, result)
        .drop("_parsed", "_fields", "_reread")
    )


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, preserving types and precision. Read ``keys`` with the accessors below."""
    wrapped = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    is_exact = (
        F.try_variant_get("_sealed", "$[1]", "long") == F.xxhash64(json_col)
    ) & ~F.col(json_col).rlike(_INEXACT_NUMBER_PATTERN)
    return (
        df.withColumn("_sealed", _evaluate_once(wrapped))
        .withColumn(
            "_value",
            _evaluate_once(
                F.when(is_exact, F.try_variant_get("_sealed", "$[0]", "variant"))
            ),
        )
        .withColumn(
            "_reread",
            _evaluate_once(
                _parse_with_fallback(F.when(F.isnull("_value"), F.col(json_col)), keys)
            ),
        )
        .withColumn(
            output_col, F.expr("named_struct('value', _value, 'reread', _reread)")
        )
        .drop("_sealed", "_value", "_reread")
    )


def is_json(parsed_col: str) -> Column:
    """Return whether the input was exactly one JSON value."""
    return F.isnotnull(f"{parsed_col}.value") | F.isnotnull(f"{parsed_col}.reread")


def is_object(parsed_col: str) -> Column:
    """Return whether the input was a JSON object."""
    return _fallback_or_parsed(
        parsed_col,
        F.col(f"{parsed_col}.reread.is_object"),
        _get_variant_field(parsed_col, "$", "struct<>").isNotNull(),
    )


def member_text(parsed_col: str, key: str) -> Column:
    """Return an object member as a string: strings verbatim, null as null and other values as compact JSON."""
    return _fallback_or_parsed(
        parsed_col,
        F.col(f"{parsed_col}.reread.texts")[key],
        _get_variant_field(parsed_col, f"$.{key}", "string"),
    )


def member_type(parsed_col: str, key: str) -> Column:
    """Return a member's type name, e.g. ``STRING``, ``VOID`` (JSON null) or ``OBJECT...``. Null if the key is missing."""
    return _fallback_or_parsed(
        parsed_col,
        F.col(f"{parsed_col}.reread.types")[key],
        F.schema_of_variant(_get_variant_field(parsed_col, f"$.{key}", "variant")),
    )


def member_count(parsed_col: str) -> Column:
    """Return the number of distinct keys in an object."""
    return _fallback_or_parsed(
        parsed_col,
        F.col(f"{parsed_col}.reread.size"),
        F.size(_get_variant_field(parsed_col, "$", "map<string, variant>")),
    )


def _get_variant_field(parsed_col: str, path: str, data_type: str) -> Column:
    return F.try_variant_get(f"{parsed_col}.value", path, data_type)


def _fallback_or_parsed(
    parsed_col: str, fallback_value: Column, parsed_value: Column
) -> Column:
    return F.when(F.isnull(f"{parsed_col}.reread"), parsed_value).otherwise(
        fallback_value
    )


def _evaluate_once(value: Column) -> Column:
    return F.explode(F.array(value))


def _parse_with_fallback(json_text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` with the ``json_scan`` fallback parser. The result is null for null input or invalid JSON."""

    def parse_document(document: str) -> tuple | None:
        try:
            members = parse_raw_members(document)
        except ValueError:
            return None
        selected = [(key, raw) for key, raw in (members or {}).items() if key in keys]
        types = [
            (key, _TYPE_BY_FIRST_CHARACTER.get(raw[0], "OTHER"))
            for key, raw in selected
        ]
        return (
            members is not None,
            len(members or {}),
            [(key, decode_member(raw)) for key, raw in selected],
            types,
        )

    @F.arrow_udf(from_arrow_type(_FALLBACK_RESULT_TYPE))
    def reread_json(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if document is None else parse_document(document)
                for document in documents.to_numpy(False)
            ],
            _FALLBACK_RESULT_TYPE,
        )

    return reread_json(json_text)
