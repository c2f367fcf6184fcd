"""Strict JSON parsing. Invalid input returns null or false and never fails a job."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRICT_JSON_OPTIONS = "fault"
# Identifies the wrapper added around the input. Randomly generated per process so that no message can spoof it.
_SENTINEL_FIELD = f"seal{secrets.token_hex(12)}"

# Maps schema field names to the names used in the messages, where they differ.
Spellings = Mapping[str, str]


def parse_json(text: Column, schema: StructType | str) -> Column:
    """Parse ``text`` using ``schema``. Fields with a type mismatch become null; other fields are preserved."""
    schema = _as_struct(schema)
    return once(
        F.from_json(text, _to_variant_schema(schema, {}), _STANDARD_JSON),
        lambda loose: tightened(loose, schema),
    )


def parse_object(text: Column, schema: StructType | str) -> Column:
    """Like :func:`parse_json`, but return null unless ``text`` is exactly one well-formed JSON object."""
    schema = _as_struct(schema)
    return once(
        parse_variant_object(text, schema), lambda loose: tightened(loose, schema)
    )


def parse_variant_object(
    text: Column, schema: StructType, spellings: Spellings | None = None
) -> Column:
    """Parse a JSON object, leaving string and decimal fields as variants. The first step of :func:`parse_object`.

    Without variants, Spark would coerce any value to a string and read ``"1,2"`` as the decimal 12. Valid input is
    parsed once. Only input that fails strict parsing is reparsed, to distinguish syntax errors from type mismatches.
    """
    source_schema = _with_sentinel_field(_to_variant_schema(schema, spellings or {}))
    fallback = F.when(
        is_json_object(text), F.from_json(text, source_schema, _STANDARD_JSON)
    )
    loose = once(
        F.coalesce(_parse_strict_object(text, source_schema), fallback),
        lambda row: row.dropFields(_SENTINEL_FIELD),
    )
    return loose.cast(_to_variant_schema(schema, {})) if spellings else loose


def tightened(loose: Column, schema: StructType) -> Column:
    """Cast the variant fields of ``loose`` to their types in ``schema``. The second step of :func:`parse_object`.

    When applied to a column, this adds no cost for fields that the query does not use.
    """
    result = loose
    for field in schema:
        if _to_variant_schema(field.dataType, {}) != field.dataType:
            cast_field = tightened if isinstance(field.dataType, StructType) else fitted
            result = result.withField(
                f"`{field.name}`", cast_field(loose[field.name], field.dataType)
            )
    return result


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object. Never null."""
    return _parse_strict_object(text, _with_sentinel_field(StructType())).isNotNull()


def member_names(text: Column, field_name: str) -> Column:
    """Return the distinct keys of the object in the top-level field ``field_name``, or null if there is no object."""
    return F.array_distinct(
        F.map_keys(parse_object(text, f"`{field_name}` map<string,string>")[field_name])
    )


def first_integer(text: Column) -> Column:
    """Return the first element of a JSON array if it is a quoted or unquoted integer, otherwise null."""
    elements = _parse_strict_value(
        text,
        ArrayType(StringType()),
        f'["{_SENTINEL_FIELD}"]',
        lambda last: F.get(last, 0) == _SENTINEL_FIELD,
    )
    return F.regexp_extract(F.get(elements, 0), r"\A[+-]?[0-9]+\z", 0).try_cast(
        "bigint"
    )


def fitted(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, or return null on a type mismatch. Never coerces between numbers and strings."""
    variant_type = F.schema_of_variant(variant)
    if isinstance(data_type, IntegralType):
        is_compatible = variant_type == "BIGINT"
    elif isinstance(data_type, NumericType):
        is_compatible = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    else:
        is_compatible = variant_type == (
            "BOOLEAN" if isinstance(data_type, BooleanType) else "STRING"
        )
    return F.when(is_compatible, variant.try_cast(data_type))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_variant_schema(data_type: DataType, spellings: Spellings) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    spellings.get(field.name, field.name),
                    _to_variant_schema(field.dataType, spellings),
                )
                for field in data_type
            ]
        )
    return (
        VariantType() if isinstance(data_type, StringType | DecimalType) else data_type
    )


def _with_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_FIELD, BooleanType())])


def _parse_strict_object(text: Column, schema_with_sentinel: StructType) -> Column:
    return _parse_strict_value(
        text,
        schema_with_sentinel,
        f'{{"{_SENTINEL_FIELD}":true}}',
        lambda last: last[_SENTINEL_FIELD],
    )


def _parse_strict_value(
    text: Column,
    value_type: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse a single JSON value, returning null on malformed input, any type mismatch or trailing content.

    Spark stops at the end of the first value, so the input is wrapped in an array that ends with ``sentinel``.
    """
    schema = (
        StructType()
        .add(_SENTINEL_FIELD, ArrayType(value_type))
        .add(_STRICT_JSON_OPTIONS, StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['), text, F.lit(f",{sentinel}]}}")
    )
    parsed = F.from_json(
        wrapped,
        schema,
        {**_STANDARD_JSON, "columnNameOfCorruptRecord": _STRICT_JSON_OPTIONS},
    )
    return once(
        parsed,
        lambda row: F.when(
            row[_STRICT_JSON_OPTIONS].isNull()
            & is_sentinel(F.get(row[_SENTINEL_FIELD], 1)),
            row[_SENTINEL_FIELD][0],
        ),
    )
