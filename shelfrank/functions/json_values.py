"""Strict JSON parsing, type detection and schema validation, without type coercion.

Spark's JSON reader coerces numbers to strings and ignores trailing content after the first value. These
expressions use variants instead, which preserve each value's original type.
"""

from collections.abc import Callable
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    forall,
    lit,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Maps the three-letter prefix of a Spark variant type name to its JSON type.
_JSON_TYPES = {
    "ARR": "array",
    "BIG": "integer",
    "BOO": "boolean",
    "DEC": "float",
    "DOU": "float",
    "OBJ": "object",
    "STR": "string",
    "VOI": "null",
}

_ACCEPTED_JSON_TYPES = {
    BooleanType: ["boolean"],
    DoubleType: ["float", "integer"],
    LongType: ["integer"],
    StringType: ["string"],
}


def parse_json_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one JSON object.

    The parser stops after the first complete value, so the line is wrapped in an array with its own hash
    as a sentinel second element. Trailing text either invalidates the array or displaces the sentinel.
    """
    sentinel = xxhash64(line)
    wrapped = try_parse_json(
        concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", "variant"))

    return when(line.rlike(r"^\s*\{"), _evaluate_once(wrapped, unwrap_if_valid))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant.

    The result is ``string``, ``boolean``, ``integer``, ``float``, ``array``, ``object``, ``null`` or ``missing``.
    An integer is a number written without a fraction or exponent that fits in 64 bits.
    """
    type_names = create_map(*map(lit, chain.from_iterable(_JSON_TYPES.items())))
    return coalesce(
        try_element_at(type_names, _variant_type_prefix(value)), lit("missing")
    )


def members(json_value: Column) -> Column:
    """Cast a JSON object to a map of field names to variants. Returns null for any other value."""
    return json_value.try_cast(MapType(StringType(), VariantType()))


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check recursively whether a variant is missing, null or of the JSON type for ``data_type``.

    Fields that are not in the schema are ignored.
    """
    if isinstance(data_type, ArrayType):
        elements = value.try_cast(ArrayType(VariantType()))
        elements_conform = forall(
            elements, lambda element: conforms_to_type(element, data_type.elementType)
        )
        return coalesce(elements_conform, _is_null_or_type(value, []))
    if isinstance(data_type, StructType):
        schema_fields = value.try_cast(
            StructType([StructField(field.name, VariantType()) for field in data_type])
        )

        def all_fields_conform(fields: Column) -> Column:
            checks = (
                conforms_to_type(fields[field.name], field.dataType)
                for field in data_type
            )
            return when(fields.isNotNull(), reduce(and_, checks, lit(True)))

        return coalesce(
            _evaluate_once(schema_fields, all_fields_conform),
            _is_null_or_type(value, []),
        )
    if type(data_type) not in _ACCEPTED_JSON_TYPES:
        raise TypeError(f"JSON has no type for {data_type.simpleString()}")
    return _is_null_or_type(value, _ACCEPTED_JSON_TYPES[type(data_type)])


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct, returning null unless it is a single JSON object that conforms to ``schema``."""
    return _evaluate_once(
        parse_json_object(line),
        lambda value: when(conforms_to_type(value, schema), value.cast(schema)),
    )


def _variant_type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _is_null_or_type(value: Column, json_types: list[str]) -> Column:
    accepted_prefixes = [
        prefix for prefix, name in _JSON_TYPES.items() if name in (*json_types, "null")
    ]
    return coalesce(_variant_type_prefix(value).isin(accepted_prefixes), lit(True))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]
