"""Strict parsing of JSON documents stored in a string column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    map_keys,
    posexplode,
    replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Document timestamps use the format yyyy-MM-dd HH:mm:ss.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _parse_strict_json(text: Column, schema: DataType) -> Column:
    """Parse JSON into a struct with the value in ``body`` and ``unparsed`` set on any syntax error."""
    envelope = StructType(
        [StructField("body", schema), StructField("unparsed", StringType())]
    )
    # Spark's parser ignores trailing content after the first value. No trailing content is valid in both
    # a single-element array and an object, so parsing with both wrappers rejects it.
    is_single = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return from_json(
        when(is_single, concat(lit('{"body":'), text, lit("}"))),
        envelope,
        _STRICT_JSON_OPTIONS,
    )


def _evaluate_once(parsed: Column) -> Column:
    # A generator blocks predicate pushdown, which would otherwise reparse the JSON for each field filter.
    return explode(array(parsed))


def parse_object(text: Column, fields: Sequence[StructField]) -> Column:
    """Parse a JSON document for use with ``is_object`` and ``get_typed_field``.

    Fields are kept as strings so that one invalid value does not affect the others. Decimal fields are parsed as
    variants to preserve precision. Not all JSON can be represented as a variant, so a document that fails is
    reparsed without variants, then once per decimal field with only that field as a variant.
    """
    names = [field.name for field in fields]
    decimal_names = [
        field.name for field in fields if isinstance(field.dataType, DecimalType)
    ]

    def build_schema(variant_names: Sequence[str]) -> StructType:
        return StructType(
            [
                StructField(
                    name, VariantType() if name in variant_names else StringType()
                )
                for name in names
            ]
        )

    def parse(variant_names: Sequence[str]) -> Column:
        return _parse_strict_json(text, build_schema(variant_names)).cast(
            StructType().add("body", build_schema(())).add("unparsed", StringType())
        )

    def reparse_decimals(as_strings: Column) -> Column:
        sources = (
            parse([name]) if name in decimal_names else as_strings for name in names
        )
        return as_strings.withField(
            "body",
            struct(
                *(src["body"][name].alias(name) for src, name in zip(sources, names))
            ),
        )

    fast_path, fallback = (
        F.filter(array(parse(variant_names)), is_object)
        for variant_names in (decimal_names, ())
    )
    return _evaluate_once(
        coalesce(get(fast_path, 0), get(transform(fallback, reparse_decimals), 0))
    )


def is_object(parsed: Column) -> Column:
    """Return whether the parsed input was exactly one complete JSON object."""
    return parsed["body"].isNotNull() & parsed["unparsed"].isNull()


def get_typed_field(parsed: Column, field: StructField) -> Column:
    """Return a top-level field cast to its declared type, or null if missing or invalid. Numbers may be quoted."""
    raw_value = parsed["body"][field.name].try_cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        raw_value = when(raw_value.rlike(_TIME_PATTERN), raw_value)
    return raw_value.try_cast(field.dataType)


def explode_top_level_fields(documents: DataFrame, json_col: str) -> DataFrame:
    """Explode ``json_col`` into one row per distinct top-level field, with ``field_name`` and ``json_type``.

    Each object also produces one row with both columns null, so objects can be counted in the same
    pass. Input that is not exactly one complete JSON object produces no rows. ``json_col`` is dropped.
    """
    # Adding a space after every quote preserves the syntax but prefixes each string with a space, which
    # distinguishes "1" from 1 once both are parsed as strings.
    padded = replace(json_col, lit('"'), lit('" '))
    parsed = col("parsed")
    names = map_keys(parsed["body"])
    name = col("field.key")
    first_char = substring("field.value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        documents.withColumn(
            "parsed",
            _evaluate_once(
                _parse_strict_json(padded, MapType(StringType(), StringType()))
            ),
        )
        .filter(is_object(parsed))
        .withColumn(
            "names_if_repeated", when(size(array_distinct(names)) < size(names), names)
        )
        .select(
            "*",
            posexplode(array_prepend(map_entries(parsed["body"]), None)).alias(
                "place", "field"
            ),
        )
        .filter(
            coalesce(
                array_position("names_if_repeated", name) == col("place"), lit(True)
            )
        )
        .select(
            *documents.drop(json_col).columns,
            replace(substr(name, lit(2)), lit('" '), lit('"')).alias("field_name"),
            when(name.isNotNull(), json_type).alias("json_type"),
        )
    )
