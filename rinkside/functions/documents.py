"""Strict JSON parsing against a declared schema, entirely in the JVM.

Plain `from_json` ignores trailing content and coerces numbers to strings and strings to
decimals. These functions accept only a single complete document and treat a value of the wrong
type as null.

A schema maps each field name to a Spark type name or a nested schema. A field declared as
`RAW_ITEMS` is an array whose elements remain JSON strings to be parsed individually, so a
malformed element does not affect the others.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_ITEMS = "array<string>"

_END_SENTINEL = "_end_of_text"
_CORRUPT_RECORD_COLUMN = "_mismatch"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches the opening quote of a string element that would parse as an object once unquoted.
# Parsing strips the quotes from raw items, so an escaped quote is inserted into these strings.
_STRING_ITEM_LIKE_OBJECT = (
    r'[\[,]\s*+"(?=(?:\s|\\[nrt]|\\u00[02]\w)*+(?:\{|\\u007[bB]))'
)
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _parse(text: Column, fields: Mapping[str, str], *, allow_mismatch: bool) -> Column:
    # Wrap the input in a two-element array, followed by a sentinel. The parser reaches the
    # sentinel only if the input is exactly one value with no trailing content. The sentinel is
    # the input's own hash, so the input cannot spoof it.
    sentinel = F.xxhash64(text)
    suffix = F.concat(
        F.lit(f',{{"{_END_SENTINEL}":'), sentinel.cast("string"), F.lit("}]}")
    )
    has_raw_items = any(RAW_ITEMS in data_type for data_type in fields.values())
    content = (
        F.regexp_replace(text, _STRING_ITEM_LIKE_OBJECT, r'$0\\"')
        if has_raw_items
        else text
    )
    wrapped = F.concat(F.lit('{"pair":['), content, suffix)
    schema = f"pair array<{_struct_ddl({**fields, _END_SENTINEL: 'bigint'})}>, {_CORRUPT_RECORD_COLUMN} string"

    def is_valid(parsed: Column) -> Column:
        is_complete = (F.size(parsed["pair"]) == 2) & (
            F.get(parsed["pair"], 1)[_END_SENTINEL] == sentinel
        )
        matches_schema = parsed[_CORRUPT_RECORD_COLUMN].isNull()
        # The parser treats some syntax errors as type mismatches, so revalidate the syntax.
        return (
            is_complete & (matches_schema | is_json_object(text))
            if allow_mismatch
            else is_complete & matches_schema
        )

    # Bind the result through a single-element array so the input is parsed only once.
    validated = F.filter(F.array(F.from_json(wrapped, schema, _JSON_OPTIONS)), is_valid)
    return F.get(F.get(validated, 0)["pair"], 0)


def _struct_ddl(fields: Mapping[str, str]) -> str:
    return f"struct<{','.join(f'`{name}`:{data_type}' for name, data_type in fields.items())}>"


def _is_coerced(data_type: str) -> bool:
    """Return whether `from_json` coerces values of other JSON types to this type."""
    return data_type.startswith(("string", "decimal", "double"))


def _raw_type(data_type: Mapping | str) -> str:
    if isinstance(data_type, Mapping):
        return _struct_ddl(
            {name: _raw_type(field_type) for name, field_type in data_type.items()}
        )
    return "variant" if _is_coerced(data_type) else data_type


def parse_object(text: Column, schema: Mapping) -> Column:
    """Parse the declared fields of `text`, returning null unless it is exactly one JSON object.

    String, decimal and double fields are returned uncoerced as variants; convert them with
    `cast_field`. These variants are SQL null only when the key is missing.
    """
    fields = {name: _raw_type(data_type) for name, data_type in schema.items()}
    return _parse(text, fields, allow_mismatch=True)


def _cast_field_sql(path: str, data_type: Mapping | str) -> str:
    if isinstance(data_type, Mapping):
        fields = (
            f"'{name}', {_cast_field_sql(f'{path}.`{name}`', field_type)}"
            for name, field_type in data_type.items()
        )
        return f"named_struct({', '.join(fields)})"
    if not _is_coerced(data_type):
        return path
    type_check = (
        "= 'STRING'" if data_type == "string" else "NOT IN ('STRING', 'BOOLEAN')"
    )
    return f"if(schema_of_variant({path}) {type_check}, try_cast({path} AS {data_type}), NULL)"


def cast_field(path: str, data_type: Mapping | str) -> Column:
    """Cast the `parse_object` field at `path` to `data_type`, returning null on type mismatch."""
    return F.expr(_cast_field_sql(path, data_type))


def parse_strict(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse `fields` from a complete JSON object, returning null if any field fails to parse.

    A `string` field accepts any JSON value and returns it as text.
    """
    return _parse(text, fields, allow_mismatch=False)


def as_json(document: Column) -> Column:
    """Serialize a struct to a JSON object, preserving null fields."""
    return F.to_json(document, {"ignoreNullFields": "false"})


def with_pushdown_barrier(*columns: Column) -> Column:
    """Project named columns behind a pushdown barrier so later filters do not reparse the JSON.

    Spark pushes a filter below a projection by copying its expressions, but not below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one valid JSON object; false for null input."""
    return parse_strict(text, {}).isNotNull()


def top_level_keys(text: Column) -> Column:
    """Return a JSON object's top-level keys as written, or an empty array for any other input."""
    keys = F.when(is_json_object(text), F.json_object_keys(text))
    return F.coalesce(keys, F.array().cast("array<string>"))


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero and returning null if invalid."""
    return F.coalesce(text.try_cast("bigint"), to_double(text).try_cast("bigint"))
