"""Column expressions for parsing JSON that may be malformed or have an unexpected schema."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    contains,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    json_object_keys,
    left,
    lit,
    map_entries,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from newsdesk import schema
from newsdesk.functions import ColumnOrName

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Matches any JSON string. For a key with a string value, also captures just the value's quotes.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY_AND_QUOTES = rf'("{_STRING_CONTENT}")(?:(:"){_STRING_CONTENT}("))?'

# The marker is random so that a payload cannot predict or spoof it.
_NUMBER_MARKER = secrets.token_hex(8)

# Captures the text before the next number with a fraction or exponent, then the number itself.
_UP_TO_FRACTION = (
    rf'\G((?:"{_STRING_CONTENT}"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)
_MAYBE_FRACTION = r"[:,\[]\s*+-?\d++[.eE]"

# Matches the start of a string that would look like an object or array when parsed as text.
_JSON_LIKE_STRING = r'"(?:[{\[]|\\u00[57][bB])'


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire input is a single well-formed JSON object."""
    return isnotnull(
        _parse_with_sentinel(text, "_unused string", despite_errors=lit(False))
    )


def parse_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the given DDL schema.

    The struct is null unless the entire input is one well-formed object. A field with a type
    mismatch is null. Spark flags both cases as corrupt records, so flagged input is parsed again.
    """
    return _parse_with_sentinel(text, fields_ddl, despite_errors=is_json_object(text))


def nested_field(parent: ColumnOrName, name: str) -> Column:
    """Extract a field of a JSON object as a string, or null if `parent` is not an object."""
    return restore_numbers(
        parse_object(protect_numbers(parent), f"`{name}` string")[name]
    )


def protect_numbers(text: ColumnOrName) -> Column:
    """Encode fractional JSON numbers as marker-prefixed strings to preserve their formatting.

    Spark's parser would reformat them as doubles: `1.50` as `1.5`, `12345678.0` as `1.2345678E7`.
    """
    text = col(text) if isinstance(text, str) else text
    encoded = regexp_replace(text, _UP_TO_FRACTION, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_MAYBE_FRACTION), encoded).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """Reverse `protect_numbers` in a parsed string holding a number or JSON with numbers."""
    restored = regexp_replace(
        value, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def is_array_or_object(document: ColumnOrName, name: str, text: Column) -> Column:
    """Check whether a compact JSON object's field, extracted as `text`, is an array or object.

    A string containing JSON looks identical once extracted. If the field may be a string, the
    document is parsed again with such strings masked.
    """
    masked_value = from_json(_mask_json_like_strings(document), f"`{name}` string")[
        name
    ]
    may_be_string = contains(document, lit(f'"{name}":"'))
    return left(when(may_be_string, masked_value).otherwise(text), lit(1)).isin(
        "[", "{"
    )


def field_types(document: ColumnOrName) -> Column:
    """Return the top-level keys of a compact JSON object, each with the JSON type of its value."""

    def infer_field_type(field: Column) -> Column:
        value = field["value"]
        json_type = (
            when(isnull(value), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return struct(field["key"], json_type)

    # Blank out string values first; otherwise the string "12" would look like the number 12.
    blanked_json = regexp_replace(document, _KEY_AND_QUOTES, "$1$2$3")
    fields = map_entries(from_json(blanked_json, "map<string, string>"))
    return array_distinct(transform(fields, infer_field_type))


def payload_documents(body: ColumnOrName) -> Column:
    """Return the elements of a payload's `response.docs` as compact JSON strings.

    Non-object elements become null. The result is null if the payload is malformed or has no
    such array.
    """

    def object_or_null(text: Column, type_probe: Column) -> Column:
        return when(type_probe.startswith("{"), restore_numbers(text))

    documents = _parse_response(protect_numbers(body))["docs"]
    # Once parsed, a string containing JSON looks like a document. If the payload may contain
    # such strings, parse it again with them masked.
    verified_docs = zip_with(
        documents,
        _parse_response(_mask_json_like_strings(body))["docs"],
        object_or_null,
    )
    fast_path_docs = transform(documents, lambda text: object_or_null(text, text))
    may_have_json_strings = contains(body, lit('"{')) | contains(body, lit('"\\u007'))
    return when(may_have_json_strings, verified_docs).otherwise(fast_path_docs)


def payload_doc_count(body: ColumnOrName) -> Column:
    """Count the documents in a payload, returning 0 for an invalid payload."""
    return coalesce(array_size(_parse_response(body)["docs"]), lit(0)).cast("bigint")


def payload_failure_reason(body: ColumnOrName) -> Column:
    """Return the first structural validation failure for a payload without documents."""
    response = _parse_response(body)
    return (
        when(~is_json_object(body), "malformed")
        .when(isnull(response), "missing_response")
        .when(isnull(response["docs"]), "missing_docs")
        .otherwise("empty")
    )


def keywords_text(keywords: Column) -> Column:
    """Return a JSON array string unchanged, or `[]` for anything else, including null."""
    return when(keywords.startswith("["), keywords).otherwise("[]")


def keyword_list(keywords: Column, tag_schema: StructType = schema.KEYWORD) -> Column:
    """Parse a JSON array of tags, preserving order.

    Non-object elements and fields that cannot be cast to their type become null.
    """

    def cast_tag(tag: Column) -> Column:
        fields = [
            restore_numbers(tag[f.name]).try_cast(f.dataType).alias(f.name)
            for f in tag_schema
        ]
        return when(isnotnull(tag), struct(*fields))

    json_array = when(keywords.startswith("["), protect_numbers(keywords))
    string_schema = ArrayType(
        StructType([StructField(name, StringType()) for name in tag_schema.names])
    )
    # One invalid element fails the fast parse of the whole array; variant parsing tolerates it.
    fallback = try_parse_json(json_array).try_cast(string_schema)
    return transform(coalesce(from_json(json_array, string_schema), fallback), cast_tag)


def multimedia_count(multimedia: ColumnOrName) -> Column:
    """Count a JSON array's elements or an object's distinct keys; return 0 for anything else."""
    key_count = array_size(array_distinct(json_object_keys(multimedia)))
    return coalesce(json_array_length(multimedia), key_count, lit(0)).cast("bigint")


def _mask_json_like_strings(text: ColumnOrName) -> Column:
    # An opening bracket cannot follow a closing quote, so this only changes string contents.
    return regexp_replace(text, _JSON_LIKE_STRING, '"_')


def _parse_response(body: ColumnOrName) -> Column:
    return parse_object(body, "response struct<docs array<string>>")["response"]


def _parse_with_sentinel(
    text: ColumnOrName, fields_ddl: str, despite_errors: Column
) -> Column:
    """Parse text as the first element of an array whose second element is an end sentinel.

    Spark's parser stops after the first value and would otherwise ignore trailing content.
    """
    wrapped_json = concat(
        lit('{"items":['), text, lit(f',{{"_end_of_text":"{_NUMBER_MARKER}"}}]}}')
    )
    wrapper_schema = (
        f"items array<struct<{fields_ddl}, _end_of_text string>>, unparsed string"
    )

    def is_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["items"], 1)["_end_of_text"] == _NUMBER_MARKER
        return has_sentinel & (isnull(parsed["unparsed"]) | despite_errors)

    # Filtering a one-element array validates and returns the result without parsing twice.
    validated = F.filter(
        array(from_json(wrapped_json, wrapper_schema, _STANDARD_JSON)), is_valid
    )
    return get(get(validated, 0)["items"], 0)
