"""Column expressions for parsing the JSON app lists uploaded by devices.

An upload is valid if its entire text is a single strict JSON array of objects with comparable
timestamps: with two or more entries, they must be all numbers or all strings. A missing timestamp
is treated as the number 0. Malformed input never raises an error.

Nearly all uploads have integer timestamps and no JSON nulls, and take a fast path with one typed
parse. The rest take a slow path that re-parses the text to get each value's JSON type. The
expressions are large, so each is built once per process and cached.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from riskprint.functions.basic import bind_once

MISSING = "missing"
BLANK = "blank"
MALFORMED = "malformed"
UNSORTABLE = "unsortable"
EMPTY = "empty"
VALID = "valid"

# Field names of the JSON envelope that wraps an upload for parsing.
_BODY = "riskprint_upload"
_ERROR = "riskprint_error"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}

# Matches floats that Spark formats differently from JSON serializers: very small, large and overflowing values.
_JAVA_NUMBER = r"""^(-?\d\.\d+E-?\d+|"-?Infinity")$"""


@dataclass(frozen=True)
class AppListSchema:
    """The name field, sort field and sort direction of app list entries."""

    name_field: str = "appName"
    sort_field: str = "lastUpdateTime"
    descending: bool = True


@cache
def app_names(
    text_column: str, schema: AppListSchema = AppListSchema(), ordered: bool = True
) -> Column:
    """Extract app names, stably sorted by timestamp. Return an empty array if invalid, or null for null text.

    Entries without the name field are skipped, JSON nulls are kept as null elements, and other
    non-string values are converted to JSON text. Callers that only count names can pass
    ``ordered=False`` to skip the sort and get the same names in input order.
    """
    text = col(text_column)
    empty_array = array().cast("array<string>")

    def sort_values(
        entries: Column,
        key_fn: Callable[[Column], Column],
        value_fn: Callable[[Column], Column],
    ) -> Column:
        def with_sort_key(entry: Column, index: Column) -> Column:
            tie_break = -index if schema.descending else index
            return struct(
                key_fn(entry).alias("key"),
                tie_break.alias("place"),
                value_fn(entry).alias("value"),
            )

        if not ordered:
            return transform(entries, value_fn)
        return sort_array(transform(entries, with_sort_key), asc=not schema.descending)[
            "value"
        ]

    def fast_path(entries: Column) -> Column:
        names = sort_values(
            entries,
            lambda e: coalesce(e[schema.sort_field], lit(0)),
            lambda e: e[schema.name_field],
        )
        return F.filter(names, isnotnull).cast("array<string>")

    def slow_path(entries: Column) -> Column:
        names = sort_values(
            F.filter(entries, lambda e: e["named"]),
            lambda e: e["time"],
            lambda e: e["name"],
        )
        return when(_is_sortable(entries), names).otherwise(empty_array)

    return when(
        text.isNotNull(),
        _transform_entries(text, schema, fast_path, slow_path, empty_array),
    )


@cache
def upload_profile(text_column: str, schema: AppListSchema = AppListSchema()) -> Column:
    """Return an upload's ``status`` and, if it is valid, its ``entries``, ``nameless`` and ``untimed`` counts."""
    text = col(text_column)

    def build_profile(status: str, *counts: Column) -> Column:
        named_counts = zip(counts or [lit(0)] * 3, ("entries", "nameless", "untimed"))
        return struct(
            lit(status).alias("status"),
            *(count.alias(name) for count, name in named_counts),
        )

    def build_valid_profile(names: Column, times: Column) -> Column:
        return build_profile(
            VALID,
            size(names),
            size(F.filter(names, isnull)),
            size(F.filter(times, isnull)),
        )

    def fast_path(entries: Column) -> Column:
        valid_profile = build_valid_profile(
            entries[schema.name_field], entries[schema.sort_field]
        )
        return when(size(entries) == 0, build_profile(EMPTY)).otherwise(valid_profile)

    def slow_path(entries: Column) -> Column:
        return when(
            _is_sortable(entries), build_valid_profile(entries["name"], entries["kind"])
        ).otherwise(build_profile(UNSORTABLE))

    profile = _transform_entries(
        text, schema, fast_path, slow_path, build_profile(MALFORMED)
    )
    return (
        when(text.isNull(), build_profile(MISSING))
        .when(text == "", build_profile(BLANK))
        .otherwise(profile)
    )


def _transform_entries(
    text: Column,
    schema: AppListSchema,
    fast_path: Callable[[Column], Column],
    slow_path: Callable[[Column], Column],
    if_malformed: Column,
) -> Column:
    """Apply ``fast_path`` to the entries if the typed parse suffices, else ``slow_path`` to the normalized entries."""

    def handle_typed_parse(parsed: Column) -> Column:
        entries = parsed[_BODY][0]
        has_all_fields = forall(
            entries,
            lambda e: e[schema.name_field].isNotNull()
            & e[schema.sort_field].isNotNull(),
        )
        # A typed parse cannot distinguish missing fields from nulls, but text without "null" has no JSON nulls.
        use_fast_path = _is_single_array(parsed, text, schema) & (
            has_all_fields | ~text.contains("null")
        )
        use_fast_path &= ~exists(
            entries[schema.name_field].cast("array<string>"), _is_java_number
        ).eqNullSafe(True)
        fallback = bind_once(
            _parse_json(text, schema, StringType(), StringType()), handle_string_parse
        )
        return when(use_fast_path, fast_path(entries)).otherwise(fallback)

    def handle_string_parse(parsed: Column) -> Column:
        as_strings = parsed[_BODY][0]
        as_variants = _parse_json(text, schema, VariantType(), VariantType())[_BODY][0]
        typed = zip_with(
            as_strings,
            as_variants,
            lambda strings, variants: _with_json_types(strings, variants, schema),
        )
        normalized = transform(typed, _normalize_entry)
        is_well_formed = _is_single_array(parsed, text, schema) & forall(
            as_strings, isnotnull
        )
        return when(is_well_formed, bind_once(normalized, slow_path)).otherwise(
            if_malformed
        )

    return bind_once(
        _parse_json(text, schema, StringType(), LongType()), handle_typed_parse
    )


def _parse_json(
    text: Column, schema: AppListSchema, name_type: DataType, time_type: DataType
) -> Column:
    """Parse the text with a sentinel appended, because ``from_json`` ignores trailing content after a value."""
    field_types = {schema.name_field: name_type, schema.sort_field: time_type}
    entry_schema = StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
    envelope_schema = StructType(
        [
            StructField(_BODY, ArrayType(ArrayType(entry_schema))),
            StructField(_ERROR, StringType()),
        ]
    )
    suffix = (
        lit(f",[{{{json.dumps(schema.sort_field)}:"),
        _end_sentinel(text),
        lit("}]]}"),
    )
    return from_json(
        concat(lit(f'{{"{_BODY}":['), text, *suffix), envelope_schema, _STRICT_JSON
    )


def _end_sentinel(text: Column) -> Column:
    """Derive the sentinel from a hash of the text so that the input cannot forge it."""
    return xxhash64(text).cast("string")


def _is_single_array(parsed: Column, text: Column, schema: AppListSchema) -> Column:
    parsed_sentinel = get(get(parsed[_BODY], 1), 0)[schema.sort_field]
    ends_with_sentinel = (size(parsed[_BODY]) == 2) & (
        parsed_sentinel.cast("string") == _end_sentinel(text)
    )
    return (
        parsed[_ERROR].isNull() & ends_with_sentinel & get(parsed[_BODY], 0).isNotNull()
    )


def _with_json_types(
    strings: Column, variants: Column, schema: AppListSchema
) -> Column:
    """Combine an entry's string fields with the presence and type information from its variant fields."""
    name = strings[schema.name_field]
    time = variants[schema.sort_field]
    return struct(
        name.alias("name"),
        when(
            _is_java_number(name),
            schema_of_variant(variants[schema.name_field]) != "STRING",
        ).alias("misspelt"),
        (name.isNotNull() | variants[schema.name_field].isNotNull()).alias("named"),
        strings[schema.sort_field].alias("written"),
        schema_of_variant(time).alias("json_type"),
        time.try_cast("double").alias("number"),
    )


def _normalize_entry(entry: Column) -> Column:
    """Return an entry's name, name presence flag, timestamp type (``kind``, null if missing) and sort key."""
    json_type = entry["json_type"]
    raw_time = entry["written"]
    is_string = json_type == "STRING"
    is_numeric = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
    is_present = json_type.isNotNull() | raw_time.isNotNull()
    # The decimal breaks ties between integers that exceed double precision.
    sort_key = struct(
        when(is_numeric, entry["number"]).otherwise(0.0).alias("number"),
        when(is_numeric, raw_time.try_cast("decimal(38,0)"))
        .otherwise(0)
        .alias("whole"),
        when(is_string, raw_time).alias("text"),
    )
    kind = (
        when(is_string, "string").when(is_numeric, "number").when(is_present, "other")
    )
    name = when(
        entry["misspelt"], bind_once(entry["name"], _format_json_number)
    ).otherwise(entry["name"])
    return struct(
        name.alias("name"),
        entry["named"].alias("named"),
        kind.alias("kind"),
        sort_key.alias("time"),
    )


def _is_java_number(name: Column) -> Column:
    # The cheap string comparison short-circuits the regex for nearly all names.
    return (name < ":") & name.rlike(_JAVA_NUMBER)


def _format_json_number(written: Column) -> Column:
    """Use fixed-point notation for magnitudes in [0.0001, 1e16), else a signed exponent of at least two digits."""
    mantissa = substring_index(written, "E", 1)
    exponent = substring_index(written, "E", -1).try_cast("int")
    fixed_point = regexp_replace(
        written.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    scientific = format_string(
        "%se%+03d", regexp_replace(mantissa, r"\.0$", ""), exponent
    )
    infinity = btrim(written, lit('"'))
    return (
        when(exponent.between(-4, 15), fixed_point)
        .when(exponent.isNotNull(), scientific)
        .otherwise(infinity)
    )


def _is_sortable(entries: Column) -> Column:
    kinds = entries["kind"]
    all_numeric = forall(kinds, lambda kind: kind.isNull() | (kind == "number"))
    return (
        (size(kinds) < 2)
        | all_numeric
        | forall(kinds, lambda kind: kind.eqNullSafe("string"))
    )
