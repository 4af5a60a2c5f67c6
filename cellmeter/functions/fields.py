"""Parse raw JSON and CSV text into maps from field name to value.

A map distinguishes a missing field, which takes a default, from an explicit null, which makes a record
invalid; a struct would represent both as null. For duplicate keys, the last value is kept.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_MARKER = "#"
"""Prefix for string and numeric values in a parsed JSON map. Booleans, arrays and objects remain JSON."""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# A CSV value is an optional quoted part followed by unquoted text, so a quote in the middle of a
# value is a literal character. Possessive quantifiers keep matching linear and avoid stack overflows.
_CSV_QUOTED_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_VALUE_PATTERN = rf'(?:"{_CSV_QUOTED_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
CSV_VALUES_PATTERN = rf"{_CSV_VALUE_PATTERN}(?:,{_CSV_VALUE_PATTERN})*+"
_CSV_RECORD_PATTERN = rf"({CSV_VALUES_PATTERN})(?:\r?\n|\z)"


def _map_from_arrays_sql(keys_sql: str, values_sql: str) -> str:
    """Return SQL that builds a map from two equal-length arrays, keeping the last value per key."""
    return f"""map_from_arrays(
        array_distinct({keys_sql}),
        transform(
            array_distinct({keys_sql}),
            name -> element_at({values_sql}, -int(array_position(reverse({keys_sql}), name)))))"""


def _deduplicate_map_keys_sql(map_sql: str) -> str:
    """Return SQL that keeps the last value per key, since ``from_json`` maps can have duplicate keys."""
    deduplicated_sql = _map_from_arrays_sql(
        f"map_keys({map_sql})", f"map_values({map_sql})"
    )
    return f"IF(size(array_distinct(map_keys({map_sql}))) = size({map_sql}), {map_sql}, {deduplicated_sql})"


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new, expensive-to-compute columns and block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so they would be
    re-evaluated for every predicate. It cannot inline the output of a generator, even a single-row one.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def with_json_fields(
    df: DataFrame, json_col: str, mark_numbers: bool = True
) -> DataFrame:
    """Add ``fields``, a map of the top-level fields in ``json_col``; null unless it is a single JSON object.

    Spark's parser reformats unquoted numbers and makes ``true`` or ``[]`` indistinguishable from the
    equivalent strings, so values are prefixed with ``TEXT_MARKER`` before parsing. Read them with
    ``json_text_sql`` and ``json_object_sql``.
    """
    value_start_pattern, number_pattern = (
        (r'["\d-]', _JSON_NUMBER_PATTERN) if mark_numbers else ('"', "(?!)")
    )
    prefix_pattern = rf'\G([^":]*+(?:(?:"{_JSON_STRING_PATTERN}"|:(?!\s*+{value_start_pattern}))[^":]*+)*+:\s*+)'
    marked_json = F.regexp_replace(
        json_col,
        rf'{prefix_pattern}(?:"({_JSON_STRING_PATTERN})"|({number_pattern}))',
        f'$1"{TEXT_MARKER}$2$3"',
    )
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the text in an array
    # that must end with an unmarked sentinel value, which the input cannot forge.
    items = F.from_json(
        F.concat(F.lit("["), marked_json, F.lit(',{"":"end"}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    fields_sql = f"IF(size(_items) = 2 AND _items[1][''] = 'end', {_deduplicate_map_keys_sql('_items[0]')}, NULL)"
    return with_pushdown_barrier(
        with_pushdown_barrier(df, {"_items": items}), {"fields": F.expr(fields_sql)}
    ).drop("_items")


def json_text_sql(value_sql: str) -> str:
    """Return SQL for the original text of a ``with_json_fields`` string or number; null for other types."""
    return f"IF(startswith({value_sql}, '{TEXT_MARKER}'), substr({value_sql}, 2), NULL)"


def json_object_sql(value_sql: str) -> str:
    """Return SQL that parses a nested ``with_json_fields`` object into a map; null for other types."""
    parsed_sql = f"array(from_json({value_sql}, 'map<string,string>'))"
    return f"IF(startswith({value_sql}, '{{'), transform({parsed_sql}, given -> {_deduplicate_map_keys_sql('given')})[0], NULL)"


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into non-empty records on LF or CRLF, ignoring line breaks inside quotes."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_CSV_RECORD_PATTERN), 1), "")


def csv_values(record: Column) -> Column:
    """Split one CSV record into unquoted values, without trimming whitespace."""

    def unquote(value: Column) -> Column:
        quoted_part = F.regexp_extract(value, rf'\A"({_CSV_QUOTED_PATTERN})', 1)
        unquoted_part = F.regexp_replace(value, rf'\A"{_CSV_QUOTED_PATTERN}"?', "")
        return F.concat(F.replace(quoted_part, F.lit('""'), F.lit('"')), unquoted_part)

    values = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_VALUE_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(values, unquote)).otherwise(
        F.split(record, ",")
    )


def zip_to_map(keys_col: str, values_col: str) -> Column:
    """Zip two array columns into a map, padding missing values with null and ignoring extra values."""
    padding_sql = f"array_repeat(string(NULL), size({keys_col}) - size({values_col}))"
    aligned_values_sql = (
        f"slice(concat({values_col}, {padding_sql}), 1, size({keys_col}))"
    )
    return F.expr(f"""IF(size(array_distinct({keys_col})) = size({keys_col}),
               map_from_arrays({keys_col}, {aligned_values_sql}),
               {_map_from_arrays_sql(keys_col, aligned_values_sql)})""")
