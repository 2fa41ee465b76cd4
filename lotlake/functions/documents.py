"""Parsers for whole CSV and JSON files stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlake.functions.text import lines

# A double-quoted field, in which \" is an escaped quote.
_QUOTED_FIELD_PATTERN = r'"(?:\\"|[^"])*+"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_lines(content: Column | str) -> Column:
    """Split a CSV file into its non-empty lines, including the header."""
    return F.array_remove(lines(content), "")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Most lines have no quotes and use a plain split."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('\\"'), F.lit('"')
        )
        return F.when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_csv_header(file_lines: Column | str) -> Column:
    """Parse lowercase column names from the first line of `split_csv_lines`; null if empty."""
    return split_csv_fields(F.lower(F.get(file_lines, 0)))


def parse_json_objects(content: Column, object_type: str) -> Column:
    """Parse a JSON object or array of objects into an array; null for any other content.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    content is wrapped in an envelope that only parses if the content is exactly one value.
    """
    size = F.octet_length(content)
    is_object = content.rlike(r"^\s*\{")
    as_array = F.when(is_object, F.format_string("[%s]", content)).otherwise(content)
    wrapped = F.format_string('{"values":[%s],"size":%d}', as_array, size)
    envelope_type = f"values array<array<{object_type}>>, size int"

    def unwrap(envelope: Column) -> Column:
        objects = F.get(envelope["values"], 0)
        is_fully_parsed = (envelope["size"] == size) & (F.size(envelope["values"]) == 1)
        is_single_value = ~is_object | (F.size(objects) == 1)
        return F.when(
            is_fully_parsed & is_single_value & F.forall(objects, F.isnotnull), objects
        )

    # Passing the envelope through a single-element array makes Spark parse it only once.
    return F.transform(
        F.array(F.from_json(wrapped, envelope_type, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
