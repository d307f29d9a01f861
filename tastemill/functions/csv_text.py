"""Parse RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one header to all files and does not expose per-record field counts. Files landing in
the data lake each have their own header, so they are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional quoted part, then anything up to the next comma or line end. Possessive quantifiers avoid backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an array of records, header first, skipping blank lines."""
    return F.array_remove(
        F.regexp_extract_all(
            text, F.lit(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"), 1
        ),
        "",
    )


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, preserving whitespace."""

    def unquote(field: Column) -> Column:
        inner, rest = (
            F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)"?(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            field.startswith('"'),
            F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest),
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
        unquote,
    )
