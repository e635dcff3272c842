"""Parse CSV content stored in a string column, where each file may have a different header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\uFEFF){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def records(content: Column | str) -> Column:
    """Split a file into records, header first. Skips the BOM and empty lines, and preserves quoted line breaks."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def has_record(content: Column | str) -> Column:
    """Check whether a file has at least one non-empty line after the header."""
    return F.rlike(
        content, F.lit(rf"(?s)\A\uFEFF?+(?:\r?\n)*+(?>{_RECORD_PATTERN})(?:\r?\n)++.")
    )


def cells(record: Column | str) -> Column:
    """Split a record into cells without unquoting them."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)


def header(content: Column | str) -> Column:
    """Return a file's column names, or an empty array if the file is empty."""
    first_record = F.regexp_substr(content, F.lit(_RECORD_PATTERN))
    return F.coalesce(F.transform(cells(first_record), unquote), F.array())
