"""Split CSV lines into cells and strictly parse each cell as its declared type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format for each type. Spark's casts alone also accept padding, "1d", "2009-3" and the like.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|NaN",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers prevent backtracking,
# so cells of any length are safe.
_CELL_PATTERN = r'(?s)\G("(?:[^"\\]++|\\.)*+"|[^,]*+),'


def is_blank(text: Column | str) -> Column:
    return F.trim(text) == ""


def parse_csv_line(line: Column | str, column_names: Sequence[str]) -> Column:
    """Parse a line's leading cells into a struct of strings using Spark's CSV parser.

    Empty and missing cells are null. The extra corrupt-record field `misfit` is null only if the line has
    exactly `len(column_names)` cells.
    """
    schema = ", ".join(f"{name} string" for name in (*column_names, "misfit"))
    return F.from_csv(line, schema, {"columnNameOfCorruptRecord": "misfit"})


def all_cells(line: Column | str) -> Column:
    """Return an array of all cells in a line, with enclosing quotes removed. Slower than `parse_csv_line`."""

    def unquote(cell: Column) -> Column:
        unescaped = F.regexp_replace(
            F.substring(cell, 2, F.length(cell) - 2), r'\\(["\\])', "$1"
        )
        return F.when(cell.like('"%"'), unescaped).otherwise(cell)

    return F.transform(_split_raw_cells(line), unquote)


def cell_count(line: Column | str) -> Column:
    return F.size(_split_raw_cells(line))


def parse_cell(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    is_valid = text.rlike(rf"^(?:{TYPE_PATTERNS[data_type]})\z")
    value = text.try_cast(data_type)
    if data_type == "double":
        is_valid &= F.abs(value) != float("inf")
    return F.when(is_valid, value)


def _split_raw_cells(line: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1)
