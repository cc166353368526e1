"""Parse CSV text stored in a column.

Spark's CSV source applies one header to all files in a read and cannot report an unclosed quote, so
exports with per-file headers are parsed with regular expressions. Every quantifier is
possessive, which keeps matching time linear and stack depth constant regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

# Text up to a comma or line ending. A carriage return only ends a line when followed by a line feed.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quoted cell, excluding its closing quote. An opening quote is only recognized at the start of a cell.
_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_QUOTED_PREFIX}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_CELL = rf'(?:{_QUOTED_PREFIX}"|(?!")){_UNQUOTED_TEXT}'
# Skip a leading byte-order mark and empty lines when matching records and lines.
_RECORD_START = r"(?!\A\x{FEFF}|\r?\n|\z)"
_RECORD = rf"{_RECORD_START}{_CELL}(?:,{_CELL})*+"
_LINE = rf"{_RECORD_START}(?:[^\r\n]++|\r(?!\n))++"


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return regexp_substr(text, lit(_LINE))


def first_record(text: Column) -> Column:
    """Return the first record of ``split_records`` without parsing the rest, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def split_records(text: Column) -> Column:
    """All records, the header included. After an unclosed quote, the rest of the text is one record.

    Most files hold no quote at all. They are just cut at their line ends, which is several times faster.
    """
    without_bom = when(text.startswith("\N{BOM}"), substr(text, lit(2))).otherwise(text)
    lines = array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")
    return when(
        text.contains('"'), regexp_extract_all(text, lit(_RECORD), 0)
    ).otherwise(lines)


def split_with_line_ends(text: Column) -> Column:
    """Split like ``split_records``, returning structs of ``lead`` (the preceding line endings) and ``record``."""
    pattern = lit(rf"\G((?:\A\x{{FEFF}})?+(?:\r?\n)*+)(?!\z)({_CELL}(?:,{_CELL})*+)")
    prefixes, records = (regexp_extract_all(text, pattern, group) for group in (1, 2))
    return arrays_zip(prefixes.alias("lead"), records.alias("record"))


def count_line_feeds(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
    )


def _unquote(cell: Column) -> Column:
    """Unquote a cell, preserving text after the closing quote and quotes inside an unquoted cell."""
    quoted, suffix = (
        regexp_extract(cell, rf'(?s)({_QUOTED_PREFIX})"?(.*)', group)
        for group in (1, 2)
    )
    unescaped = replace(substr(quoted, lit(2)), lit('""'), lit('"'))
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
