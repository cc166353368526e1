"""Split free text into words that can be matched against ids."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

# A word is a maximal run of letters, digits and hyphens, so a whole UUID is one word.
_WORD_CHARACTERS = r"\p{L}0-9\-"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so ids that differ in an accented letter remain distinct."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def lowercase_words(text: Column) -> Column:
    """Extract all words in order, with ASCII letters lowercased."""
    return regexp_extract_all(ascii_lower(text), lit(f"[{_WORD_CHARACTERS}]++"), 0)


def split_words_and_separators(text: Column) -> Column:
    """Split text into words and separators. Concatenating them reproduces the original text."""
    return regexp_extract_all(
        text, lit(f"[{_WORD_CHARACTERS}]++|[^{_WORD_CHARACTERS}]++"), 0
    )
