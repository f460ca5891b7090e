"""Column expressions for message text. A word is a maximal run of ASCII letters and digits."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the start of a word and possessive, so matching is linear. In Java these classes are ASCII only.
_WORD_WITH_DIGIT = r"(?<!\p{Alnum})\p{Alpha}*+\d\p{Alnum}*+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mask_numbers(text: Column | str) -> Column:
    """Replace every word that contains a digit (numbers, ids, address components) with '#'."""
    return F.regexp_replace(text, _WORD_WITH_DIGIT, "#")


def message_template(message: Column | str) -> Column:
    """Extract a message's template: its first line with numbers and ids masked.

    The remaining lines are stack frames, which differ between occurrences of the same error.
    """
    return mask_numbers(F.substring_index(F.substring_index(message, "\n", 1), "\r", 1))


def line_templates(message: Column | str) -> Column:
    """Extract the distinct templates of all lines in a message, in order, with numbers and ids masked."""
    return F.array_distinct(F.split(mask_numbers(message), r"[\r\n]+"))


def count_word_occurrences(text: Column | str, word: str) -> Column:
    """Count whole-word occurrences of `word` in `text`, ignoring ASCII case."""
    if not re.fullmatch(r"[A-Za-z0-9]+", word):
        raise ValueError(f"a word holds only ASCII letters and digits, got {word!r}")
    return F.regexp_count(text, F.lit(f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])")).cast(
        "long"
    )
