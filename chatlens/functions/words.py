"""Word extraction and script normalization for language profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column

# Unicode ranges that profiles normalize to a single letter: (first code point, last code point, replacement).
SCRIPT_FOLDS = (
    (0x06CC, 0x06CC, "\N{ARABIC LETTER YEH}"),
    (0x1EA0, 0x1EFF, "\N{LATIN SMALL LETTER E WITH CIRCUMFLEX AND HOOK ABOVE}"),
    (0x3040, 0x309F, "\N{HIRAGANA LETTER A}"),
    (0x30A0, 0x30FF, "\N{KATAKANA LETTER A}"),
    (0xAC00, 0xD7AF, "\N{HANGUL SYLLABLE GA}"),
)
_FOLD_PATTERNS = {
    rf"\x{{{first:X}}}-\x{{{last:X}}}": replacement
    for first, last, replacement in SCRIPT_FOLDS
}
_FOLDED = "".join(_FOLD_PATTERNS)
WORD = rf"[\p{{L}}\p{{M}}{_FOLDED}]+"


def words(text: ColumnOrName) -> Column:
    """Extract all runs of letters, combining marks and ``SCRIPT_FOLDS`` characters, without normalizing them.

    Normalization is deferred to n-gram extraction, which only needs to run once per distinct word.
    """
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def fold_scripts(word: ColumnOrName) -> Column:
    """Normalize characters in the ``SCRIPT_FOLDS`` ranges. Most words have none and need only one regex search."""
    word = as_column(word)
    normalized = word
    for char_range, replacement in _FOLD_PATTERNS.items():
        normalized = F.regexp_replace(normalized, f"[{char_range}]", replacement)
    return F.when(word.rlike(f"[{_FOLDED}]"), normalized).otherwise(word)
