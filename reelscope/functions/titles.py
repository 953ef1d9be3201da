"""Title rules: match keys and the numbers read from free-text titles.

Providers write the same film differently (``Salt & Iron: Season 2``,
``salt & iron - the complete second season``). Two match keys make them
comparable:

- the *instalment* key moves a season, part or volume number to the end, so
  instalments of a series stay apart (``salt iron 2``);
- the *series* key folds seasons, volumes and editions into one key
  (``salt iron``).

Both are single native expressions built from ``regexp_extract`` and
``regexp_replace``; the quirks they keep (keywords matched inside words,
``fourteen`` read as ``four``) decide which titles match and are intended.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.numbers import _as

# Number words understood after or before an instalment keyword, with the
# number each stands for. Cardinals one..twenty, then ordinals first..twentieth;
# the ordinal for 9 is spelled "nineth" (not "ninth") in the rule.
CARDINALS = [
    "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten",
    "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen",
    "eighteen", "nineteen", "twenty",
]
ORDINALS = [
    "first", "second", "third", "fourth", "fifth", "sixth", "seventh", "eighth",
    "nineth", "tenth", "eleventh", "twelfth", "thirteenth", "fourteenth",
    "fifteenth", "sixteenth", "seventeenth", "eighteenth", "nineteenth", "twentieth",
]

# Instalment keywords (matched anywhere, also inside words) and numbers, tried
# in this order: digits first, then cardinals, then ordinals.
INSTALMENT_KEYWORD = "season|part|series|vol[a-z0-9_]*"
INSTALMENT_NUMBER = "|".join(["[1-9][0-9]*", *CARDINALS, *ORDINALS])

KEYWORD_THEN_NUMBER = f"(?:{INSTALMENT_KEYWORD}) +({INSTALMENT_NUMBER})"
NUMBER_THEN_KEYWORD = f"({INSTALMENT_NUMBER}) +(?:{INSTALMENT_KEYWORD})"
KEYWORD_SPACE_NUMBER = f"(?:{INSTALMENT_KEYWORD}) (?:{INSTALMENT_NUMBER})"
NUMBER_SPACE_KEYWORD = f"(?:{INSTALMENT_NUMBER}) (?:{INSTALMENT_KEYWORD})"

# Text before the first opening or closing parenthesis, square bracket or pipe.
BEFORE_BRACKET = r"^[^()\[|]*"
# Everything but ASCII letters, digits and whitespace.
PUNCTUATION = r"[^a-zA-Z0-9 \t\n\x0B\f\r]"

# Series rule: a trailing edition marker and the word after it.
SERIES_TRAILING_MARKER = r" ?(?:season|volume|edition|part|set) [a-zA-Z0-9_]+\z"
# Series rule: the last dash or colon segment, with one space before it.
SERIES_LAST_SEGMENT = r" ?[-:][^-:]*\z"
# Series rule: words that mark that segment as packaging rather than title.
SERIES_PACKAGING_WORDS = [
    "series", "movie", "season", "volume", "edition", "part", "set", "collection",
    "dvd", "bluray",
]

# A parenthesised number starting with 1 or 2: the release year candidate.
PAREN_NUMBER = r"\(([12][0-9]+)\)"

STORED_TITLE_WIDTH = 60


def _instalment_patterns(strict: bool) -> tuple[str, str, str, str]:
    """Patterns that find, then remove, an instalment: keyword first, number first."""
    if not strict:
        return KEYWORD_THEN_NUMBER, NUMBER_THEN_KEYWORD, KEYWORD_SPACE_NUMBER, NUMBER_SPACE_KEYWORD
    keyword, number = rf"\b(?:{INSTALMENT_KEYWORD})\b", rf"\b({INSTALMENT_NUMBER}|ninth)\b"
    first, second = f"{keyword} +{number}", f"{number} +{keyword}"
    return first, second, first, second


def number_word_digits(word: Column) -> Column:
    """Digits for a number word (``'second'`` gives ``'2'``); any other text,
    including digit strings, is returned unchanged."""
    pairs = []
    for i, w in enumerate(CARDINALS, start=1):
        pairs += [F.lit(w), F.lit(str(i))]
    for i, w in enumerate(ORDINALS, start=1):
        pairs += [F.lit(w), F.lit(str(i))]
    pairs += [F.lit("ninth"), F.lit("9")]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), word), word)


def _instalment_word(lowered: Column, strict: bool = False) -> tuple[Column, Column]:
    """(n, first_form) for a lower-cased title: n is the number word of the
    first keyword-number pair, else of the first number-keyword pair, else ''."""
    keyword_first, number_first, _, _ = _instalment_patterns(strict)
    after = F.regexp_extract(lowered, keyword_first, 1)
    before = F.regexp_extract(lowered, number_first, 1)
    first_form = after != F.lit("")
    return F.when(first_form, after).otherwise(before), first_form


def instalment_number(title: Column | str) -> Column:
    """The season, part or volume number a title carries, as digits; NULL when
    it has none (or the title is NULL)."""
    lowered = F.lower(_as(title))
    word, _ = _instalment_word(lowered)
    return F.when(word != F.lit(""), number_word_digits(word))


def instalment_key(title: Column | str, strict: bool = False) -> Column:
    """Match key that keeps instalments apart: lower-case, move the instalment
    number to the end in digits, cut at the first bracket, drop punctuation,
    collapse spaces. NULL stays NULL. ``strict`` takes keywords and numbers only as
    whole words, and reads ``ninth`` too."""
    lowered = F.lower(_as(title))
    word, first_form = _instalment_word(lowered, strict)
    _, _, keyword_first, number_first = _instalment_patterns(strict)
    without = F.when(first_form, F.regexp_replace(lowered, keyword_first, "")).otherwise(
        F.regexp_replace(lowered, number_first, "")
    )
    cut = F.regexp_extract(without, BEFORE_BRACKET, 0)
    appended = F.concat(cut, F.lit(" "), number_word_digits(word))
    return clean_text(appended)


def clean_text(text: Column, to: str = " ") -> Column:
    """Delete punctuation, turn runs of two or more spaces into ``to``, trim spaces."""
    no_punct = F.regexp_replace(text, PUNCTUATION, "")
    return F.trim(F.regexp_replace(no_punct, " {2,}", to))


def series_key(title: Column | str, to: str = " ") -> Column:
    """Match key that folds seasons, volumes and editions of a series together.
    NULL stays NULL. Runs of spaces become ``to``; an empty one joins the words up."""
    cut = F.regexp_extract(F.lower(_as(title)), BEFORE_BRACKET, 0)
    no_marker = F.regexp_replace(cut, SERIES_TRAILING_MARKER, "")
    segment = F.regexp_extract(no_marker, SERIES_LAST_SEGMENT, 0)
    packaging = "|".join(SERIES_PACKAGING_WORDS)
    dropped = F.when(
        segment.rlike(packaging), F.regexp_replace(no_marker, SERIES_LAST_SEGMENT, "")
    ).otherwise(no_marker)
    return clean_text(dropped, to)


def release_year(title: Column | str) -> Column:
    """Year from the first parenthesised number starting with 1 or 2: its first
    four characters when they are four digits, else NULL (``(12345)`` gives
    1234, ``(12)`` gives NULL even if a real year follows)."""
    digits = F.regexp_extract(_as(title), PAREN_NUMBER, 1)
    return F.when(F.length(digits) >= 4, F.substring(digits, 1, 4).try_cast("int"))


def stored_title(title: Column | str, width: int | None = STORED_TITLE_WIDTH) -> Column:
    """The title as stored in a fixed-width column: its first ``width``
    characters, not trimmed again. ``width=None`` keeps it whole."""
    c = _as(title)
    return c if width is None else F.substring(c, 1, width)
