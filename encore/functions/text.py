"""Name keys, credit parsing and label classifiers as Spark column expressions.

All functions take and return ``Column`` objects so they run inside whole-stage
code generation; only the accent fold (``fold_lower``) leaves the JVM.  Regular
expressions use ``(?dU)`` so that Java's whitespace, word and line-end rules
agree with the Unicode rules the definitions are written in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions.fold import fold_lower, fold_lower_array

# Unicode white space as str.isspace() sees it (the information separators included), each character written out: Java
# tests such a class far faster than its Unicode \\s, and ``btrim`` needs no regular expression at all.
WS_CHARS = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028,
                             0x2029, 0x202F, 0x205F, 0x3000)))
WS = r"[\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WS_BUT_SPACE = WS.replace(r"\x20", r"\x1f")
_FLAGS = "(?dU)"


def _lit_list(values: Iterable[str]) -> list[Column]:
    return [F.lit(v) for v in values]


def ws_trim(col: Column) -> Column:
    """Remove outer Unicode white space."""
    return F.btrim(col, F.lit(WS_CHARS))


def is_blank(col: Column) -> Column:
    """True for null or white-space-only text."""
    return col.isNull() | (ws_trim(col) == "")


def collapse_ws(col: Column) -> Column:
    """Collapse white-space runs to one space and trim; single spaces are no match, so most texts stay untouched."""
    return F.btrim(F.regexp_replace(col, f"{WS}{{2,}}|{WS_BUT_SPACE}", " "), F.lit(" "))


def strip_chars(col: Column, chars: str) -> Column:
    """Strip any of ``chars`` from both ends (like ``str.strip(chars)``)."""
    return F.btrim(col, F.lit(chars))


def display_key(col: Column) -> Column:
    """Stored identity of an artist name: folded, lower-cased, tidied; empty is null."""
    trimmed = ws_trim(col)
    return display_key_of_folded(trimmed, fold_lower(trimmed))


def display_key_of_folded(trimmed: Column, folded_lower: Column) -> Column:
    """``display_key`` given the trimmed text and its accent-folded lower case."""
    return display_key_of_tidy(trimmed, tidy_name(folded_lower))


def tidy_name(col: Column) -> Column:
    """A name with single spaces and without outer quotes and full stops."""
    return strip_chars(collapse_ws(col), P.QUOTE_CHARS)


def display_key_of_tidy(trimmed: Column, tidy: Column) -> Column:
    """``display_key`` given the trimmed text and the tidied form of its accent-folded lower case."""
    return (
        F.when(trimmed == "", F.lit(None).cast("string"))
        .when(tidy == "", F.lit(None).cast("string"))
        .when(tidy.contains(P.VARIOUS_ARTISTS), F.lit(P.VARIOUS_ARTISTS))
        .otherwise(tidy)
    )


def match_key(col: Column) -> Column:
    """Looser lookup key: fold, '&' as 'and', punctuation to spaces, no word 'the'."""
    return match_key_of_folded(fold_lower(ws_trim(col)))


def match_key_of_folded(folded_lower: Column) -> Column:
    """``match_key`` given the accent-folded lower case of the text."""
    words = F.regexp_replace(F.replace(folded_lower, F.lit("&"), F.lit(" and ")), r"[^a-z0-9\p{L}\p{N}]+", " ")
    return F.nullif(F.btrim(F.regexp_replace(words, r"(^| )the(?= |\z)", ""), F.lit(" ")), F.lit(""))


def is_placeholder_key(key: Column, placeholders: Sequence[str] = P.PLACEHOLDER_KEYS) -> Column:
    """True when a match key names no real entity (false for null)."""
    return F.coalesce(key.isin(*_lit_list(placeholders)), F.lit(False))


def is_placeholder(col: Column, placeholders: Sequence[str] = P.PLACEHOLDER_KEYS) -> Column:
    """True when a credit's match key is a placeholder credit."""
    return is_placeholder_key(match_key(col), placeholders)


def _role_pattern(roles: Sequence[str]) -> str:
    """One trailing role word, singular or plural, with an optional comma before it."""
    return f"(?idU){WS}*+,?{WS}*+(?:" + "|".join(roles) + f")s?{WS}*+$"


_TRAILING_PAREN = rf"{_FLAGS}{WS}*\([^\n]*\){WS}*$"


def strip_role_suffix(col: Column, roles: Sequence[str] = P.ROLE_WORDS) -> Column:
    """Remove trailing role words and trailing parentheticals until nothing changes.

    Each step removes at most one of either.  A text has no more steps to make than it holds role words and closing
    brackets.
    """
    role_re = _role_pattern(roles)
    start = ws_trim(col)
    steps = F.regexp_count(start, F.lit("(?i)" + "|".join(roles))) + F.regexp_count(start, F.lit(r"\)")) + 1

    def step(acc: Column, _i: Column) -> Column:
        without_role = ws_trim(F.regexp_replace(acc, role_re, ""))
        return ws_trim(F.regexp_replace(without_role, _TRAILING_PAREN, ""))

    fixpoint = F.aggregate(F.sequence(F.lit(1), steps), start, step)
    return strip_chars(fixpoint, " ,;.")


SPLIT_PATTERN = (
    rf"(?iU){WS}*(?:&|,|/|\band\b|\bfeaturing\b|\bfeat\.?|\bwith\b| x ){WS}*"
)


def split_credit(col: Column, roles: Sequence[str] = P.ROLE_WORDS) -> Column:
    """Array of candidate names of a collaborative credit, in credit order.

    Blank credits give an empty array; every piece is role-stripped and empty
    pieces are dropped.
    """
    pieces = F.split(ws_trim(col), SPLIT_PATTERN)
    stripped = F.transform(pieces, lambda p: strip_role_suffix(p, roles))
    parts = F.filter(stripped, lambda p: p != "")
    return F.when(is_blank(col), F.array().cast("array<string>")).otherwise(parts)


WORKERS_PAREN = rf"{_FLAGS}\(([^()]+)\){WS}*(?:\(\w\))?{WS}*$"


def workers_parenthetical(col: Column, roles: Sequence[str] = P.ROLE_WORDS) -> Column:
    """Role-stripped text of the final parenthetical of a workers text, or null."""
    inner = F.regexp_extract(ws_trim(col), WORKERS_PAREN, 1)
    stripped = strip_role_suffix(inner, roles)
    return F.when(is_blank(col) | (inner == "") | (stripped == ""), F.lit(None).cast("string")).otherwise(stripped)


def workers_credit(
    col: Column,
    roles: Sequence[str] = P.ROLE_WORDS,
    generic: Sequence[str] = P.GENERIC_CREDITS + P.GENERIC_MARKERS,
    placeholders: Sequence[str] = P.PLACEHOLDER_KEYS,
) -> Column:
    """The performing artist named at the end of a workers text, or null."""
    candidate = workers_parenthetical(col, roles)
    key = F.coalesce(match_key(candidate), F.lit(""))
    rejected = (
        key.rlike("^[a-z]$")
        | key.isin(*_lit_list(generic))
        | key.isin(*_lit_list(placeholders))
    )
    return F.when(rejected, F.lit(None).cast("string")).otherwise(candidate)


_NON_CLASSICAL = r"(?iU)\bnon\s*[-\s]?\s*classical\b"


def category_clean(col: Column) -> Column:
    """Standardised award category label; producer-of-the-year spellings merged."""
    text = F.regexp_replace(col, rf"{_FLAGS}{WS}*\([^\n]*?\)", " ")
    text = F.regexp_replace(text, _NON_CLASSICAL, "Non-Classical")
    text = ws_trim(F.regexp_replace(text, f"{_FLAGS}{WS}+", " "))
    text = ws_trim(strip_chars(text, ",;"))
    is_producer = text.rlike("(?iU)producer of the year")
    classical = text.rlike(r"(?iU)\bclassical\b") & ~text.rlike(_NON_CLASSICAL)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(is_producer & classical, F.lit(P.PRODUCER_CLASSICAL))
        .when(is_producer, F.lit(P.PRODUCER_NON_CLASSICAL))
        .when(text == "", F.lit(None).cast("string"))
        .otherwise(text)
    )


def category_family(
    clean: Column,
    rules: Sequence[tuple[str, str]] = P.CATEGORY_FAMILY_RULES + P.CATEGORY_FAMILY_EXTENSION_RULES,
    default: str = "Other",
) -> Column:
    """First family whose pattern occurs in the cleaned label, else ``default``."""
    expr = None
    for name, pattern in rules:
        cond = clean.rlike("(?iU)" + pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def genre_map_literal(groups: dict[str, Sequence[str]] = P.GENRE_GROUPS) -> Column:
    pairs: list[Column] = []
    for family, genres in groups.items():
        for genre in genres:
            pairs += [F.lit(genre), F.lit(family)]
    return F.create_map(*pairs)


def genre_family(col: Column, groups: dict[str, Sequence[str]] = P.GENRE_GROUPS) -> Column:
    """Family of an exact genre label through the fixed dictionary, else 'Other'."""
    return F.coalesce(F.try_element_at(genre_map_literal(groups), col), F.lit("Other"))


def recognition_tier(method: Column, source: Column, category: Column, family: Column) -> Column:
    """A / B / C / none grade of an award's artist link."""
    craft = F.coalesce(category, F.lit("")).rlike("(?iU)" + P.TIER_C_CATEGORY_PATTERN)
    return (
        F.when((method == "none") | (source == "none"), F.lit("none"))
        .when((family == "Production & Technical") | craft, F.lit("C"))
        .when(source == "workers", F.lit("B"))
        .when(source.isin("credit", "nominee"), F.lit("A"))
        .otherwise(F.lit("none"))
    )


def is_nominee_category(category: Column) -> Column:
    return F.coalesce(category.rlike("(?iU)" + P.NOMINEE_CATEGORY_PATTERN), F.lit(False))


def is_song_type_category(clean: Column) -> Column:
    return F.coalesce(clean, F.lit("")).rlike("(?iU)" + P.SONG_TYPE_CATEGORY_PATTERN)
