"""String normalisation and title matching, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks an escaped character while a search term is rewritten; a private-use code point.
_ESC = "\ue000"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_name(c: Column) -> Column:
    """Database names compare case-insensitively after trimming."""
    return F.lower(strip_ws(c))


def email_norm(c: Column) -> Column:
    """E-mail trimmed and lower-cased; NULL when missing or empty."""
    e = F.lower(strip_ws(c))
    return F.when(e != F.lit(""), e)


def tidy_words(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return strip_ws(F.regexp_replace(c, r"\s+", " "))


def digits_only(c: Column) -> Column:
    """The ASCII digits of a value, in order; NULL when there are none."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def _marked(term: Column) -> Column:
    # Consume escape pairs left to right, so '\\\\' is one escaped backslash.
    return F.regexp_replace(term, r"(?s)\\(.)", _ESC + "$1")


def contains_pattern(term: Column) -> tuple[Column, Column]:
    """Turn a search term into a LIKE pattern '%term%' with backslash escapes.

    In the term '%' matches any run, '_' one character and a backslash makes the
    next character literal. Returns (pattern, usable); usable is false when the
    term ends in a lone backslash, which matches nothing, and NULL for a NULL term.
    """
    marked = _marked(term)
    # Every escape pair is marked, so a backslash not right after a mark is a lone trailing one.
    usable = ~marked.rlike("(^|[^" + _ESC + "])\\\\")
    # An escaped wildcard or backslash stays escaped; any other escaped character is plain.
    kept = F.regexp_replace(marked, _ESC + r"([%_\\])", r"\\$1")
    plain = F.regexp_replace(kept, _ESC, "")
    return F.concat(F.lit("%"), plain, F.lit("%")), usable


def prepared_term(term: Column) -> dict[str, Column]:
    """Per-term parts of the title match, computed once per distinct term.

    usable: false for a trailing lone backslash, NULL for a NULL term; wild:
    the term has an unescaped wildcard; pattern: the lower-cased LIKE pattern;
    literal: the lower-cased plain text for terms without wildcards.
    """
    marked = _marked(term)
    pattern, usable = contains_pattern(term)
    return {
        "usable": usable,
        "wild": marked.rlike("(^|[^" + _ESC + "])[%_]"),
        "pattern": F.lower(pattern),
        "literal": F.lower(F.regexp_replace(marked, _ESC, "")),
    }


PIECE = 3


def term_pieces(term: Column) -> Column:
    """Stretches of up to three characters that every title matching the term must hold; an empty one if it has no plain text."""
    runs = F.split(F.lower(_marked(term)), "(?<!" + _ESC + ")[%_]")
    plain = F.transform(runs, lambda x: F.regexp_replace(x, _ESC, ""))
    return F.array_distinct(F.flatten(F.transform(plain, lambda x: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(x) - (PIECE - 1), F.lit(1))), lambda i: F.substr(x, i, F.lit(PIECE))))))


def title_pieces(title_lower: Column) -> Column:
    """Every distinct stretch of up to three characters of a lower-cased title, and the empty one."""
    places = F.sequence(F.lit(1), F.greatest(F.length(title_lower), F.lit(1)))

    def of_length(n: int) -> Column:
        return F.transform(places, lambda i: F.substr(title_lower, i, F.lit(n)))

    return F.array_distinct(F.concat(*[of_length(n) for n in range(PIECE + 1)]))


def matches_prepared(title_lower: Column, usable: Column, wild: Column, pattern: Column,
                     literal: Column) -> Column:
    """Title match from a lower-cased title and the parts of prepared_term.

    Terms without an unescaped wildcard, nearly all of them, are tested with a
    plain substring search; only wildcard terms go through LIKE, whose pattern
    is compiled per row when the term is a column.
    """
    found = F.when(wild, F.like(title_lower, pattern)).otherwise(F.instr(title_lower, literal) > 0)
    return usable & found


def title_matches(title: Column, term: Column) -> Column:
    """Case-insensitive containment of a search term in a title, wildcards honoured."""
    t = prepared_term(term)
    return matches_prepared(F.lower(title), t["usable"], t["wild"], t["pattern"], t["literal"])
