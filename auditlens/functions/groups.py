"""Group lists as text, pattern matching on that text, and group ids.

Users' groups are path-like names such as ``/Team North`` (a team),
``/North/Claims`` or ``/North - Claims`` (units of North).  Searches by group
work on the *text* of the whole list, so a pattern may span two elements or
the braces, and ``{}`` finds accounts without groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make an element quoted in the list text: white space
# (space, tab, newline, vertical tab, form feed, carriage return), comma,
# braces, double quote and backslash.
NEEDS_QUOTES = r'[ \t\n\x0B\f\r,{}"\\]'

# Prefix of a team name and of a unit written as "/Word - Unit"; both are
# dropped from a name before its id is formed, and every character that is
# not an ASCII letter, digit or underscore is then deleted.
ID_STRIP = r"^/Team |^/[A-Za-z0-9_]+ - |[^A-Za-z0-9_]"

# Maximal runs of ASCII word characters: an id occurs in a name as a whole
# word exactly when it equals one of these runs.
WORD_RUN = r"[A-Za-z0-9_]+"

LIKE_ESCAPE = "\\"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_element(e: Column) -> Column:
    """One element as it appears in the list text."""
    needs = (e == F.lit("")) | (F.lower(e) == F.lit("null")) | e.rlike(NEEDS_QUOTES)
    escaped = F.regexp_replace(e, r'(["\\])', r"\\$1")
    return F.when(needs, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(e)


def group_text(groups: Column | str = "groups") -> Column:
    """Render a group list as ``{e1,e2,...}``, leaving null elements out."""
    elements = F.transform(F.filter(_col(groups), lambda g: g.isNotNull()), quote_element)
    return F.concat(F.lit("{"), F.array_join(elements, ","), F.lit("}"))


def like_contains(pattern: Column | str) -> Column:
    """LIKE pattern finding ``pattern`` anywhere, after lower-casing it.

    ``%`` and ``_`` keep their wildcard meaning; a backslash is literal.
    """
    p = F.lower(_col(pattern) if not isinstance(pattern, str) else F.lit(pattern))
    return F.concat(F.lit("%"), F.regexp_replace(p, r"\\", r"\\\\"), F.lit("%"))


def text_matches(text: Column | str, pattern: Column | str) -> Column:
    """Whether a group text contains a pattern, ignoring case.

    ``pattern`` is a Python string (a fixed search) or a column (one pattern
    per row).
    """
    return F.like(F.lower(_col(text)), like_contains(pattern), F.lit(LIKE_ESCAPE))


def group_id(name: Column | str) -> Column:
    """Short id of a group name: ``/Team Far East`` -> ``FarEast``, ``/South - Fraud`` -> ``Fraud``."""
    return F.regexp_replace(_col(name), ID_STRIP, "")


def word_runs(name: Column | str) -> Column:
    """The name's runs of ASCII word characters, plus ``""`` if there is any.

    An id is a whole word of the name when it is one of these; the empty id
    counts as occurring in every name that has a word character.
    """
    runs = F.regexp_extract_all(_col(name), F.lit(WORD_RUN), 0)
    return F.when(F.size(runs) > 0, F.array_union(runs, F.array(F.lit("")))).otherwise(runs)
