"""Identifier rules: usable user ids, article ids in URLs, partner codes.

These are the identifier-cleaning rules of the log pipeline expressed as
column expressions, so that one ``withColumns`` applies them to a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An article id inside a clicked URL: an optional ASCII letter, then 15 or
# more digits, then any one character and "html".  The id is group 1.
ITEM_IN_URL = r"(?s)([a-zA-Z]?[0-9]{15,}).html"

# How many leading characters of a URL are skipped before the id search.
URL_SKIP = 2

# Optional sign followed only by digits; also true for "" and a lone sign.
INTEGER_PATTERN = r"\A[-+]?[0-9]*\z"

# Only ASCII letters, digits, "_", "|" and "-"; also true for "".
TOKEN_PATTERN = r"\A[A-Za-z0-9_|-]*\z"

# A six-character date yyMMdd: the year is two digits, "+" and a digit, or
# "-0"; the month is 01 to 12 and the day 01 to 31, with no calendar check.
DATE6_PATTERN = r"(?:[0-9]{2}|\+[0-9]|-0)(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"

# One to five such dates at the very end, with at least one character before.
TRAILING_DATES = r"(?s)(?<=.)(?:" + DATE6_PATTERN + r"){1,5}\z"

# Characters removed from a partner code before the date suffix is stripped.
QID_DROPPED_CHARS = "\\'"


def is_valid_uid(uid: Column) -> Column:
    """True when the user id is usable: not NULL, not empty, not "null" in any case.

    Nothing is trimmed, so " null" and "u1 " are usable ids.
    """
    return uid.isNotNull() & (uid != "") & (F.lower(uid) != "null")


def item_from_url(url: Column) -> Column:
    """The article id a clicked URL points to, or NULL.

    The first two characters of the URL are skipped, then the leftmost match
    of :data:`ITEM_IN_URL` gives the id.  A URL shorter than three characters
    or without a match gives NULL.
    """
    rest = F.substring(url, URL_SKIP + 1, 1 << 30)
    return F.nullif(F.regexp_extract(rest, ITEM_IN_URL, 1), F.lit(""))


def strip_trailing_dates(text: Column) -> Column:
    """``text`` without the longest run of one to five yyMMdd dates at its end,
    provided at least one character stays."""
    return F.regexp_replace(text, TRAILING_DATES, "")


def clean_qid(qid: Column) -> Column:
    """Partner code with backslashes and single quotes removed, then trailing dates."""
    return strip_trailing_dates(F.translate(qid, QID_DROPPED_CHARS, ""))


def is_token(text: Column) -> Column:
    """True when ``text`` holds only ASCII letters, digits, "-", "_" and "|"."""
    return text.rlike(TOKEN_PATTERN)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional sign followed only by digits."""
    return text.rlike(INTEGER_PATTERN)


def regexp_group_after(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``, searching from offset ``group``.

    NULL for NULL or empty input, or when there is no match.  This is the
    general form of :func:`item_from_url`, whose search skips two characters.
    """
    rest = F.substring(text, group + 1, 1 << 30)
    return F.when(
        text.isNotNull() & (text != "") & rest.rlike(pattern),
        F.regexp_extract(rest, pattern, group),
    )
