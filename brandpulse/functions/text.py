"""Text cleaning profiles and text predicates as native Spark column expressions.

Three cleaning profiles exist because the collectors, the scoring jobs and the
training job were written separately and clean differently:

* ``tweet``    (scoring of the tweets topic): removes links, ``.com`` tails and
  ``youtu.be/`` links, tags and mentions, lower-cases, keeps ASCII letters and
  white space, collapses white space. Null becomes ''.
* ``forum``    (scoring of forum messages): a narrower link rule, plus emoji,
  ``![gif]`` and ``[deleted]`` markers; otherwise as ``tweet``. Null becomes ''.
* ``training`` (training data): a third link rule, ASCII character classes and
  no white-space collapsing; null stays null.

Every profile is a chain of ``regexp_replace`` calls, so cleaning runs inside
whole-stage code generation with no Python worker. Java's ``\\s`` and ``\\w``
are ASCII-only, so the profiles that mirror Unicode-aware rules spell their
classes out; the same classes work in DuckDB's regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character-class bodies (to be placed inside [...]).
UNICODE_SPACE = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
ASCII_SPACE = r"\t-\r "
# A Unicode word character: letters, digits and underscore.
UNICODE_WORD = r"[\p{L}\p{N}_]"
ASCII_WORD = r"[A-Za-z0-9_]"
# The emoji blocks the forum collector rejects and the forum profile removes.
EMOJI = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F800}-\x{1FAFF}]"

_U_NONSPACE = f"[^{UNICODE_SPACE}]"
_A_NONSPACE = f"[^{ASCII_SPACE}]"

TWEET_LINKS = (rf"https?://{_U_NONSPACE}+|www\.{_U_NONSPACE}+|\.com{_U_NONSPACE}+"
               rf"|youtu\.be/{_U_NONSPACE}+")
FORUM_LINKS = rf"https?://{_U_NONSPACE}+|www\.{_U_NONSPACE}+"
TRAINING_LINKS = (rf"https?://{_A_NONSPACE}+|www\.{_A_NONSPACE}+|S+\.com{_A_NONSPACE}+"
                  rf"|youtu\.be/{_A_NONSPACE}+")
UNICODE_TAGS = rf"[@#]{UNICODE_WORD}+"
ASCII_TAGS = rf"[@#]{ASCII_WORD}+"
GIF_MARKER = r"!\[gif\]"
DELETED_MARKER = r"\[deleted\]"
# Anything that makes the forum collector drop a text.
IRRELEVANT = f"{FORUM_LINKS}|{EMOJI}|{GIF_MARKER}|{DELETED_MARKER}"

PROFILES = ("tweet", "forum", "training")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finish_unicode(c: Column) -> Column:
    c = F.lower(c)
    c = F.regexp_replace(c, f"[^a-zA-Z{UNICODE_SPACE}]", "")
    c = F.regexp_replace(c, f"[{UNICODE_SPACE}]+", " ")
    return F.coalesce(F.trim(c), F.lit(""))


def clean_tweet(text: Column | str) -> Column:
    """The tweet profile; output holds only a-z and single inner spaces."""
    c = F.regexp_replace(_col(text), TWEET_LINKS, "")
    c = F.regexp_replace(c, UNICODE_TAGS, "")
    return _finish_unicode(c)


def clean_forum(text: Column | str) -> Column:
    """The forum profile; output holds only a-z and single inner spaces."""
    c = F.regexp_replace(_col(text), FORUM_LINKS, "")
    c = F.regexp_replace(c, EMOJI, "")
    c = F.regexp_replace(c, GIF_MARKER, "")
    c = F.regexp_replace(c, DELETED_MARKER, "")
    c = F.regexp_replace(c, UNICODE_TAGS, "")
    return _finish_unicode(c)


def clean_training(text: Column | str) -> Column:
    """The training profile: ASCII classes, no collapsing, null stays null."""
    c = F.regexp_replace(_col(text), TRAINING_LINKS, "")
    c = F.regexp_replace(c, ASCII_TAGS, "")
    c = F.lower(c)
    return F.regexp_replace(c, f"[^a-zA-Z{ASCII_SPACE}]", "")


def clean(text: Column | str, profile: str) -> Column:
    """Clean ``text`` with the named profile (``tweet``, ``forum`` or ``training``)."""
    if profile == "tweet":
        return clean_tweet(text)
    if profile == "forum":
        return clean_forum(text)
    if profile == "training":
        return clean_training(text)
    raise ValueError(f"unknown cleaning profile {profile!r}; expected one of {PROFILES}")


def is_relevant(text: Column | str) -> Column:
    """False for null text and for text with a link, an emoji, a GIF or ``[deleted]``."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(False)).otherwise(~c.rlike(IRRELEVANT))


def split_spaces(text: Column | str) -> Column:
    """Split on single spaces; '' gives one empty token."""
    return F.split(_col(text), " ", -1)


def utc_day(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date holding an epoch-seconds value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / F.lit(86400)).cast("int"))


def utc_day_string(epoch_seconds: Column | str) -> Column:
    """``utc_day`` written as ``yyyy-MM-dd``."""
    return utc_day(epoch_seconds).cast("string")


def parse_day(text: Column | str) -> Column:
    """A strict ``yyyy-MM-dd`` parse; anything else, such as Feb 30, gives null."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def trimmed_product(product: Column | str) -> Column:
    """A product name in lower case without surrounding white space; null stays null."""
    return F.lower(F.regexp_replace(_col(product), f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", ""))


def normalized_product(product: Column | str) -> Column:
    """Product names compared without case and surrounding spaces; blank gives null."""
    p = trimmed_product(product)
    return F.when(p != F.lit(""), p)
