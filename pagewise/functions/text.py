"""Text column helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Unicode white space, as Java regexes see it with UNICODE_CHARACTER_CLASS.
_WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True when ``c`` is null, empty or only white space."""
    return c.isNull() | F.regexp_like(c, F.lit(r"(?U)^\s*$"))


def has_text(c: Column) -> Column:
    """True when ``c`` is not null and holds something besides white space."""
    return c.isNotNull() & ~F.regexp_like(c, F.lit(r"(?U)^\s*$"))


def collapse_ws(c: Column) -> Column:
    """Trim and collapse every inner run of white space to one space."""
    return strip_ws(F.regexp_replace(c, r"(?U)\s+", " "))


def day_of(ts: Column) -> Column:
    """Truncate a timestamp to its UTC day, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(86400)) * F.lit(86400))


def hour_of(ts: Column) -> Column:
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def _name_key(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


def _search_key(s):
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@pandas_udf(T.StringType())
def name_key(s: pd.Series) -> pd.Series:
    """Registry comparison form: NFC, lower case, trimmed, inner white space collapsed to one space."""
    return s.map(_name_key, na_action="ignore")


@pandas_udf(T.StringType())
def search_key(s: pd.Series) -> pd.Series:
    """Search form: accents removed (NFD minus combining marks), lower case, white space runs as one space."""
    return s.map(_search_key, na_action="ignore")


#: A run of letters and digits, as Java regexes write it.
TERM = r"[\p{L}\p{Nd}]+"


def _in_word(ch: str) -> bool:
    category = unicodedata.category(ch)
    return category[0] == "L" or category == "Nd"


def whole_word_starts(text: str, phrase: str) -> Iterator[int]:
    """Where ``phrase`` occurs in ``text`` with no letter or digit directly before or after it; places may overlap."""
    at = text.find(phrase) if phrase else -1
    while at >= 0:
        end = at + len(phrase)
        if not (at and _in_word(text[at - 1])) and not (end < len(text) and _in_word(text[end])):
            yield at
        at = text.find(phrase, at + 1)


@pandas_udf(T.BooleanType())
def mentions(text: pd.Series, phrase: pd.Series) -> pd.Series:
    """Whether ``phrase`` occurs in ``text`` as whole words, both in search form; null for a null or empty phrase."""
    found = [next(whole_word_starts(t or "", p), None) is not None if p else None for t, p in zip(text, phrase)]
    return pd.Series(found, dtype="object")


@pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def mention_starts(text: pd.Series, phrases: pd.Series) -> pd.Series:
    """For each of the ``phrases``, where it occurs in ``text`` as whole words, both in search form."""
    return pd.Series([[list(whole_word_starts(t, p)) for p in ps] for t, ps in zip(text, phrases)], dtype="object")
