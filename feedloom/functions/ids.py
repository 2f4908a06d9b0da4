"""Id and text cleaning: null tokens, the '-1' sentinel and strict integer parsing.

Ids are kept as exact text: '07', ' 7' and '7' are three different keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.config import NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the raw value is NULL or exactly one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def is_present(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the raw value is neither NULL nor a null token (never NULL itself)."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(tokens))


def clean(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value itself, or NULL when it is a null token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def or_sentinel(c: Column | str, sentinel: str = "-1", tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace a missing value with a text sentinel, so that the line is still counted."""
    return F.coalesce(clean(c, tokens), F.lit(sentinel))


def plain_id(c: Column | str) -> Column:
    """An id without spaces at its ends and, if only digits are left, without leading zeros.

    A null token and an empty id are NULL, so ' 07', '7' and '007' are one id and 'NA ' none.
    """
    c = F.regexp_replace(F.trim(_col(c)), r"\A0+([0-9]+)\z", "$1")
    return F.when(c != "", clean(c))


def strict_integer(c: Column | str, what: str, dtype: str = "decimal(38,0)") -> Column:
    """Parse text as an integer; surrounding spaces and leading zeros are allowed.

    Any other text makes the job fail with a message naming ``what``, rather than
    silently becoming NULL.
    """
    c = _col(c)
    ok = c.rlike(r"^\s*[+-]?[0-9]+\s*$")
    return F.when(c.isNull(), F.lit(None).cast(dtype)).when(
        ok, F.trim(c).cast(dtype)
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast(dtype))
