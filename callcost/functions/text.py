"""Text normalisation used to compare people, channels and files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_white_space(col: str | Column) -> Column:
    """The text without leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def lower_stripped(col: str | Column) -> Column:
    """Lower-cased text without surrounding white space; an empty result stays empty."""
    return F.lower(strip_white_space(col))


def normalized_email(col: str | Column) -> Column:
    """Email without surrounding white space, lower-cased; NULL when empty."""
    e = lower_stripped(col)
    return F.when(e != F.lit(""), e)


def email_domain(email: str | Column) -> Column:
    """Text after the last '@' of an (already normalised) email; NULL without an '@'."""
    e = _c(email)
    return F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", -1))


def normalized_phone(col: str | Column, min_digits: int = 7, max_digits: int = 15) -> Column:
    """Digits of a phone number, kept only when their count is in range."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    n = F.length(digits)
    return F.when((n >= min_digits) & (n <= max_digits), digits)


def normalized_label(col: str | Column) -> Column:
    """Label without surrounding white space, lower-cased; NULL stays NULL."""
    return lower_stripped(col)


def folder_of(url: str | Column) -> Column:
    """A URL up to and including its last '/'; the whole text when it has none."""
    u = _c(url)
    return F.regexp_extract(u, r"^(.*/)", 1)


def sha256_hex(col: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a text."""
    return F.sha2(_c(col), 256)


def is_blank(col: str | Column) -> Column:
    """True when the text holds no characters other than white space."""
    return F.regexp_replace(_c(col), r"^\s+", "") == F.lit("")
