"""Text parsing: symbols from file URIs, currency and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticker_from_path(path) -> Column:
    """The last segment of a file URI, with %XX escapes decoded as UTF-8.

    A literal '+' stays a '+' (it is escaped before decoding, because URL
    decoding would turn it into a space).  The extension is kept and a name of
    any length is accepted.  Malformed escapes give NULL.
    """
    last = F.substring_index(_col(path), "/", -1)
    return F.try_url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def symbol_from_ticker(ticker) -> Column:
    """The ticker with one trailing '.csv' (any case) removed."""
    return F.regexp_replace(_col(ticker), r"(?i)\.csv$", "")


# A plain decimal: optional minus, digits with an optional fraction, or a bare fraction.
_MONEY_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Statement values: optional sign, digits, optional decimals.
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def parse_money(text) -> Column:
    """Currency text to double: every '$' and ',' removed, surrounding blanks ignored.

    '$1,234.50' -> 1234.5, '-$5.50' -> -5.5, ' $7.00 ' -> 7.0.  Anything that is
    not then a plain decimal ('n/a', '', '(5.00)') or NULL gives NULL.
    """
    cleaned = F.trim(F.regexp_replace(_col(text), r"[$,]", ""))
    return F.when(cleaned.rlike(_MONEY_PATTERN), cleaned.try_cast("double"))


def parse_decimal_text(text) -> Column:
    """Number text ('-872364300', ' 12.5 ') to double; 'None', empty or other text gives NULL."""
    cleaned = F.trim(_col(text))
    return F.when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast("double"))
