"""Column expressions: every function maps Columns to a Column and stays in the JVM."""

from tickmeter.functions.text import (parse_decimal_text, parse_money, symbol_from_ticker,
                                      ticker_from_path)
from tickmeter.functions.time import (DATE_FORMAT, clock_seconds, day_night, days_ago, hour_start, parse_date,
                                      parse_timestamp, wall_seconds, weekend_flag)
from tickmeter.functions.numeric import finite, increase_flag, outside_limits

__all__ = [
    "parse_decimal_text", "parse_money", "symbol_from_ticker", "ticker_from_path",
    "DATE_FORMAT", "clock_seconds", "day_night", "days_ago", "hour_start", "parse_date",
    "parse_timestamp", "wall_seconds", "weekend_flag", "finite", "increase_flag", "outside_limits",
]
