"""Parse raw string columns into typed values.

Unparseable values become null and never raise, regardless of the session's ANSI mode. Jobs that
must reject such values count the ones that are non-null before parsing and null afterwards.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    substring_index,
    timestamp_add,
    unix_date,
    when,
)

MINUTES_PER_DAY = 24 * 60

# A plain cast is too lenient: it accepts NaN, Infinity, hex, tabs and suffixes such as "1d".
# The regex that rejects those is slow, so the two common formats, "0" and "12.0", bypass it.
_NUMBER_SQL = """
    CASE
        WHEN `{0}` = '0' THEN 0D
        WHEN (`{0}` LIKE '%.0' AND `{0}` >= '+') OR `{0}` NOT RLIKE '[^0-9.eE+ -]'
        THEN try_cast(`{0}` AS DOUBLE)
    END
"""
_INT_SQL = f"try_cast({_NUMBER_SQL} AS INT)"


def parse_number(column: str) -> Column:
    """Parse a decimal string as a double; allows a sign, fraction, exponent and space padding."""
    return expr(_NUMBER_SQL.format(column))


def parse_int(column: str) -> Column:
    """Parse a decimal string, truncating toward zero (``-0.5`` is 0); null on 32-bit overflow."""
    return expr(_INT_SQL.format(column))


def parse_strict_int(column: str) -> Column:
    """Parse an integer string with no fraction or exponent: ``0.0`` becomes null."""
    text = col(column)
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def parse_numeric_code(column: str) -> Column:
    """Normalize a code exported as a number to an integer string: ``0042.0`` becomes ``42``."""
    return parse_int(column).cast("string")


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    text = col(column)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_clock(column: str) -> Column:
    """Parse a numeric hhmm time as minutes after midnight; 2400 means end of day."""
    hhmm = parse_int(column)
    is_valid = hhmm.between(0, 2400) & (hhmm % 100 < 60)
    return when(is_valid, (hhmm / 100).cast("int") * 60 + hhmm % 100)


def parse_city(column: str) -> Column:
    """Extract the city from ``City, ST``: the text before the first comma, or the whole string."""
    return substring_index(column, ",", 1)


def parse_epoch_minute(date_column: str, time_column: str) -> Column:
    """Parse a date and hhmm time as minutes since the epoch, so arithmetic can cross midnight."""
    epoch_day = unix_date(parse_date(date_column)).cast("bigint")
    return epoch_day * MINUTES_PER_DAY + parse_clock(time_column)


def minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert epoch minutes to ``timestamp_ntz``, independent of the session time zone."""
    return timestamp_add(
        "MINUTE", epoch_minute, lit("1970-01-01").cast("timestamp_ntz")
    )
