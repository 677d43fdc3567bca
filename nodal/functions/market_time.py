"""Market time: New York market dates and hour labels to UTC instants.

Hour ending 1 starts at local midnight. The start of hour ``h`` is local
midnight plus ``h - 1`` wall-clock hours, read as New York time. A local time
skipped in spring takes the standard-time offset and an ambiguous autumn time
the earlier (daylight) instant, which is how ``to_utc_timestamp`` resolves
them. Hours outside 1..24 roll into the neighbouring day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "America/New_York"
# Market dates are month/day/four-digit year; leading zeros are optional.
MARKET_DATE_PATTERN = "M/d/yyyy"
# Unix seconds of the first and last instants a timestamp can hold: years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_market_date(text) -> Column:
    """Text as month/day/four-digit year, else null."""
    return F.try_to_timestamp(_c(text), F.lit(MARKET_DATE_PATTERN)).cast("date")


def parse_hour(text) -> Column:
    """Hour label as an integer, else null (``02X`` is null)."""
    return _c(text).try_cast("bigint")


def market_hour_start(market_date, hour_ending, zone: str = MARKET_ZONE) -> Column:
    """UTC start of the market hour for a parsed date and an integer hour; null where no timestamp can hold it."""
    seconds = F.try_add(F.unix_date(_c(market_date)).cast("bigint") * 86400 - 3600, F.try_multiply(_c(hour_ending).cast("bigint"), F.lit(3600).cast("bigint")))
    wall = F.timestamp_seconds(F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds))
    return F.to_utc_timestamp(wall, zone)


def local_date(ts, zone: str = MARKET_ZONE) -> Column:
    """Calendar date of a UTC instant in the market zone."""
    return F.to_date(F.from_utc_timestamp(_c(ts), zone))


def local_midnight_utc(d, zone: str = MARKET_ZONE) -> Column:
    """UTC instant of local midnight at the start of a market date."""
    return F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(_c(d)).cast("bigint") * 86400), zone)


def day_length_hours(d, zone: str = MARKET_ZONE) -> Column:
    """Hours in the local calendar day: 23, 24 or 25 around clock changes."""
    start = local_midnight_utc(d, zone)
    end = local_midnight_utc(F.date_add(_c(d), 1), zone)
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("bigint")


def utc_text(ts) -> Column:
    """A UTC instant as ``yyyy-MM-dd HH:mm:ss+00:00``, the wire format of events."""
    return F.concat(F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
