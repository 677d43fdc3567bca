"""Typed readings of vendor text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nodal.schemas import PRICE


_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text) -> Column:
    """Decimal value of a price text, surrounding spaces ignored, else null.

    Empty text, ``n/a``, currency signs and thousands separators give null.
    """
    return F.when(F.trim(_c(text)).rlike(_NUMBER), _c(text).try_cast(PRICE))


def parse_price_double(text) -> Column:
    """Price text as a double; null unless it is a finite number in plain or exponent notation."""
    t = F.trim(_c(text))
    v = t.try_cast("double")
    return F.when(t.rlike(_NUMBER) & (F.abs(v) < float("inf")), v)


def load_number(load_id) -> Column:
    """A load id (Unix seconds with decimals) as a comparable decimal."""
    return _c(load_id).try_cast("decimal(38,9)")


def load_time(load_id) -> Column:
    """A load id read as seconds since 1970-01-01 UTC, microseconds kept."""
    micros = (load_number(load_id) * 1_000_000).cast("decimal(38,0)").cast("bigint")
    return F.timestamp_micros(micros)
