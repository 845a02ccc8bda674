"""Column expressions that turn raw text into typed values.

Raw snapshot files carry every field as text, with junk such as ``n/a``,
``1,200`` (thousands separator) or ``37,5`` (comma decimal).  Spark's own
cast is lenient (it trims spaces and accepts ``1d`` or hex floats), so
numbers are first checked against a strict pattern and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text accepted by the parser, in one anchored pattern: plain decimal
# text (optional sign, digits with an optional point or a leading point,
# optional exponent), or the special values NaN and (signed) Infinity.
NUMBER_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

# The six listing metrics typed as doubles in the silver table.
METRIC_COLUMNS = (
    "accommodates",
    "availability_365",
    "number_of_reviews",
    "reviews_per_month",
    "estimated_occupancy_l365d",
    "estimated_revenue_l365d",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Double from plain decimal text; NULL for anything else, never an error."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def _at_most(value: Column | str, bound: float) -> Column:
    """Whether a value is neither NULL nor NaN, which compares as largest, and no farther than ``bound`` from zero.

    It names the value once: a filter works out the parsing behind it again for every mention.
    """
    return F.coalesce(F.abs(_col(value)) <= bound, F.lit(False))


def valid_latitude(lat: Column | str) -> Column:
    """Finite latitude within [-90, 90], bounds included."""
    return _at_most(lat, 90.0)


def valid_longitude(lon: Column | str) -> Column:
    """Finite longitude within [-180, 180], bounds included."""
    return _at_most(lon, 180.0)


def neighbourhood_key(primary: Column | str, fallback: Column | str) -> Column:
    """First non-NULL name, lower-cased, leading and trailing spaces removed."""
    return F.trim(F.lower(F.coalesce(_col(primary), _col(fallback))))


# Census GEO_ID of a tract: summary level 140, then "US" and the 11-digit id.
TRACT_GEO_PREFIX = "1400000US"
TRACT_GEOID_PATTERN = r"US([0-9]{11})\z"


def extract_tract_geoid(geo_id: Column | str) -> Column:
    """The 11 digits after ``US`` at the end of a GEO_ID; empty when absent."""
    return F.regexp_extract(_col(geo_id), TRACT_GEOID_PATTERN, 1)


def scrub_number(text: Column | str) -> Column:
    """Remove every non-digit and read the rest as a double; NULL if empty.

    ``250,000+`` reads as 250000 and ``2,500-`` as 2500, as the income export
    intends; a decimal point or a minus sign is dropped as well.
    """
    digits = F.regexp_replace(_col(text), r"[^0-9]", "")
    return F.when(digits != "", digits.cast("double"))


def parse_price(text: Column | str) -> Column:
    """Nightly price such as ``$1,234.00`` as a double; NULL when not a price."""
    return parse_decimal(F.regexp_replace(_col(text), r"^\$|,", ""))


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct, longitude first: ``struct(x, y)``."""
    return F.struct(_col(lon).alias("x"), _col(lat).alias("y"))
