"""Column expressions for parsing, validating and deriving weather measures."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from galewatch.functions import ColumnOrName, column

_PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, allowing an optional sign, fraction and surrounding spaces.

    Return null for decimal commas, exponents, units and tokens such as ``NaN``.
    """
    text = column(text)
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < float("inf"), value)


class ValidRange(NamedTuple):
    """The inclusive range of values that a working sensor can report."""

    low: float
    high: float

    def holds(self, value: ColumnOrName) -> Column:
        return column(value).between(self.low, self.high)

    def keep(self, value: ColumnOrName) -> Column:
        """Replace out-of-range values with null."""
        return F.when(self.holds(value), column(value))


TEMPERATURE_RANGE = ValidRange(-90, 60)
FREEZING_RANGE = ValidRange(-90, 0)
WIND_RANGE = ValidRange(0, 400)
HUMIDITY_RANGE = ValidRange(0, 100)
PRESSURE_RANGE = ValidRange(850, 1100)

# Wind chill applies below this temperature (°C), and changes formula at this wind speed (km/h).
WIND_CHILL_TEMP_THRESHOLD = 10
CALM_WIND_THRESHOLD = 4.8


def feels_like(temperature: ColumnOrName, wind_speed: ColumnOrName) -> Column:
    """Compute the wind chill index to one decimal, falling back to the temperature where it does not apply.

    The two formulas are discontinuous at a wind speed of 4.8, and neither covers exactly that value.
    This is kept for compatibility, as station feed consumers already store values computed this way.
    """
    t, v = column(temperature), column(wind_speed)
    wind_chill = F.when(
        v > CALM_WIND_THRESHOLD,
        13.12 + 0.6215 * t + (0.3965 * t - 11.37) * F.pow(v, 0.16),
    ).when(v < CALM_WIND_THRESHOLD, t + (0.1345 * t - 1.59) * v)
    return F.coalesce(F.when(t < WIND_CHILL_TEMP_THRESHOLD, F.round(wind_chill, 1)), t)
