"""Volume conversion to US gallons."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factor to US gallons for each unit that meters report in.
GALLONS_PER_UNIT = {
    "Gallons": Decimal("1"),
    "Liters": Decimal("0.264172"),
    "Cubic_Feet": Decimal("7.480519"),
}


def has_known_unit(factors: Mapping[str, Decimal] = GALLONS_PER_UNIT) -> Column:
    """Return true if `flow_unit` exactly matches a convertible unit. Never returns null."""
    return F.col("flow_unit").isNotNull() & F.col("flow_unit").isin(*factors)


def flow_in_gallons(factors: Mapping[str, Decimal] = GALLONS_PER_UNIT) -> Column:
    """Convert `flow` to gallons as an unrounded decimal, or null if `flow_unit` is unknown."""
    unit = F.col("flow_unit")
    factor = F.coalesce(
        *(F.when(unit == name, F.lit(value)) for name, value in factors.items())
    )
    return F.col("flow") * factor
