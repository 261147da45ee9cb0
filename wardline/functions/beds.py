"""Bed capacity and occupancy expressions over the stored measures."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, try_divide, when

from wardline import schema

# An ICU is considered near capacity at or above this occupancy rate.
STRAIN_THRESHOLD = 0.9


class BedType(NamedTuple):
    """A bed type and the names of its occupied and available columns."""

    name: str
    label: str
    occupied: str
    available: str

    def occupancy(self) -> Column:
        """Return the occupancy rate, or null if either measure is null or there are no beds."""
        return try_divide(self.occupied, self.available)

    def paired(self) -> tuple[Column, Column]:
        """Return occupied and available beds for ratios of sums; both are null if either is."""
        both_present = isnotnull(self.occupied) & isnotnull(self.available)
        return when(both_present, col(self.occupied)), when(
            both_present, col(self.available)
        )


ADULT = BedType("adult", "Adult", schema.ADULT_OCCUPIED, schema.ADULT_AVAILABLE)
PEDIATRIC = BedType(
    "pediatric", "Pediatric", schema.PEDIATRIC_OCCUPIED, schema.PEDIATRIC_AVAILABLE
)
ICU = BedType("icu", "ICU", schema.ICU_OCCUPIED, schema.ICU_AVAILABLE)
BED_TYPES = (ADULT, PEDIATRIC, ICU)


def total_occupied() -> Column:
    """Sum occupied beds across the three bed types; null if any is null."""
    return col(ADULT.occupied) + col(PEDIATRIC.occupied) + col(ICU.occupied)


def total_available() -> Column:
    """Sum available beds across the three bed types; null if any is null."""
    return col(ADULT.available) + col(PEDIATRIC.available) + col(ICU.available)


def total_occupancy() -> Column:
    """Return the overall occupancy rate, or null if any of the six measures is null."""
    return try_divide(total_occupied(), total_available())
