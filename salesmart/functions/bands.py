"""Lifecycle bands of a product's total units sold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage names and inclusive unit bounds: below 500, 500-2000, 2001-5000, anything else.
INTRODUCTION, GROWTH, MATURITY, DECLINE = "Introduction", "Growth", "Maturity", "Decline"
GROWTH_BOUNDS = (500, 2000)
MATURITY_BOUNDS = (2001, 5000)


def lifecycle_stage(units: Column) -> Column:
    """Band total units; a null total falls through to Decline, as does anything above 5000."""
    return (F.when(units < GROWTH_BOUNDS[0], INTRODUCTION)
            .when(units.between(*GROWTH_BOUNDS), GROWTH)
            .when(units.between(*MATURITY_BOUNDS), MATURITY)
            .otherwise(DECLINE))
