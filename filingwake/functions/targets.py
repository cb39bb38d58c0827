"""Compute returns and direction labels from two named price columns.

All results are null if either price is null or NaN, or if the earlier price is zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A return of at most half a percent in either direction is labeled flat.
FLAT_BAND = 0.005

# Spark orders NaN above every number, so without `nanvl` a NaN price would be labeled as an increase.
RETURN_FORMULA = "nanvl(try_divide({after}, {before}) - 1, NULL)"
DIRECTION_FORMULA = f"int({RETURN_FORMULA} > 0)"
BANDED_DIRECTION_FORMULA = (
    f"int({RETURN_FORMULA} > {{band}}) - int({RETURN_FORMULA} < -{{band}})"
)


def price_return(before_col: str, after_col: str) -> Column:
    """Compute the simple return, `after_col / before_col - 1`."""
    return expr(RETURN_FORMULA.format(before=before_col, after=after_col))


def direction(before_col: str, after_col: str) -> Column:
    """Return 1 if the price increased, or 0 if it decreased or was unchanged."""
    return expr(DIRECTION_FORMULA.format(before=before_col, after=after_col))


def banded_direction(
    before_col: str, after_col: str, band: float = FLAT_BAND
) -> Column:
    """Return 1 if the price return is above `band`, -1 if it is below `-band`, and 0 otherwise."""
    return expr(
        BANDED_DIRECTION_FORMULA.format(
            before=before_col, after=after_col, band=f"{band}D"
        )
    )
