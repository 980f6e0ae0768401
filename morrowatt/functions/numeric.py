"""Numeric expressions for loads, temperatures and errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outdoor temperature in Celsius at which buildings need neither heating nor cooling.
DEGREE_DAY_BASE_TEMP = 18.0


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def whole_megawatts(mw: str) -> Column:
    """Round half to even and cast to bigint, returning null on overflow."""
    limit = f"{float(2**63)}D"
    return F.expr(f"if({mw} >= -{limit} AND {mw} < {limit}, bigint(rint({mw})), NULL)")


def heating_degrees(temp: str = "temp", base: float = DEGREE_DAY_BASE_TEMP) -> Column:
    """Return degrees below the base temperature. A null temperature yields null, not zero."""
    return F.expr(f"if({temp} > {base}D, 0D, {base}D - {temp})")


def cooling_degrees(temp: str = "temp", base: float = DEGREE_DAY_BASE_TEMP) -> Column:
    """Return degrees above the base temperature. A null temperature yields null, not zero."""
    return F.expr(f"if({temp} < {base}D, 0D, {temp} - {base}D)")


def root_mean_square(error: str) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return F.expr(f"sqrt(avg(({error}) * ({error})))")


def clamped_mean(value: str) -> Column:
    """Aggregate function: return the mean clamped to [min, max], so constant input stays exact."""
    return F.expr(f"least(greatest(avg({value}), min({value})), max({value}))")
