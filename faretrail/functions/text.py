"""Missing-value handling and number parsing and formatting for exported text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import DataType, IntegralType

from faretrail.schemas import DOUBLE

UNKNOWN_LOCATION = "(unknown)"


def nan_to_null(col_name: str) -> Column:
    """Replace the string ``NaN`` with null. ``NA`` is preserved because it is a valid continent and country code."""
    return expr(f"nullif({col_name}, 'NaN')")


def normalize_geo_label(col_name: str) -> Column:
    """Replace null and the string ``NaN`` in a geo column with ``UNKNOWN_LOCATION``."""
    return coalesce(nan_to_null(col_name), lit(UNKNOWN_LOCATION))


def parse_plain_number(col_name: str, dtype: DataType = DOUBLE) -> Column:
    """Parse a string column as ``dtype``; null for whitespace, exponents, and non-numeric or out-of-range values."""
    pattern = r"\d+" if isinstance(dtype, IntegralType) else r"\d+(?:\.\d+)?"
    return expr(
        rf"IF({col_name} RLIKE r'\A[+-]?{pattern}\z', try_cast({col_name} AS {dtype.simpleString()}), NULL)"
    )


def format_plain_number(col_name: str) -> Column:
    """Format a double without scientific notation so it round-trips exactly through :func:`parse_plain_number`."""
    return expr(rf"""
        IF(contains(string({col_name}), 'E'),
           regexp_replace(format_string('%.340f', {col_name}), r'(\.\d+?)0*\z', '$1'),
           string({col_name}))""")
