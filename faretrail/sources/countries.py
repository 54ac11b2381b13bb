"""Default country dimension, used when the caller does not provide one."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.runtime import create_literal_df
from faretrail.schemas import COUNTRY_CODES


def load_iso_countries(spark: SparkSession) -> DataFrame:
    """Load the ISO 3166-1 alpha-2 to alpha-3 country code mapping from the Java runtime."""
    locale = spark._jvm.java.util.Locale
    codes = [
        (alpha2, locale("", alpha2).getISO3Country())
        for alpha2 in locale.getISOCountries()
    ]
    return create_literal_df(spark, codes, COUNTRY_CODES)
