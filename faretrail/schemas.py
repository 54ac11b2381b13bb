"""Explicit schemas for everything the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each required header of a daily export to the name and type of its column in the hits table.
EXPORT_COLUMNS = {
    "@timestamp": ("ts", TIME),
    "_id": ("hit_id", TEXT),
    "url_path": ("url_path", TEXT),
    "referer": ("referer", TEXT),
    "geoip.ip": ("ip_address", TEXT),
    "cookie": ("cookie", TEXT),
    "user_agent_string": ("user_agent", TEXT),
    "geoip.city_name": ("city_name", TEXT),
    "geoip.country_code2": ("country_code", TEXT),
    "geoip.country_name": ("country_name", TEXT),
    "geoip.continent_code": ("continent_code", TEXT),
    "geoip.latitude": ("latitude", DOUBLE),
    "geoip.longitude": ("longitude", DOUBLE),
    "geoip.timezone": ("timezone", TEXT),
    "http_method": ("http_method", TEXT),
    "response_code": ("response_code", INT),
    "response_size_bytes": ("response_size_bytes", BIGINT),
    "response_time_microseconds": ("response_time_us", BIGINT),
}

COORDINATES = ("latitude", "longitude")
GEO_COLUMNS = (
    "continent_code",
    "country_code",
    "country_name",
    "city_name",
    *COORDINATES,
    "timezone",
)

ACCESS_HITS = schema(
    row_ord=BIGINT,
    source_file=TEXT,
    **dict(EXPORT_COLUMNS.values()),
    customer=TEXT,
    env=TEXT,
)

STORED_SESSIONS = schema(
    id=BIGINT,
    ip_address=TEXT,
    session_id=TEXT,
    channel=TEXT,
    session_start_time=TIME,
    session_end_time=TIME,
    session_duration=BIGINT,
    first_step=INT,
    last_step=INT,
    num_pages_accessed=BIGINT,
    **dict.fromkeys(GEO_COLUMNS, TEXT),
    source_file=TEXT,
)

REQUIRED_SESSION_COLUMNS = (
    "id",
    "ip_address",
    "session_id",
    "channel",
    "session_start_time",
    "session_end_time",
)

FOLDER_LISTING = schema(
    file_name=TEXT, is_directory=BooleanType(), modified_at=TIME, header_line=TEXT
)
LOAD_LEDGER = schema(loaded_file=TEXT, loaded_date=TIME)
FUNNEL_STEPS = schema(step_number=BIGINT, step_name=TEXT)
URL_RULES = schema(
    rule_id=BIGINT, url_text=TEXT, also_text=TEXT, page=TEXT, step=INT, channel=TEXT
)
COUNTRY_CODES = schema(alpha2=TEXT, alpha3=TEXT)
