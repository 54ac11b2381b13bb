"""Test data builders. All IP addresses, cookies and locations are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faretrail import schemas
from faretrail.operators.enrich import enrich
from faretrail.runtime import create_literal_df
from faretrail.settings import DEFAULT_SITE, DEFAULT_URL_RULES, FUNNEL_STEPS

# Just before the daylight saving gap (02:00-03:00) in the test Spark session's time zone.
T0 = datetime(2024, 3, 10, 1, 45)
PROXY_IP = "198.51.100.7"
ORIGIN = DEFAULT_SITE.origin

DESKTOP_URLS = {
    0: "/static/app.js",
    1: "/ApplicationStartAction.do",
    2: "/AirFareFamiliesForward.do",
    3: "/ItinerarySummary.do",
    4: "/TravelersDetailsForwardAction.do",
    5: "/PaymentForward.do",
    6: "/ConfirmationForward.do",
}
MOBILE_URLS = {
    0: "/palmobile/reservations/7/seats",
    2: "/palmobile/air-shopping/a",
    3: "/palmobile/cart/1",
    5: "/palmobile/reservations/7/payment",
    6: "/palmobile/reservations/7/confirmation",
}


def daily(day: int) -> str:
    """Return the export file name for the given day of March 2024."""
    return f"portal_access-p-pal-2024.03.{day:02d}.csv"


def cookie(token: str | int) -> str:
    return f"lang=en; JSESSIONID={token:_>32}.node1"


def hit(row_ord: int, step: int = 1, seconds: float = 0, **columns) -> dict:
    """Build a desktop hit on funnel step ``step``, ``seconds`` after ``T0``, in the default session."""
    return {
        "row_ord": row_ord,
        "source_file": daily(10),
        "ts": T0 + timedelta(seconds=seconds),
        "hit_id": f"hit{row_ord}",
        "url_path": DESKTOP_URLS[step],
        "ip_address": "192.0.2.1",
        "cookie": cookie("A"),
        **columns,
    }


def session(row_id: int, **columns) -> dict:
    """Build a one-minute stored session that ends at the first funnel step."""
    return {
        "id": row_id,
        "ip_address": "192.0.2.1",
        "session_id": f"s{row_id}",
        "channel": "CUI",
        "session_start_time": T0,
        "session_end_time": T0 + timedelta(minutes=1),
        "session_duration": 60,
        "first_step": 1,
        "last_step": 1,
        "num_pages_accessed": 2,
        "source_file": daily(10),
        **columns,
    }


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def enriched(spark: SparkSession, hits: Iterable[Mapping]) -> DataFrame:
    return enrich(create_df(spark, hits, schemas.ACCESS_HITS))


def write_table(
    path: Path, rows: Iterable[Mapping | Sequence], schema: StructType
) -> None:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_dataset(
    folder: Path, hits: Iterable[Mapping] = (), sessions: Iterable[Mapping] = ()
) -> str:
    """Write a dataset with the given hits and sessions, plus small dimension tables."""
    listing = [
        (daily(9), False, T0),
        (daily(11), True, T0),
        (daily(25), False, T0),
        (f"{daily(26)}\n", False, T0),
    ]
    tables = {
        "access_hits": (hits, schemas.ACCESS_HITS),
        "stored_sessions": (sessions, schemas.STORED_SESSIONS),
        "url_rules": (DEFAULT_URL_RULES[::-1], schemas.URL_RULES),
        "funnel_steps": (FUNNEL_STEPS, schemas.FUNNEL_STEPS),
        "country_codes": (
            [("NA", "NAM"), ("XA", "XAA"), ("QQ", "QQQ")],
            schemas.COUNTRY_CODES,
        ),
        "load_ledger": (
            [(daily(1), T0), (daily(9), None), (daily(10), T0)],
            schemas.LOAD_LEDGER,
        ),
        "log_files": (listing, schemas.FOLDER_LISTING),
    }
    for name, (rows, schema) in tables.items():
        write_table(folder / f"{name}.parquet", rows, schema)
    return str(folder)


def write_export(
    path: Path,
    lines: Iterable[Mapping | str],
    headers: Sequence[str] = tuple(schemas.EXPORT_COLUMNS),
    **dialect,
) -> None:
    """Write a CSV export. Each line is either a hit record or a raw string written verbatim."""
    column_names = [
        schemas.EXPORT_COLUMNS.get(header, (header,))[0] for header in headers
    ]
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, **{"lineterminator": "\n", **dialect})
        writer.writerow(headers)
        for line in lines:
            if isinstance(line, str):
                file.write(line + writer.dialect.lineterminator)
            else:
                writer.writerow([line.get(name) for name in column_names])


def _generate_edge_case_time(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid, so ties and exact 1-minute, 30-minute and 1-week gaps are common."""
    return T0 + timedelta(
        days=rng.choice([0, 0, 0, -1, 7, 15]),
        minutes=rng.choice([0, 0, 1, 15, 30, 60, 75, 555, 1335]),
        seconds=rng.choice([0, 0, 0, 1, 59]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def generate_edge_case_hits(count: int = 1500) -> list[dict]:
    """Generate hits with nulls in every nullable column, skewed so that about a third share one proxy IP."""
    rng = random.Random(1)
    urls = [*DESKTOP_URLS.values(), *MOBILE_URLS.values(), None, "", "/?a#b", "/é "]
    urls += [f"{DESKTOP_URLS[5]}#top", f"{MOBILE_URLS[3]}{DESKTOP_URLS[6]}"]
    urls += [
        f"{DESKTOP_URLS[2]}?{query}"
        for query in ("from=A&to=B", "xfrom=Z&to=A&from=B&to=C#x", "from=&to=B#from=A")
    ]
    referers = [
        None,
        "-",
        "://",
        "HTTPS://WWW.Ä.EXAMPLE:8/x",
        "http://a.example?b://c",
        "app://a.example",
        ORIGIN,
    ]
    hits = []
    for row_ord in rng.sample([*range(-count, count), 2**62, 2**62 + 1], count):
        is_proxied = rng.random() < 1 / 3
        visitor_id = rng.randrange(40)
        hits.append(
            {
                "row_ord": row_ord,
                "source_file": (
                    daily(10) if is_proxied else daily(rng.choice([9, 10, 10, 11, 17]))
                ),
                "ts": None if rng.random() < 0.03 else _generate_edge_case_time(rng),
                "hit_id": rng.choice(
                    [
                        None,
                        "",
                        "same",
                        "SAME",
                        f"h{rng.randrange(count)}",
                        f"h{row_ord}",
                    ]
                ),
                "url_path": rng.choice(urls),
                "referer": rng.choice(
                    [rng.choice(referers), f"{ORIGIN}{rng.choice(urls)}"]
                ),
                "ip_address": (
                    PROXY_IP
                    if is_proxied
                    else rng.choice([None, *[f"192.0.2.{visitor_id % 25}"] * 20])
                ),
                "cookie": (
                    None
                    if is_proxied
                    else rng.choice(
                        ["JSESSIONID=short", *[cookie(f"É{visitor_id}")] * 6]
                    )
                ),
                "user_agent": rng.choice(
                    [None, "Vista/1.0 (DeskOS)", "Vista/1.0 Mobile", "examplebot/2.0"]
                ),
                "city_name": rng.choice([None, None, "Ōra", "Bex"]),
                "country_code": rng.choice([None, "NA", "XA"]),
                "continent_code": rng.choice([None, "NA", "AS"]),
                "latitude": rng.choice([None, -0.5, 1e-5]),
                "response_code": rng.choice(
                    [None, 200, 200, 399, 400, 404, 499, 500, 599, 600]
                ),
                "response_size_bytes": rng.choice([None, 0, 2**33]),
                "response_time_us": rng.choice(
                    [None, 3_000_000, 3_000_001, 2**40, rng.randrange(-5, 10**6)]
                ),
                "customer": rng.choice([None, "PAL", "pal", "pal"]),
                "env": rng.choice([None, "production", "production"]),
            }
        )
    return hits


def generate_edge_case_sessions(count: int = 900) -> list[dict]:
    """Generate stored sessions with duplicates, negative durations, unknown steps and all missing-value markers."""
    rng = random.Random(2)
    coordinates = [
        None,
        "NaN",
        "-0.5",
        "0.5",
        "90",
        "90.01",
        "-180.0",
        "1e1",
        " 3",
        "Infinity",
    ]
    timezones = [
        None,
        "NaN",
        "UTC",
        "asia/tokyo",
        "Asia/Nowhere",
        "Asia/Kathmandu",
        "US/Pacific",
    ]
    sessions = []
    for row_id in rng.sample(range(-count, 10 * count), count):
        start = _generate_edge_case_time(rng)
        seconds = rng.choice(
            [0, 0, -90, -0.5, 59.9, 60, 1800, 90_000, rng.randrange(4000)]
        )
        sessions.append(
            session(
                row_id,
                ip_address=(
                    PROXY_IP
                    if rng.random() < 1 / 3
                    else f"192.0.2.{rng.randrange(120)}"
                ),
                session_id=f"s{rng.randrange(30)}",
                channel=rng.choice(["CUI", "CUI", "Mobile", "Unknown", "na", "cui"]),
                session_start_time=start,
                session_end_time=start + timedelta(seconds=seconds),
                session_duration=rng.choice([None, 7, *[int(seconds)] * 6]),
                first_step=rng.choice([None, 0, 1, 5]),
                last_step=rng.choice([None, -1, 7, *range(7), 6]),
                num_pages_accessed=rng.choice(
                    [None, -1, 0, rng.randrange(50), rng.randrange(5)]
                ),
                continent_code=rng.choice([None, "NaN", "NA", "AS", "OC"]),
                country_code=rng.choice([None, "NaN", "NA", "XA", "AP"]),
                country_name=rng.choice([None, "NaN", "Xana", "XANA"]),
                city_name=rng.choice([None, "NaN", "", " Bex ", "Ōra", "ｚ", "𝒵"]),
                latitude=rng.choice(coordinates),
                longitude=rng.choice(coordinates),
                timezone=rng.choice(timezones),
                source_file=rng.choice(
                    [None, daily(9), daily(10), daily(11), "odd name=50%.csv"]
                ),
            )
        )
    return sessions
