"""Small hand-made inputs with known results, built in the tests (all values invented)."""

import datetime as dt

from casetally.schemas import FEED, STATE_NAMES
from casetally.sources.counters import as_counter_table

# Wide counters: region, country, lat, long and four days. Includes a county
# row, a region abroad with a comma, a home "state" whose code is unknown, a
# country named like a home state, a null cell and a dip below 100.
WIDE_HEADER = ["region", "country", "lat", "long", "1/22/20", "1/23/20", "1/24/20", "1/25/20"]
WIDE_ROWS = [
    ("Beijing", "China", 40.0, 116.0, 5, 10, 10, 30),
    ("Georgia", "US", 33.0, -84.0, 0, 0, 2, 5),
    ("Hubei", "China", 30.0, 112.0, 90, 120, 200, 260),
    ("King County, WA", "US", 48.0, -122.0, 1, 2, 30, 25),
    ("London, ON", "Canada", 43.0, -81.0, 0, 1, 1, 1),
    ("Washington", "US", 47.0, -121.0, 0, 40, 70, 90),
    ("Washington, D.C.", "US", 39.0, -77.0, 0, 0, 1, 2),
    (None, "Georgia", 42.0, 43.0, 0, 0, 0, 1),
    (None, "Italy", 43.0, 12.0, 0, 3, None, 20),
    (None, "Korea, South", 36.0, 128.0, 99, 100, 98, 150),
]
DAYS = [dt.date(2020, 1, 22) + dt.timedelta(days=i) for i in range(4)]


def wide_tables(spark, metrics=("conf", "death")):
    schema = ("region string, country string, lat double, long double, "
              "`1/22/20` bigint, `1/23/20` bigint, `1/24/20` bigint, `1/25/20` bigint")
    df = spark.createDataFrame(WIDE_ROWS, schema)
    return [as_counter_table(df, m) for m in metrics]


# Testing feed records: state, yyyyMMdd day, positive, total. GU is not in the
# default lookup, NY skips a day and has a null positive, WA stops early.
FEED_ROWS = [
    ("GU", 20200305, 0, 0),
    ("NY", 20200301, 20, 100),
    ("NY", 20200302, None, 180),
    ("NY", 20200303, 120, 400),
    ("NY", 20200305, 200, 700),
    ("WA", 20200301, 100, 500),
    ("WA", 20200302, 130, 650),
]


def feed(spark, rows=FEED_ROWS, checked=None):
    full = [(s, d, p, None, None, None, None, t, checked) for s, d, p, t in rows]
    return spark.createDataFrame(full, FEED)


# State names and their two-letter codes, with the quirks of the feed's own list: DC is written "Washington, D.C.", AS is "America Samoas" and
# Guam is absent.
DEFAULT_STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR",
    "California": "CA", "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE",
    "Washington, D.C.": "DC", "Florida": "FL", "Georgia": "GA", "Hawaii": "HI",
    "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME",
    "Maryland": "MD", "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN",
    "Mississippi": "MS", "Missouri": "MO", "Montana": "MT", "Nebraska": "NE",
    "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM",
    "New York": "NY", "North Carolina": "NC", "North Dakota": "ND",
    "Northern Mariana Islands": "MP", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Palau": "PW", "Pennsylvania": "PA", "Puerto Rico": "PR",
    "Rhode Island": "RI", "South Carolina": "SC", "South Dakota": "SD",
    "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virgin Islands": "VI", "Virginia": "VA", "Washington": "WA",
    "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
    "America Samoas": "AS",
}


def default_state_names(spark):
    """The default lookup as a (code, name) table."""
    rows = [(code, name) for name, code in DEFAULT_STATE_CODES.items()]
    return spark.createDataFrame(rows, STATE_NAMES)
