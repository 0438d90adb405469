"""Declared schemas, fixed-width layouts and constants shared by the jobs.

No input is ever read with schema inference: every reader applies one of the
schemas below.
"""

from __future__ import annotations

import datetime

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

# One raw text line per row, as read from a text file.
LINES = StructType([StructField("value", StringType())])

TYPED_OBSERVATIONS = StructType([
    StructField("stationName", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("temperature", DoubleType()),
])

PRICE_QUOTES = StructType([
    StructField("secIdExternal", StringType()),
    StructField("externalIdTypeId", LongType()),
    StructField("exchangeName", StringType()),
    StructField("date", StringType()),
    StructField("name", StringType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("bid", DoubleType()),
    StructField("offer", DoubleType()),
])

SECURITIES = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
])

EXTERNAL_IDS = StructType([
    StructField("secId", LongType()),
    StructField("externalId", StringType()),
    StructField("externalIdTypeId", LongType()),
    StructField("country", StringType()),
    StructField("startDate", StringType()),
    StructField("endDate", StringType()),
])

EXCHANGES = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
])

SECURITY_PRICES = StructType([
    StructField("secId", LongType()),
    StructField("exchangeId", LongType()),
    StructField("date", DateType()),
    StructField("priceType", StringType()),
    StructField("price", DoubleType()),
])

MAXIMA = StructType([
    StructField("year", IntegerType()),
    StructField("country", StringType()),
    StructField("maxTemp", DoubleType()),
])

# One pass over observation lines: maxima of good lines, bad lines one by one.
LINE_SUMMARY = StructType([
    StructField("stationName", StringType()),
    StructField("year", IntegerType()),
    StructField("line", StringType()),
    StructField("reason", StringType()),
    StructField("lineId", LongType()),
    StructField("stationMax", DoubleType()),
])

# The live board: per station its latest reading and its record high.
STATION_BOARD = StructType([
    StructField("stationName", StringType()),
    StructField("readings", LongType()),
    StructField("lastDate", DateType()),
    StructField("lastTemp", DoubleType()),
    StructField("recordTemp", DoubleType()),
    StructField("recordDate", DateType()),
])

# Fixed-width layouts as (first character, length); positions count characters from 1.
STATION_KEY = (1, 12)
STATION_COUNTRY = (44, 2)
OBSERVATION_KEY = (1, 12)
OBSERVATION_DATE = (15, 8)
OBSERVATION_YEAR = (15, 4)
OBSERVATION_MONTH = (19, 2)
OBSERVATION_DAY = (21, 2)
OBSERVATION_TEMPERATURE = (25, 6)
# An observation line shorter than this cannot hold the temperature field.
OBSERVATION_MIN_LENGTH = 30
# Temperature value the observation files use for "missing"; no job drops it,
# reports count it.
MISSING_TEMPERATURE = 9999.9
# Marker that starts (or, under the stricter rule, appears in) a header line.
HEADER_MARKER = "STN---"

# Identifier key: a mapping and a price meet on these three columns.
ID_KEY = ("externalId", "externalIdTypeId", "country")
# A security's mappings are grouped on these to find successors.
SECURITY_KEY = ("secId", "externalIdTypeId", "country")
# End date that means "open"; revived mappings are extended to it.
OPEN_END = datetime.date(2299, 12, 31)
OPEN_END_TEXT = "2299-12-31"
# Quote columns turned into rows, in output order, and the floor a quote must exceed.
QUOTE_COLUMNS = ("open", "close", "bid", "offer")
QUOTE_FLOOR = -0.1
# Output files written by a price load at most.
MAX_PRICE_FILES = 50
