"""Worked price examples: one quote per resolution rule, checked row by row.

The exchanges, identifier map and quotes below are made up for the tests; each
quote's ``name`` labels the case it exercises.
"""

from __future__ import annotations

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidewater import schemas
from tidewater.operators import identifiers as id_ops
from tidewater.operators import prices as price_ops
from tidewater.plans import prices as price_jobs
from tidewater.sources import readers, sinks

EXCHANGES = [(1, "MAIN", "US"), (2, "ALT", "US"), (3, "MAIN", "GB")]

ID_MAP = [
    (10, "ACT", 1, "US", "2000-01-01", "2299-12-31"),
    (20, "EXP", 1, "US", "2000-01-01", "2010-01-01"),
    (30, "OLD", 1, "US", "2000-01-01", "2010-01-01"),
    (30, "NEW", 1, "US", "2010-01-01", "2299-12-31"),
    (40, "REC", 1, "US", "2000-01-01", "2005-01-01"),
    (41, "REC", 1, "US", "2005-01-01", "2010-01-01"),
    (50, "GAP", 1, "US", "2000-01-01", "2002-01-01"),
    (50, "GAP", 1, "US", "2002-01-01", "2004-01-01"),
    (50, "GAP", 1, "US", "2008-01-01", "2299-12-31"),
    (60, "OVL", 1, "US", "2000-01-01", "2299-12-31"),
    (61, "OVL", 1, "US", "2010-01-01", "2299-12-31"),
    (70, "NUL", 1, "US", "2000-01-01", None),
    (80, "ZER", 1, "US", "2005-01-01", "2005-01-01"),
    (90, "FUT", 1, "US", "2020-01-01", "2299-12-31"),
    (95, "NOS", 1, "US", None, "2010-01-01"),
    (96, "MIX", 1, "US", "2000-01-01", "2003-01-01"),
    (96, "MIY", 1, "US", "2015-01-01", "2299-12-31"),
    (97, "MIX", 1, "US", "2003-01-01", "2006-01-01"),
]


def quote(ext, exchange, date, name, open_, close=None, bid=None, offer=None, id_type=1):
    return (ext, id_type, exchange, date, name, open_, close, bid, offer)


QUOTES = [
    quote("ACT", "US:MAIN", "2000-01-01", "p1", 1.0, 0.0, -0.05, -0.1),
    quote("EXP", "US:MAIN", "2010-01-01", "p2", 2.0, -1.0),
    quote("OLD", "US:MAIN", "2009-12-31", "p3", 3.0),
    quote("OLD", "US:MAIN", "2010-01-01", "p4", 4.0),
    quote("REC", "US:MAIN", "2012-01-01", "p5", 5.0),
    quote("REC", "US:MAIN", "2007-01-01", "p6", 6.0),
    quote("GAP", "US:MAIN", "2006-01-01", "p7", 7.0),
    quote("GAP", "US:MAIN", "2012-01-01", "p8", 8.0),
    quote("OVL", "US:MAIN", "2012-01-01", "p9", 9.0),
    quote("NUL", "US:MAIN", "2012-01-01", "p10", 10.0),
    quote("ZER", "US:MAIN", "2012-01-01", "p11", 11.0),
    quote("FUT", "US:MAIN", "2012-01-01", "p12", 12.0),
    quote("UNK", "US:MAIN", "2012-01-01", "p13", 13.0),
    quote("ACT", "US", "2012-01-01", "p14", 14.0),
    quote("ACT", "US:ALT:X", "2012-01-01", "p15", 15.0),
    quote("ACT", "GB:MAIN", "2012-01-01", "p16", 16.0),
    quote("ACT", "US:MAIN", "2012-01-01", "p17", 17.0, id_type=2),
    quote("ACT", "US:MAIN", "junk", "p18", 18.0),
    quote("NOS", "US:MAIN", "2012-01-01", "p19", 19.0),
    quote("EXP", "US:MAIN", "2010-01-01", "p20", 2.0, -1.0),
    quote("MIX", "US:MAIN", "2012-01-01", "p21", 21.0),
]

# Securities each quote resolves to (repeats matter).
RESOLVES_TO = {
    "p1": [10], "p2": [20], "p3": [30], "p5": [40, 41], "p6": [41], "p8": [50],
    "p9": [60, 61], "p15": [10], "p20": [20],
}


@pytest.fixture
def inputs(spark):
    prices = readers.with_price_date(spark.createDataFrame(QUOTES, schemas.PRICE_QUOTES))
    exchanges = spark.createDataFrame(EXCHANGES, schemas.EXCHANGES)
    id_map = readers.with_bound_dates(spark.createDataFrame(ID_MAP, schemas.EXTERNAL_IDS))
    return prices, exchanges, id_map


def resolved_by_name(rows):
    got = collections.defaultdict(list)
    for r in rows:
        got[r.name].append(r.secId)
    return {k: sorted(v) for k, v in got.items()}


def test_resolution_rules(inputs):
    prices, exchanges, id_map = inputs
    attached = price_ops.attach_exchange(prices, exchanges)
    timeline_rows = price_ops.resolve_with_revival(attached, id_map).collect()
    assert resolved_by_name(timeline_rows) == RESOLVES_TO
    assert resolved_by_name(
        price_ops.resolve_with_repaired_map(attached, id_map).collect()) == RESOLVES_TO


def test_exchange_tokens(inputs):
    prices, exchanges, _ = inputs
    got = {r.name: (r.exchangeId, r.country)
           for r in price_ops.attach_exchange(prices, exchanges).collect()}
    assert "p14" not in got
    assert got["p15"] == (2, "US")
    assert got["p16"] == (3, "GB")


def test_load_prices_row_counts(inputs):
    prices, exchanges, id_map = inputs
    rows = price_ops.load_prices(prices, exchanges, id_map).collect()
    assert len(rows) == 13
    p1 = sorted((r.priceType, r.price) for r in rows if r.secId == 10
                and r.date == datetime.date(2000, 1, 1))
    assert p1 == [("bid", -0.05), ("close", 0.0), ("open", 1.0)]
    repeats = price_ops.load_prices_repeats(prices, exchanges, id_map).collect()
    assert len(repeats) == 14
    assert set(map(tuple, repeats)) == set(map(tuple, rows))
    p8 = [r for r in repeats if r.secId == 50]
    assert len(p8) == 2


def test_repaired_map_extends_only_revived_mappings(inputs):
    prices, exchanges, id_map = inputs
    resolved = price_ops.resolve_ids(price_ops.attach_exchange(prices, exchanges), id_map)
    remaining = price_ops.drop_superseded(resolved, id_ops.superseded_ids(id_map))
    candidates = price_ops.revival_candidates(remaining, id_map)
    assert sorted(r.secId for r in candidates.collect()) == [20, 40, 41, 95]
    repaired = price_ops.extend_ids(id_map, candidates).collect()
    assert len(repaired) == len(ID_MAP)
    extended = sorted(r.secId for r in repaired if r.endDate == "2299-12-31"
                      and r.secId not in (10, 30, 50, 60, 61, 90, 96))
    assert extended == [20, 40, 41]


def test_superseded_mappings(inputs):
    _, _, id_map = inputs
    got = {(r.secId, r.externalId) for r in id_ops.superseded_ids(id_map).collect()}
    assert got == {(30, "OLD"), (50, "GAP"), (80, "ZER"), (96, "MIX")}
    assert id_ops.superseded_ids(id_map).count() == 5


def test_drop_reasons_and_summary(inputs):
    prices, exchanges, id_map = inputs
    reasons = {r.name: r.reason
               for r in price_ops.price_drop_reasons(prices, exchanges, id_map).collect()}
    assert reasons == {
        "p4": "superseded", "p7": "superseded", "p10": "no_mapping", "p11": "superseded",
        "p12": "no_mapping", "p13": "no_mapping", "p14": "no_exchange", "p16": "no_mapping",
        "p17": "no_mapping", "p18": "bad_date", "p19": "no_mapping", "p21": "superseded",
    }
    summary = price_ops.price_resolution_summary(prices, exchanges, id_map).collect()[0]
    assert summary.asDict() == {
        "prices": 21, "noExchange": 1, "active": 6, "activeMulti": 1, "superseded": 4,
        "revived": 3, "revivedMulti": 1, "unresolved": 7, "outputRows": 13}


def test_quotes_long_floor(spark):
    prices = readers.with_price_date(spark.createDataFrame(
        [quote("ACT", "US:MAIN", "2000-01-01", "q", float("nan"), -0.1, -1.0, None)],
        schemas.PRICE_QUOTES)).withColumn("exchangeId", F.lit(1))
    rows = price_ops.quotes_long(prices, ["secIdExternal", "exchangeId", "date"]).collect()
    assert [r.priceType for r in rows] == ["open"]


def test_price_dates_are_lenient_and_never_fail(spark):
    texts = ["2019-1-5", " 2019-01-05T16:30:00", "2019-01-05 x", "2019", "2019-03",
             "2019-02-30", "01/05/2019", "20190105", "", None, "2019-01-05x"]
    frame = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r.date2 for r in readers.with_price_date(frame).collect()]
    d = datetime.date
    assert got == [d(2019, 1, 5), d(2019, 1, 5), d(2019, 1, 5), d(2019, 1, 1), d(2019, 3, 1),
                   None, None, None, None, None, None]


def test_bound_dates_take_the_leading_date(spark):
    texts = ["2010-1-5", "2010-01-05 00:00:00", "02/03/1999", "unknown", None, "2010-02-30"]
    frame = spark.createDataFrame([(t, t) for t in texts], "startDate string, endDate string")
    got = [r.startDate2 for r in readers.with_bound_dates(frame).collect()]
    d = datetime.date
    assert got == [d(2010, 1, 5), d(2010, 1, 5), None, None, None, None]


def test_timeline_segments_of_an_identifier_with_gaps(inputs):
    _, _, id_map = inputs
    d = datetime.date
    got = sorted((r.segStart, r.segEnd, r.outcome, r.secId)
                 for r in id_ops.timeline(id_map).where("externalId = 'GAP'").collect())
    assert got == [
        (d(2000, 1, 1), d(2002, 1, 1), "active", 50),
        (d(2002, 1, 1), d(2004, 1, 1), "active", 50),
        (d(2004, 1, 1), d(2008, 1, 1), "superseded", None),
        (d(2008, 1, 1), d(2299, 12, 31), "active", 50),
        (d(2299, 12, 31), None, "superseded", None),
    ]
    revived = sorted((r.segStart, r.secId) for r in id_ops.timeline(id_map)
                     .where("externalId = 'REC' AND outcome = 'revived'").collect())
    assert revived == [(d(2010, 1, 1), 40), (d(2010, 1, 1), 41)]


def test_price_load_reads_every_format(spark, data_root, scratch_dir):
    from tidewater.plans import prices as price_jobs
    from tidewater.sources import sinks

    folder = f"{data_root}/sf0.001"
    expected = as_multiset(price_jobs.load_prices(spark, folder).collect())
    tables = {"price_quotes": schemas.PRICE_QUOTES, "external_ids": schemas.EXTERNAL_IDS,
              "exchanges": schemas.EXCHANGES, "securities": schemas.SECURITIES}
    for fmt in ("csv", "json", "orc"):
        copy = f"{scratch_dir}/{fmt}"
        for name, schema in tables.items():
            rows = readers.read_declared(spark, f"{folder}/{name}.parquet", schema)
            sinks.write_table(rows, f"{copy}/{name}.{fmt}", fmt)
        loaded = price_jobs.load_prices(spark, copy, fmt=fmt, out_dir=f"{copy}/out")
        assert as_multiset(loaded.collect()) == expected, fmt
        assert loaded.inputFiles() and all(f.endswith(fmt) or f".{fmt}" in f
                                           for f in loaded.inputFiles())


def test_mapping_without_start_is_never_revived(spark):
    id_map = readers.with_bound_dates(spark.createDataFrame([
        (1, "X", 1, "US", "2003-07-23", "2006-11-24"),
        (1, "X", 1, "US", None, "2006-11-24"),
    ], schemas.EXTERNAL_IDS))
    attached = spark.createDataFrame(
        [("X", 1, "US", datetime.date(2007, 2, 19), "q")],
        "secIdExternal string, externalIdTypeId long, country string, date2 date, name string")
    for resolve in (price_ops.resolve_with_revival, price_ops.resolve_with_repaired_map):
        assert [r.secId for r in resolve(attached, id_map).collect()] == [1], resolve.__name__


def test_jobs_share_a_stored_timeline(spark, data_root, scratch_dir):
    from tidewater.plans import prices as price_jobs

    folder = f"{data_root}/sf0.001"
    id_map = price_jobs.read_external_ids(spark, folder)
    timeline = price_jobs.stored_timeline(spark, id_map, f"{scratch_dir}/timeline")
    shared = price_jobs.load_prices(spark, folder, out_dir=f"{scratch_dir}/a", timeline=timeline)
    own = price_jobs.load_prices(spark, folder, out_dir=f"{scratch_dir}/b")
    assert as_multiset(shared.collect()) == \
        as_multiset(own.collect())
    summary = price_jobs.price_resolution_summary(spark, folder, timeline=timeline).first()
    assert summary.outputRows == own.count()


def test_repaired_map_is_the_same_in_every_format(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    expected = price_jobs.extend_ids(spark, folder)
    for fmt in ("csv", "json", "orc"):
        for table in ("price_quotes", "exchanges", "external_ids"):
            stored = spark.read.parquet(f"{folder}/{table}.parquet")
            sinks.write_table(stored, f"{scratch_dir}/{fmt}/{table}.{fmt}", fmt)
        got = price_jobs.extend_ids(spark, f"{scratch_dir}/{fmt}", fmt)
        assert got.dtypes == expected.dtypes
        assert as_multiset(got.collect()) == as_multiset(expected.collect())
