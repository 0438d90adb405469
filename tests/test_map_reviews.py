"""Price updates after a change of the identifier map, security groups and heat waves."""

from __future__ import annotations

import datetime
import itertools

from tests.conftest import as_multiset
from tidewater.operators import groups, identifiers, observations
from tidewater.plans import prices as price_jobs
from tidewater.sources import sinks

ID_MAP = ("secId long, externalId string, externalIdTypeId long, country string, "
          "startDate2 date, endDate2 date")


def _day(text: str | None) -> datetime.date | None:
    return datetime.date.fromisoformat(text) if text else None


def _id_map(spark, *rows):
    return spark.createDataFrame(
        [(sec, name, 1, "US", _day(start), _day(end)) for sec, name, start, end in rows], ID_MAP)


def test_updated_table_equals_a_new_load(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    price_jobs.apply_map_changes(spark, folder, out_dir=scratch_dir)
    updated = spark.read.parquet(f"{scratch_dir}/current/security_prices")
    expected = price_jobs.load_prices(spark, folder)
    assert updated.columns == expected.columns
    assert as_multiset(updated.collect()) == as_multiset(expected.collect())


def test_equal_maps_change_nothing(spark):
    id_map = _id_map(spark, (1, "A", "2001-01-01", "2005-01-01"), (2, "A", "2003-01-01", None))
    timeline = identifiers.compact_timeline(id_map)
    assert identifiers.timeline_changes(timeline, timeline).isEmpty()


def test_only_the_stretch_that_resolves_differently_counts_as_changed(spark):
    old = _id_map(spark, (1, "A", "2001-01-01", "2299-12-31"), (3, "B", "2001-01-01", "2299-12-31"))
    new = _id_map(spark, (1, "A", "2001-01-01", "2010-01-01"), (2, "A", "2010-01-01", "2299-12-31"),
                  (3, "B", "2001-01-01", "2299-12-31"))
    changed = identifiers.timeline_changes(*map(identifiers.compact_timeline, (old, new))).collect()
    assert [(r.externalId, r.segStart, r.segEnd, r.oldIds, r.newIds) for r in changed] == [
        ("A", _day("2010-01-01"), _day("2299-12-31"), [1], [2])]


def test_unambiguous_map_gives_a_regained_identifier_two_rows(spark):
    id_map = _id_map(spark, (1, "A", "2001-01-01", "2009-01-01"), (2, "A", "2003-01-01", "2012-01-01"),
                     (1, "A", "2012-01-01", "2013-01-01"), (1, "A", "2012-01-01", "2013-01-01"),
                     (9, "A", "2005-01-01", "2005-01-01"), (None, "A", "2001-01-01", "2299-12-31"))
    rows = identifiers.unambiguous_ranges(id_map).orderBy("startDate").collect()
    assert [(r.secId, str(r.startDate), str(r.endDate), r.rivals) for r in rows] == [
        (1, "2001-01-01", "2003-01-01", 0), (2, "2003-01-01", "2012-01-01", 1),
        (1, "2012-01-01", "2013-01-01", 0)]


def test_long_chains_form_one_group(spark):
    chain = [(n, n + 1) for n in range(10, 50)]
    links = spark.createDataFrame([*chain, (3, 4), (4, 3), (7, 7)], "a long, b long")
    found = groups.linked_groups(links, lambda rows: sinks.stored(rows, "groups")).collect()
    assert {r.node: r.component for r in found} == {
        **dict.fromkeys(range(10, 51), 10), 3: 3, 4: 3, 7: 7}


def test_heat_wave_goes_on_over_the_new_year_and_ends_at_a_gap(spark):
    start = datetime.date(2003, 12, 30)
    temperatures = [91.0, 95.0, 95.0, 90.0, 89.9, 99.0, 99.0, None, 99.0]
    days = [("S", start + datetime.timedelta(n), t)
            for n, t in zip(itertools.count(), temperatures)]
    days += [("S", start, 20.0), ("S", None, 99.0)]
    found = observations.heat_waves(
        spark.createDataFrame(days, "stationName string, date date, maximum double")).collect()
    assert [tuple(r) for r in found] == [
        ("S", start, datetime.date(2004, 1, 2), 4, 95.0, datetime.date(2003, 12, 31))]
