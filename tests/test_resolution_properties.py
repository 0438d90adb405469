"""Resolution against a brute-force reading of the rules on generated inputs.

For each generated identifier map and set of quotes, the timeline join and the
step-by-step repair must both give, per quote, exactly the securities that a
direct Python evaluation of the three cases gives (as multisets).
"""

from __future__ import annotations

import collections
import datetime

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tidewater import schemas
from tidewater.operators import identifiers as id_ops
from tidewater.operators import prices as price_ops

IDENTIFIERS = ["A", "B"]
SECURITIES = [1, 2, 3, None]
DAYS = [None] + [datetime.date(2000 + y, 1, 1) for y in range(0, 12, 2)] + [schemas.OPEN_END]

mapping = st.tuples(st.sampled_from(SECURITIES), st.sampled_from(IDENTIFIERS),
                    st.sampled_from(DAYS), st.sampled_from(DAYS))
quote = st.tuples(st.sampled_from(IDENTIFIERS + ["C"]),
                  st.sampled_from([None] + [datetime.date(2000 + y, 6, 1) for y in range(-1, 13)]
                                  + [datetime.date(2299, 12, 31), datetime.date(2300, 1, 1)]))


def brute_force(quotes, mappings):
    usable = [m for m in mappings if m[0] is not None]

    def superseded(m):
        return m[3] is not None and any(
            o[0] == m[0] and o[2] is not None and o[2] >= m[3] for o in usable)

    out = collections.Counter()
    for i, (ext, d) in enumerate(quotes):
        if d is None:
            continue
        ms = [m for m in usable if m[1] == ext]
        active = [m for m in ms if m[2] is not None and m[3] is not None and m[2] <= d < m[3]]
        if active:
            out.update((i, m[0]) for m in active)
        elif any(superseded(m) and m[3] <= d for m in ms):
            continue
        elif d < schemas.OPEN_END:
            out.update((i, m[0]) for m in ms if m[2] is not None and m[3] is not None
                       and m[2] <= d and m[3] <= d)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(mappings=st.lists(mapping, max_size=7), quotes=st.lists(quote, min_size=1, max_size=8))
@example(  # an ended mapping with no start must not be revived next to one that has a start
    mappings=[(1, "A", datetime.date(2002, 1, 1), datetime.date(2004, 1, 1)),
              (1, "A", None, datetime.date(2004, 1, 1))],
    quotes=[("A", datetime.date(2005, 6, 1))])
def test_timeline_and_repair_match_brute_force(spark, mappings, quotes):
    id_map = spark.createDataFrame(
        [(s, e, 1, "US", str(a) if a else None, str(b) if b else None, a, b)
         for s, e, a, b in mappings],
        "secId long, externalId string, externalIdTypeId long, country string, "
        "startDate string, endDate string, startDate2 date, endDate2 date")
    attached = spark.createDataFrame(
        [(ext, 1, "US", d, i) for i, (ext, d) in enumerate(quotes)],
        "secIdExternal string, externalIdTypeId long, country string, date2 date, row int")
    expected = brute_force(quotes, mappings)
    for resolve in (price_ops.resolve_with_revival, price_ops.resolve_with_repaired_map):
        got = collections.Counter((r.row, r.secId) for r in resolve(attached, id_map).collect())
        assert got == expected, resolve.__name__


def brute_force_outcome(mappings, ext, d):
    """(outcome, sorted securities) of a quote for ``ext`` dated ``d``, by the rules."""
    usable = [m for m in mappings if m[0] is not None and m[1] == ext]
    everyone = [m for m in mappings if m[0] is not None]
    active = [m[0] for m in usable if m[2] is not None and m[3] is not None and m[2] <= d < m[3]]
    if active:
        return "active", sorted(active)
    blocked = any(m[3] is not None and m[3] <= d and any(
        o[0] == m[0] and o[2] is not None and o[2] >= m[3] for o in everyone) for m in usable)
    if blocked:
        return "superseded", []
    revived = [m[0] for m in usable if m[2] is not None and m[3] is not None
               and m[2] <= d and m[3] <= d] if d < schemas.OPEN_END else []
    return ("revived", sorted(revived)) if revived else ("none", [])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(mappings=st.lists(mapping, min_size=1, max_size=7))
def test_timeline_segments_match_brute_force(spark, mappings):
    id_map = spark.createDataFrame(
        [(s, e, 1, "US", str(a) if a else None, str(b) if b else None, a, b)
         for s, e, a, b in mappings],
        "secId long, externalId string, externalIdTypeId long, country string, "
        "startDate string, endDate string, startDate2 date, endDate2 date")
    segments = collections.defaultdict(lambda: [None, []])
    for r in id_ops.timeline(id_map).collect():
        entry = segments[(r.externalId, r.segStart, r.segEnd)]
        entry[0] = r.outcome
        if r.secId is not None:
            entry[1].append(r.secId)
    by_identifier = collections.defaultdict(list)
    for (ext, seg_start, seg_end), (outcome, securities) in segments.items():
        by_identifier[ext].append((seg_start, seg_end))
        assert (outcome, sorted(securities)) == brute_force_outcome(mappings, ext, seg_start)
    for ext, spans in by_identifier.items():
        spans.sort()
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:])), ext
        assert spans[-1][1] is None


def mapping_usage(quotes, mappings):
    """Revived mappings and their quotes by pairing all of them."""
    usable = collections.Counter(m for m in mappings if None not in m)
    once = brute_force(quotes, [m for m in mappings if m[0] is not None])
    uses = collections.defaultdict(list)
    for i, (ext, d) in enumerate(quotes):
        is_active = any(m[0] is not None and m[1] == ext and None not in m and d is not None
                        and m[2] <= d < m[3] for m in mappings)
        served = [m for m in usable if d is not None and m[1] == ext and m[2] <= d and m[3] <= d]
        if not is_active and any(number == i for number, _ in once):
            for m in served:
                uses[m].append((d, len({other[0] for other in served}) > 1))
    return {(m[1], m[0], m[2], m[3], usable[m], len(days), min(days)[0], max(days)[0],
             sum(shared for _, shared in days)) for m, days in uses.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(mappings=st.lists(mapping, max_size=7), quotes=st.lists(quote, min_size=1, max_size=8))
@example(mappings=[(1, "A", DAYS[1], DAYS[2]), (2, "A", DAYS[2], DAYS[3]), (2, "A", DAYS[2], DAYS[3])],
         quotes=[("A", datetime.date(2005, 6, 1)), ("A", datetime.date(2009, 6, 1))] * 2)
def test_revived_mapping_usage_matches_brute_force(spark, mappings, quotes):
    id_map = spark.createDataFrame(
        [(m[0], m[1], 1, "US", m[2], m[3]) for m in mappings],
        "secId long, externalId string, externalIdTypeId long, country string, "
        "startDate2 date, endDate2 date")
    attached = spark.createDataFrame(
        [(q[0], 1, "US", q[1]) for q in quotes],
        "secIdExternal string, externalIdTypeId long, country string, date2 date")
    got = {(r.externalId, r.secId, *r[4:]) for r in
           price_ops.revived_mapping_usage(attached, id_map).collect()}
    assert got == mapping_usage(quotes, mappings)


def test_timeline_grows_with_the_versions_of_an_identifier(spark):
    def rows(versions):
        day = datetime.date(2000, 1, 1)
        id_map = spark.createDataFrame(
            [(v, "A", 1, "US", day + datetime.timedelta(20 * v), day + datetime.timedelta(20 * v + 9))
             for v in range(versions)],
            "secId long, externalId string, externalIdTypeId long, country string, "
            "startDate2 date, endDate2 date")
        return id_ops.compact_timeline(id_map).count()
    assert [rows(50), rows(100), rows(200)] == [101, 201, 401]
