"""Line classification against a plain Python reading of the rules, on generated lines.

Lines are assembled from fixed-width fragments made up for the test, some valid
and some deliberately broken, so every rule (header prefix or anywhere, short
lines, bad year, bad temperature, repeats) is exercised.
"""

from __future__ import annotations

import collections
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater import schemas
from tidewater.operators import observations as obs_ops

KEYS = ["100010 99999", "A00010 99999", "STN--- 99999"]
DATES = ["20150101", "19X50101", "----0101", " 2015 01", "+2150101"]
TEMPERATURES = ["  12.5", " -3.0 ", "9999.9", "  N/A ", " 1O.4 ", "  ***.", "    7.", "   +.5"]
TAILS = ["", " 52.2 22", " remark STN--- inside", "\t"]

line = st.one_of(
    st.builds(lambda k, d, t, tail: f"{k}  {d}  {t}{tail}", st.sampled_from(KEYS),
              st.sampled_from(DATES), st.sampled_from(TEMPERATURES), st.sampled_from(TAILS)),
    st.sampled_from(["", "100010 99999  2015", "STN--- KEY    DATE        TEMP"]),
)

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected(lines, rule):
    parsed, errors = collections.Counter(), collections.Counter()
    for value in lines:
        header = value.startswith("STN---") if rule == obs_ops.PREFIX else "STN---" in value
        if header:
            continue
        year, temperature = value[14:18].strip(" "), value[24:30].strip(" ")
        if len(value) < 30:
            errors[(value, "short")] += 1
        elif not INTEGER.fullmatch(year):
            errors[(value, "year")] += 1
        elif not DECIMAL.fullmatch(temperature):
            errors[(value, "temperature")] += 1
        else:
            parsed[(value[0:12], int(year), float(temperature))] += 1
    return parsed, errors


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(line, min_size=1, max_size=25),
       rule=st.sampled_from([obs_ops.PREFIX, obs_ops.ANYWHERE]))
def test_classification_matches_plain_rules(spark, lines, rule):
    frame = spark.createDataFrame([(v,) for v in lines], schemas.LINES)
    want_parsed, want_errors = expected(lines, rule)
    got_parsed = collections.Counter(
        tuple(r) for r in obs_ops.parse_observations(frame, rule).collect())
    got_errors = collections.Counter(
        tuple(r) for r in obs_ops.observation_line_errors(frame, rule).collect())
    assert got_parsed == want_parsed
    assert got_errors == want_errors
    summary = obs_ops.line_summary(frame, rule)
    assert collections.Counter(
        tuple(r) for r in obs_ops.summary_line_errors(summary).collect()) == want_errors
