"""Laws the jobs promise, checked on the real tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidewater import schemas
from tidewater.operators import observations as obs_ops
from tidewater.operators import prices as price_ops
from tidewater.plans import prices as price_jobs
from tidewater.plans import weather as weather_jobs
from tidewater.sources import readers


def multiset(df):
    """Rows as a multiset, NaN made comparable."""
    return as_multiset(df.collect())


def test_every_non_header_line_is_parsed_or_quarantined_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = readers.read_observation_lines(spark, folder)
    for rule in obs_ops.HEADER_RULES:
        headers = lines.where(obs_ops.is_header(F.col("value"), rule)).count()
        good = obs_ops.parse_observations(lines, rule).count()
        bad = obs_ops.observation_line_errors(lines, rule).count()
        assert headers + good + bad == lines.count(), rule


def test_anywhere_rows_are_prefix_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    anywhere = multiset(weather_jobs.parse_observations_anywhere(spark, folder))
    prefix = multiset(weather_jobs.parse_observations(spark, folder))
    assert not anywhere - prefix
    assert sum(anywhere.values()) < sum(prefix.values())


def test_typed_fields_give_the_sql_maxima(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    weather_jobs.observation_fields(spark, folder, out_dir=scratch_dir)
    spark.read.parquet(f"{folder}/station_lines.parquet").write.parquet(
        f"{scratch_dir}/station_lines.parquet")
    typed = weather_jobs.yearly_max_typed(spark, scratch_dir, out_dir=f"{scratch_dir}/typed")
    assert multiset(typed) == multiset(weather_jobs.yearly_max_sql(spark, folder))


def test_reconciliation_counts_add_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    s = price_jobs.price_resolution_summary(spark, folder).first()
    assert s.noExchange + s.active + s.superseded + s.revived + s.unresolved == s.prices
    assert s.prices == price_jobs.read_prices(spark, folder).count()
    assert s.outputRows == price_jobs.load_prices(spark, folder).count()
    dropped = price_jobs.price_drop_reasons(spark, folder).groupBy("reason").count()
    counts = {r.reason: r["count"] for r in dropped.collect()}
    assert counts["no_exchange"] == s.noExchange
    assert counts["superseded"] == s.superseded


def test_any_split_into_batches_loads_the_same_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    quotes = readers.read_declared(spark, f"{folder}/price_quotes.parquet", schemas.PRICE_QUOTES)
    exchanges = price_jobs.read_exchanges(spark, folder)
    id_map = price_jobs.read_external_ids(spark, folder)
    whole = price_ops.load_prices(readers.with_price_date(quotes), exchanges, id_map)
    parts = quotes.randomSplit([1.0, 2.0, 3.0], seed=11)
    pieces = collections.Counter()
    for part in parts:
        pieces += multiset(price_ops.load_prices(readers.with_price_date(part), exchanges, id_map))
    assert pieces == multiset(whole)


def test_repeat_mode_has_the_same_distinct_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    plain = set(multiset(price_jobs.load_prices(spark, folder)))
    repeats = multiset(price_jobs.load_prices_repeats(spark, folder))
    assert set(repeats) == plain
    assert sum(repeats.values()) >= len(plain)
