"""Plan shape: no Python evaluation, no nested-loop join, few scans of the big inputs."""

from __future__ import annotations

import re

from tidewater.operators import prices as price_ops
from tidewater.operators import weather as weather_ops
from tidewater.plans import prices as price_jobs
from tidewater.plans import weather as weather_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
             "CartesianProduct")


def physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_price_load_plan(spark, data_root, capsys):
    folder = f"{data_root}/sf0.01"
    rows = price_ops.load_prices(price_jobs.read_prices(spark, folder),
                                 price_jobs.read_exchanges(spark, folder),
                                 price_jobs.read_external_ids(spark, folder))
    plan = physical_plan(rows, capsys)
    for word in FORBIDDEN:
        assert word not in plan
    assert plan.count("price_quotes.parquet") <= 2
    assert "Expand" in plan


def test_maxima_aggregate_before_station_join(spark, data_root, capsys):
    folder = f"{data_root}/sf0.01"
    maxima = weather_ops.yearly_maxima(weather_jobs.parse_observations(spark, folder),
                                       weather_jobs.stations(spark, folder))
    plan = physical_plan(maxima, capsys)
    for word in FORBIDDEN:
        assert word not in plan
    # The per-station reduction: a partial maximum keyed by (stationName, year),
    # computed before the exchange that feeds the station join.
    assert re.search(r"Keys \[2\]: \[stationName#\d+, year#\d+\]", plan)
    assert "partial_max(temperature" in plan
    assert "partial_max(stationMax" in plan


SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


def test_hot_identifier_partition_is_split(spark, data_root, scratch_dir, capsys):
    """With sizes scaled down, the quotes of the hot identifier are split across tasks."""
    folder = f"{data_root}/sf0.1"
    saved = {key: spark.conf.get(key, None) for key in SKEW_TEST_CONF}
    try:
        for key, value in SKEW_TEST_CONF.items():
            spark.conf.set(key, value)
        id_map = price_jobs.read_external_ids(spark, folder)
        timeline = price_jobs.stored_timeline(spark, id_map, f"{scratch_dir}/timeline")
        rows = price_ops.load_prices(price_jobs.read_prices(spark, folder),
                                     price_jobs.read_exchanges(spark, folder), id_map, timeline)
        rows.collect()
        rows.explain()
        final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in final_plan


def test_null_keys_spread_over_partitions(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from tidewater.operators.joins import spread_nulls

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        left = spark.range(4000).select(
            F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
            F.col("id").alias("v"))
        right = spark.range(50).select(F.col("id").alias("rk"))
        spread = spread_nulls(left, right, [("k", "rk")], how="left")
        plain = left.join(right, left.k == right.rk, "left")
        assert Counter(spread.collect()) == Counter(plain.collect())
        placed = spread.select("k", F.spark_partition_id().alias("p")).collect()
        assert len({r.p for r in placed if r.k is None}) > 8
        placed_plain = plain.select("k", F.spark_partition_id().alias("p")).collect()
        assert len({r.p for r in placed_plain if r.k is None}) == 1
        anti = spread_nulls(left, right, [("k", "rk")], how="left_anti")
        assert anti.count() == 2000
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_price_load_prunes_unused_quote_columns(spark, data_root, capsys):
    folder = f"{data_root}/sf0.01"
    rows = price_ops.load_prices(price_jobs.read_prices(spark, folder),
                                 price_jobs.read_exchanges(spark, folder),
                                 price_jobs.read_external_ids(spark, folder))
    plan = physical_plan(rows, capsys)
    scans = [block for block in plan.split("\n\n") if "price_quotes.parquet" in block]
    schemas = [line for block in scans for line in block.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "name:" not in line and "secIdExternal" in line


def test_warns_when_skew_splitting_is_off(spark):
    import warnings

    from tidewater.session import warn_without_skew_splitting

    saved = spark.conf.get("spark.sql.adaptive.skewJoin.enabled", None)
    try:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
        with warnings.catch_warnings(record=True) as caught:
            warnings.simplefilter("always")
            assert not warn_without_skew_splitting(spark, "test")
        assert any("single task" in str(w.message) for w in caught)
    finally:
        if saved is None:
            spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
        else:
            spark.conf.set("spark.sql.adaptive.skewJoin.enabled", saved)
    assert warn_without_skew_splitting(spark, "test")


def test_summary_counts_quotes_before_the_join_and_skips_names(spark, data_root):
    plan = price_jobs.price_resolution_summary(
        spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    quotes = next(line for line in plan.splitlines() if "Relation" in line and "offer" in line)
    scan = plan.splitlines().index(quotes)
    above = plan.splitlines()[:scan]
    last_join = max(i for i, line in enumerate(above) if "Join LeftOuter" in line)
    first_join = min(i for i, line in enumerate(above) if "Join LeftOuter" in line)
    assert any("Aggregate" in line for line in above[first_join:last_join])
    projected = next(line for line in reversed(above) if "Project" in line)
    assert " name#" not in projected
