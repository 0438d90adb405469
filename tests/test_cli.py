"""The command line runs every registered job and stores results where asked."""

from __future__ import annotations

import inspect

from tidewater import cli


def test_jobs_take_a_session_a_folder_and_a_format():
    for name, job in cli.JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "data_dir"], name
        assert "fmt" in params, name
    assert len(set(cli.JOBS.values())) == len(cli.JOBS)


def test_non_sink_job_result_is_stored(spark, data_root, scratch_dir):
    args = cli.parse_args(["station_duplicates", f"{data_root}/sf0.01", "--out",
                           f"{scratch_dir}/dups"])
    result = cli.run(spark, args)
    stored = spark.read.parquet(f"{scratch_dir}/dups")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, result.collect()))


def test_sink_job_writes_under_out(spark, data_root, scratch_dir):
    args = cli.parse_args(["yearly_max_text", f"{data_root}/sf0.001", "--out", scratch_dir])
    lines = cli.run(spark, args).collect()
    assert spark.read.text(f"{scratch_dir}/maxima").count() == len(lines) > 0
