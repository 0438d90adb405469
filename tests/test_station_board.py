"""The live station board: merging, restarts and running until stopped.

The observation lines are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
import threading
import time

import pytest

from tests.test_weather_rules import lines, observation_line
from tidewater.streaming import batches, board

DATES = ["20160229", "20160101", "19991231", "20150230", "00000101", "2016 101", "20161301"]
TEMPERATURES = ["-0.0", "0.0", "61.2", "61.2", "9999.9", "-12.5", "bad", "7"]


def made_up_lines(count, seed=3):
    draw = random.Random(seed)
    return ["STN--- KEY", "", *(
        observation_line(f"10001{draw.randint(0, 5)} 99999", draw.choice(DATES),
                         draw.choice(TEMPERATURES)) for _ in range(count))]


def expected(values):
    readings = {}
    for value in values:
        date, text = value[14:22], value[24:30].strip()
        try:
            day = datetime.date(int(date[:4]), int(date[4:6]), int(date[6:]))
            temperature = float(text)
        except ValueError:
            continue
        if " " not in date and temperature != 9999.9:
            readings.setdefault(value[:12], []).append((day, temperature))
    found = []
    for station, rows in readings.items():
        last, record = max(rows), max(temperature for _, temperature in rows)
        found.append((station, len(rows), *last, record,
                      min(day for day, temperature in rows if temperature == record)))
    return sorted(found)


def test_board_does_not_depend_on_batches_or_order(spark, scratch_dir):
    values = made_up_lines(300)
    random.Random(1).shuffle(values)
    fold = board.fold_board(scratch_dir)
    for number, start in enumerate(range(0, len(values), 80)):
        if number == 2:
            fold = board.fold_board(scratch_dir)      # as after a restart
        fold(lines(spark, values[start:start + 80]), number)
    got = sorted(map(tuple, board.latest_board(spark, scratch_dir).collect()))
    assert got == expected(values) and len(got) == 6


def wait_for(condition, seconds=60):
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not get that far"
        time.sleep(0.2)


def test_board_runs_until_stopped_and_resumes(spark, scratch_dir):
    table, out = f"{scratch_dir}/observation_lines.parquet", f"{scratch_dir}/out"
    values = made_up_lines(120)
    parts = [values[:50], values[50:90], values[90:]]

    def feed(part):
        lines(spark, part).coalesce(1).write.mode("append").parquet(table)

    def readings():
        return sum(row.readings for row in board.latest_board(spark, out).collect())

    def run():
        stop, results = threading.Event(), []
        thread = threading.Thread(daemon=True, target=lambda: results.append(board.live_station_board(
            spark, scratch_dir, out_dir=out, every="200 milliseconds", stopped=stop.is_set)))
        thread.start()
        return stop, thread, results

    feed(parts[0])
    stop, thread, results = run()
    wait_for(lambda: readings() == sum(row[1] for row in expected(parts[0])))
    feed(parts[1])                                    # arrives while the stream runs
    wait_for(lambda: readings() == sum(row[1] for row in expected(values[:90])))
    assert thread.is_alive()
    stop.set()
    thread.join(60)
    assert not spark.streams.active
    assert sorted(map(tuple, results[0].collect())) == expected(values[:90])

    feed(parts[2])                                    # arrives while it is stopped
    stop, thread, results = run()
    wait_for(lambda: readings() == sum(row[1] for row in expected(values)))
    stop.set()
    thread.join(60)
    assert sorted(map(tuple, results[0].collect())) == expected(values)


def test_errors_of_a_running_stream_are_raised(spark, scratch_dir):
    def fail(batch, batch_id):
        raise ValueError("made up for the test")
    lines(spark, ["x"]).write.parquet(f"{scratch_dir}/in")
    query = (spark.readStream.schema("value string").parquet(f"{scratch_dir}/in").writeStream
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").foreachBatch(fail).start())
    with pytest.raises(Exception, match="made up for the test"):
        batches.run_until_stopped(query, lambda: False)
