"""Command-line entry point: run one job over a data folder.

    python -m tidewater JOB DATA_DIR [--format FMT] [--out DIR] [--show N]
    spark-submit --py-files tidewater.zip -m tidewater load_prices /data/vendor --out /out/prices

Jobs that write a sink write it under ``--out``; the result of any other job
is stored there as Parquet.  Without ``--out``, ``--show`` prints the first
rows of the result.  With ``--follow``, a streaming job goes on until it gets a
termination or interrupt signal; the same command with the same ``--out`` resumes it.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
import threading

from tidewater.plans import prices as price_jobs
from tidewater.plans import reports
from tidewater.plans import weather as weather_jobs
from tidewater.streaming import board as board_stream
from tidewater.streaming import maxima as maxima_stream
from tidewater.streaming import prices as price_stream

JOBS = {
    "parse_stations": weather_jobs.parse_stations,
    "parse_observations": weather_jobs.parse_observations,
    "parse_observations_anywhere": weather_jobs.parse_observations_anywhere,
    "observation_fields": weather_jobs.observation_fields,
    "observation_line_errors": weather_jobs.observation_line_errors,
    "read_typed_observations": weather_jobs.read_typed_observations,
    "station_join": weather_jobs.station_join,
    "unmatched_observations": weather_jobs.unmatched_observations,
    "station_duplicates": weather_jobs.station_duplicates,
    "station_yearly_max": weather_jobs.station_yearly_max,
    "station_year_coverage": weather_jobs.station_year_coverage,
    "yearly_max_text": weather_jobs.yearly_max_text,
    "yearly_max_text_anywhere": weather_jobs.yearly_max_text_anywhere,
    "yearly_max_sql": weather_jobs.yearly_max_sql,
    "yearly_max_dataset": weather_jobs.yearly_max_dataset,
    "yearly_max_typed": weather_jobs.yearly_max_typed,
    "yearly_max_stream": maxima_stream.yearly_max_stream,
    "yearly_max_stream_updates": maxima_stream.yearly_max_stream_updates,
    "live_station_board": board_stream.live_station_board,
    "read_prices": price_jobs.read_prices,
    "read_external_ids": price_jobs.read_external_ids,
    "read_exchanges": price_jobs.read_exchanges,
    "read_securities": price_jobs.read_securities,
    "price_date_errors": price_jobs.price_date_errors,
    "id_map_date_errors": price_jobs.id_map_date_errors,
    "attach_exchange": price_jobs.attach_exchange,
    "resolve_ids": price_jobs.resolve_ids,
    "superseded_ids": price_jobs.superseded_ids,
    "drop_superseded": price_jobs.drop_superseded,
    "revival_candidates": price_jobs.revival_candidates,
    "extend_ids": price_jobs.extend_ids,
    "resolve_with_revival": price_jobs.resolve_with_revival,
    "quotes_long": price_jobs.quotes_long,
    "load_prices": price_jobs.load_prices,
    "load_prices_repeats": price_jobs.load_prices_repeats,
    "load_prices_incremental": price_stream.load_prices_incremental,
    "price_drop_reasons": price_jobs.price_drop_reasons,
    "price_resolution_summary": price_jobs.price_resolution_summary,
    "repeated_security_prices": price_jobs.repeated_security_prices,
    "revived_identifier_usage": price_jobs.revived_identifier_usage,
    "revived_mapping_usage": price_jobs.revived_mapping_usage,
    "ids_as_of": price_jobs.ids_as_of,
    "id_map_overlaps": price_jobs.id_map_overlaps,
    "recycled_identifiers": price_jobs.recycled_identifiers,
    "identifier_timeline": price_jobs.identifier_timeline,
    "fixed_width_table": reports.fixed_width_table,
    "monthly_normals": reports.monthly_normals,
    "monthly_price_bars": reports.monthly_price_bars,
    "security_price_coverage": reports.security_price_coverage,
    "compact_id_map": reports.compact_id_map,
    "apply_map_changes": price_jobs.apply_map_changes,
    "heat_waves": reports.heat_waves,
    "month_end_prices": reports.month_end_prices,
    "unambiguous_id_map": reports.unambiguous_id_map,
    "linked_securities": reports.linked_securities,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding one table per name")
    parser.add_argument("--format", default="parquet", help="format of the input tables")
    parser.add_argument("--station-format", default=None,
                        help="format of the station list, where it differs from the readings'")
    parser.add_argument("--out", help="output folder (must not exist for non-sink jobs)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--follow", metavar="INTERVAL", help="keep a streaming job running, with "
                        "a batch at this interval, such as '10 seconds'")
    return parser.parse_args(argv)


def stop_signals() -> threading.Event:
    """An event that termination and interrupt signals set."""
    stop = threading.Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stop.set())
    return stop


def run(spark, args: argparse.Namespace):
    """Run the job named in ``args``; returns its result DataFrame."""
    job = JOBS[args.job]
    options = {"fmt": args.format}
    accepted = inspect.signature(job).parameters
    if args.station_format and "station_fmt" not in accepted:
        raise SystemExit(f"{args.job} takes no --station-format")
    if args.station_format:
        options["station_fmt"] = args.station_format
    if args.follow and "stopped" not in accepted:
        raise SystemExit(f"{args.job} is no streaming job and takes no --follow")
    if args.follow:
        options |= {"every": args.follow, "stopped": stop_signals().is_set}
    writes = "out_dir" in accepted
    if writes and args.out:
        options["out_dir"] = args.out
    result = job(spark, args.data_dir, **options)
    if args.out and not writes:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return result


def main(argv: list[str] | None = None) -> int:
    from tidewater.session import build_session

    args = parse_args(sys.argv[1:] if argv is None else argv)
    run(build_session(app_name=f"tidewater-{args.job}"), args)
    return 0
