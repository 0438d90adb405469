"""Every query equals its reference SQL, as a multiset, on real and odd tables.

The reference SQL runs in DuckDB over the same Parquet tables and states each
rule directly (quotes are resolved row by row with EXISTS tests), so it checks
the Spark plans, which are shaped for scale, against the plain reading.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import as_multiset, duck, sql_rows
from tidewater.plans import prices as price_jobs
from tidewater.plans import reports
from tidewater.plans import weather as weather_jobs
from tidewater.streaming import board as board_stream
from tidewater.streaming import maxima as maxima_stream
from tidewater.streaming import prices as price_stream

CASES = {
    "parse_stations": (weather_jobs.parse_stations, weather_jobs.PARSED_STATIONS_SQL),
    "parse_observations": (weather_jobs.parse_observations, weather_jobs.PARSED_OBSERVATIONS_SQL),
    "parse_observations_anywhere": (weather_jobs.parse_observations_anywhere,
                                    weather_jobs.PARSED_OBSERVATIONS_ANYWHERE_SQL),
    "observation_fields": (weather_jobs.observation_fields,
                           weather_jobs.TYPED_OBSERVATION_FIELDS_SQL),
    "observation_line_errors": (weather_jobs.observation_line_errors,
                                weather_jobs.BAD_OBSERVATION_LINES_SQL),
    "read_typed_observations": (weather_jobs.read_typed_observations,
                                weather_jobs.TYPED_OBSERVATIONS_SQL),
    "station_join": (weather_jobs.station_join, weather_jobs.STATION_JOIN_SQL),
    "unmatched_observations": (weather_jobs.unmatched_observations,
                               weather_jobs.UNMATCHED_OBSERVATIONS_SQL),
    "station_duplicates": (weather_jobs.station_duplicates, weather_jobs.STATION_DUPLICATES_SQL),
    "station_yearly_max": (weather_jobs.station_yearly_max, weather_jobs.STATION_YEARLY_MAXIMA_SQL),
    "station_year_coverage": (weather_jobs.station_year_coverage,
                              weather_jobs.STATION_YEAR_COVERAGE_SQL),
    "yearly_max_text": (weather_jobs.yearly_max_text, weather_jobs.YEARLY_MAXIMA_LINES_SQL),
    "yearly_max_text_anywhere": (weather_jobs.yearly_max_text_anywhere,
                                 weather_jobs.YEARLY_MAXIMA_LINES_ANYWHERE_SQL),
    "yearly_max_sql": (weather_jobs.yearly_max_sql, weather_jobs.YEARLY_MAXIMA_SQL),
    "yearly_max_dataset": (weather_jobs.yearly_max_dataset, weather_jobs.YEARLY_MAXIMA_SQL),
    "yearly_max_typed": (weather_jobs.yearly_max_typed, weather_jobs.YEARLY_MAXIMA_TYPED_SQL),
    "live_station_board": (board_stream.live_station_board, board_stream.STATION_BOARD_SQL),
    "yearly_max_stream": (maxima_stream.yearly_max_stream, weather_jobs.YEARLY_MAXIMA_SQL),
    "read_prices": (price_jobs.read_prices, price_jobs.DATED_PRICES_SQL),
    "read_external_ids": (price_jobs.read_external_ids, price_jobs.PARSED_ID_MAP_SQL),
    "read_exchanges": (price_jobs.read_exchanges, price_jobs.EXCHANGES_SQL),
    "read_securities": (price_jobs.read_securities, price_jobs.SECURITIES_SQL),
    "price_date_errors": (price_jobs.price_date_errors, price_jobs.PRICE_DATE_ERRORS_SQL),
    "id_map_date_errors": (price_jobs.id_map_date_errors, price_jobs.ID_MAP_DATE_ERRORS_SQL),
    "attach_exchange": (price_jobs.attach_exchange, price_jobs.ATTACHED_PRICES_SQL),
    "resolve_ids": (price_jobs.resolve_ids, price_jobs.RESOLVED_IDS_SQL),
    "superseded_ids": (price_jobs.superseded_ids, price_jobs.SUPERSEDED_IDS_SQL),
    "drop_superseded": (price_jobs.drop_superseded, price_jobs.UNBLOCKED_UNRESOLVED_SQL),
    "revival_candidates": (price_jobs.revival_candidates, price_jobs.REVIVAL_CANDIDATES_SQL),
    "extend_ids": (price_jobs.extend_ids, price_jobs.REPAIRED_ID_MAP_SQL),
    "resolve_with_revival": (price_jobs.resolve_with_revival,
                             price_jobs.RESOLVED_WITH_REVIVAL_SQL),
    "quotes_long": (price_jobs.quotes_long, price_jobs.LONG_QUOTES_SQL),
    "load_prices": (price_jobs.load_prices, price_jobs.SECURITY_PRICES_SQL),
    "load_prices_repeats": (price_jobs.load_prices_repeats,
                            price_jobs.SECURITY_PRICES_WITH_REPEATS_SQL),
    "load_prices_incremental": (price_stream.load_prices_incremental,
                                price_jobs.SECURITY_PRICES_SQL),
    "price_drop_reasons": (price_jobs.price_drop_reasons, price_jobs.PRICE_DROP_REASONS_SQL),
    "price_resolution_summary": (price_jobs.price_resolution_summary,
                                 price_jobs.PRICE_RESOLUTION_SUMMARY_SQL),
    "repeated_security_prices": (price_jobs.repeated_security_prices,
                                 price_jobs.REPEATED_SECURITY_PRICES_SQL),
    "revived_identifier_usage": (price_jobs.revived_identifier_usage,
                                 price_jobs.REVIVED_IDENTIFIER_USAGE_SQL),
    "revived_mapping_usage": (price_jobs.revived_mapping_usage,
                              price_jobs.REVIVED_MAPPING_USAGE_SQL),
    "ids_as_of": (price_jobs.ids_as_of, price_jobs.IDS_AS_OF_SQL),
    "id_map_overlaps": (price_jobs.id_map_overlaps, price_jobs.ID_MAP_OVERLAPS_SQL),
    "recycled_identifiers": (price_jobs.recycled_identifiers, price_jobs.RECYCLED_IDENTIFIERS_SQL),
    "fixed_width_table": (reports.fixed_width_table, reports.DAILY_SUMMARY_SQL),
    "monthly_normals": (reports.monthly_normals, reports.MONTHLY_NORMALS_SQL),
    "monthly_price_bars": (reports.monthly_price_bars, reports.MONTHLY_PRICE_BARS_SQL),
    "security_price_coverage": (reports.security_price_coverage, reports.SECURITY_PRICE_COVERAGE_SQL),
    "compact_id_map": (reports.compact_id_map, reports.COMPACT_ID_MAP_SQL),
    "apply_map_changes": (price_jobs.apply_map_changes, price_jobs.PRICE_CHANGES_SQL),
    "heat_waves": (reports.heat_waves, reports.HEAT_WAVES_SQL),
    "month_end_prices": (reports.month_end_prices, reports.MONTH_END_PRICES_SQL),
    "unambiguous_id_map": (reports.unambiguous_id_map, reports.UNAMBIGUOUS_ID_MAP_SQL),
    "linked_securities": (reports.linked_securities, reports.LINKED_SECURITIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables under the test data folder")
    result = job(spark, path)
    columns, expected = sql_rows(duck(path), sql)
    assert result.columns == columns
    assert as_multiset(result.collect()) == as_multiset(expected)
