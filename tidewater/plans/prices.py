"""Price jobs over a data folder holding ``price_quotes``, ``external_ids``,
``exchanges`` and ``securities``.

Every function takes the session and the folder and returns a DataFrame.  The
loads write their output (replacing the target folder, in the input's format,
with a bounded number of files) and return what was written.  The repaired
identifier map is offered as its own table and never overwrites the input map.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.operators import identifiers as id_ops
from tidewater.operators import prices as price_ops
from tidewater.session import run_dir, warn_without_skew_splitting
from tidewater.sources import readers, sinks

DEFAULT_AS_OF = datetime.date(2015, 6, 30)
DEFAULT_KNOWN = datetime.date(2015, 12, 31)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def stored_timeline(spark: SparkSession, id_map: DataFrame, path: str | None = None) -> DataFrame:
    """Compute the identifier timeline, store it and return the stored table.

    By default it goes to a fresh folder under the session's shared folder.

    The timeline is a map-sized table, cheap to write.  Reading it back cuts
    the lineage and gives the quote join a plain shuffle on both sides, which
    lets adaptive execution split a heavily quoted identifier across tasks (a
    side that arrives already partitioned by the key would prevent that).
    """
    warn_without_skew_splitting(spark, "identifier resolution")
    path = path or run_dir(spark, "timeline")
    id_ops.compact_timeline(id_map).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_prices(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Quotes by their declared schema plus the parsed price date ``date2``."""
    return readers.read_prices(spark, readers.table_path(data_dir, "price_quotes", fmt), fmt)


def read_external_ids(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The identifier map with ``startDate2`` and ``endDate2`` parsed."""
    return readers.read_external_ids(spark, readers.table_path(data_dir, "external_ids", fmt), fmt)


def read_exchanges(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return readers.read_exchanges(spark, readers.table_path(data_dir, "exchanges", fmt), fmt)


def read_securities(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return readers.read_securities(spark, readers.table_path(data_dir, "securities", fmt), fmt)


def price_date_errors(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return price_ops.price_date_errors(read_prices(spark, data_dir, fmt))


def id_map_date_errors(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return id_ops.id_map_date_errors(read_external_ids(spark, data_dir, fmt))


def attach_exchange(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return price_ops.attach_exchange(read_prices(spark, data_dir, fmt),
                                     read_exchanges(spark, data_dir, fmt))


def resolve_ids(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return price_ops.resolve_ids(attach_exchange(spark, data_dir, fmt),
                                 read_external_ids(spark, data_dir, fmt))


def superseded_ids(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return id_ops.superseded_ids(read_external_ids(spark, data_dir, fmt))


def drop_superseded(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    id_map = read_external_ids(spark, data_dir, fmt)
    return price_ops.drop_superseded(resolve_ids(spark, data_dir, fmt),
                                     id_ops.superseded_ids(id_map))


def revival_candidates(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return price_ops.revival_candidates(drop_superseded(spark, data_dir, fmt),
                                        read_external_ids(spark, data_dir, fmt))


def extend_ids(spark: SparkSession, data_dir: str, fmt: str = "parquet",
               out_dir: str | None = None) -> DataFrame:
    """Repair the identifier map, store it as a new table and return it."""
    id_map = read_external_ids(spark, data_dir, fmt)
    repaired = price_ops.extend_ids(id_map, revival_candidates(spark, data_dir, fmt))
    path = f"{_out(spark, out_dir, 'extend_ids')}/external_ids_repaired.{fmt}"
    sinks.write_table(repaired, path, fmt)
    return spark.read.schema(repaired.schema).format(fmt).load(path)


def _timeline_for(spark: SparkSession, id_map: DataFrame,
                  timeline: DataFrame | None) -> DataFrame:
    """The given stored timeline, or a freshly built and stored one."""
    return timeline if timeline is not None else stored_timeline(spark, id_map)


def resolve_with_revival(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                         timeline: DataFrame | None = None) -> DataFrame:
    """Every exchange-attached quote resolved to its securities.

    ``timeline`` may be a timeline stored earlier with ``stored_timeline`` for
    the same identifier map, so several jobs share one build.
    """
    id_map = read_external_ids(spark, data_dir, fmt)
    timeline = _timeline_for(spark, id_map, timeline)
    return price_ops.resolve_with_revival(attach_exchange(spark, data_dir, fmt), id_map, timeline)


def quotes_long(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return price_ops.quotes_long(attach_exchange(spark, data_dir, fmt),
                                 ["secIdExternal", "externalIdTypeId", "exchangeId", "date"])


def _write_prices(spark: SparkSession, rows: DataFrame, out: str, fmt: str) -> DataFrame:
    path = f"{out}/security_prices"
    sinks.write_table(rows, path, fmt, mode="overwrite")
    return spark.read.schema(schemas.SECURITY_PRICES).format(fmt).load(path)


def load_prices(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                out_dir: str | None = None,
                max_files: int | None = schemas.MAX_PRICE_FILES,
                timeline: DataFrame | None = None) -> DataFrame:
    """Load quotes into long security prices, replacing ``<out>/security_prices``.

    All four inputs are read by their declared schemas in format ``fmt``; the
    securities table is only checked to be present, no result depends on it.
    Output is written in the input format, in at most ``max_files`` files.
    ``timeline`` may be a stored timeline of the same map (see ``stored_timeline``).
    """
    out = _out(spark, out_dir, "load_prices")
    read_securities(spark, data_dir, fmt)
    id_map = read_external_ids(spark, data_dir, fmt)
    rows = price_ops.load_prices(read_prices(spark, data_dir, fmt),
                                 read_exchanges(spark, data_dir, fmt),
                                 id_map, _timeline_for(spark, id_map, timeline), max_files)
    return _write_prices(spark, rows, out, fmt)


def load_prices_repeats(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                        out_dir: str | None = None,
                        max_files: int | None = schemas.MAX_PRICE_FILES,
                        timeline: DataFrame | None = None) -> DataFrame:
    """``load_prices`` in the batch-dependent repeat mode (see ``resolve_with_repeats``)."""
    out = _out(spark, out_dir, "load_prices_repeats")
    id_map = read_external_ids(spark, data_dir, fmt)
    rows = price_ops.load_prices_repeats(read_prices(spark, data_dir, fmt),
                                         read_exchanges(spark, data_dir, fmt),
                                         id_map, _timeline_for(spark, id_map, timeline), max_files)
    return _write_prices(spark, rows, out, fmt)


def update_prices(spark: SparkSession, loaded: DataFrame, prices: DataFrame, exchanges: DataFrame,
                  old_map: DataFrame, new_map: DataFrame, out_dir: str,
                  fmt: str = "parquet") -> DataFrame:
    """Bring ``loaded``, made from ``prices`` with ``old_map``, up to date for ``new_map``.

    Writes the new table to ``<out_dir>/security_prices`` (which must not exist) and returns
    the changes: every price whose number of rows differs, with ``before`` and ``after``.
    Quotes that the change cannot affect are not resolved again.
    """
    changed = sinks.stored(id_ops.timeline_changes(
        stored_timeline(spark, old_map), stored_timeline(spark, new_map)), "timeline-changes")
    changes = sinks.stored(price_ops.price_changes(loaded, prices, exchanges, changed), "price-changes")
    sinks.write_table(price_ops.updated_prices(loaded, changes), f"{out_dir}/security_prices", fmt)
    return changes


def apply_map_changes(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                      out_dir: str | None = None,
                      known: datetime.date = DEFAULT_KNOWN) -> DataFrame:
    """Load prices with the map as it stood on ``known``, then apply what changed since.

    Writes both tables, ``<out>/known/security_prices`` and ``<out>/current/security_prices``,
    and returns every price that was added or withdrawn (see ``update_prices``).
    """
    out = _out(spark, out_dir, "apply_map_changes")
    new_map = read_external_ids(spark, data_dir, fmt)
    old_map = id_ops.map_as_known(new_map, known)
    loaded = load_prices(spark, data_dir, fmt, f"{out}/known",
                         timeline=stored_timeline(spark, old_map))
    return update_prices(spark, loaded, read_prices(spark, data_dir, fmt),
                         read_exchanges(spark, data_dir, fmt), old_map, new_map,
                         f"{out}/current", fmt)


def revived_identifier_usage(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                             timeline: DataFrame | None = None) -> DataFrame:
    """Quotes resolved by revival, per identifier and security, with their date range."""
    id_map = read_external_ids(spark, data_dir, fmt)
    return price_ops.revived_identifier_usage(attach_exchange(spark, data_dir, fmt), id_map,
                                              _timeline_for(spark, id_map, timeline))


def revived_mapping_usage(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Quotes resolved by revival, per mapping with its original bounds."""
    return price_ops.revived_mapping_usage(attach_exchange(spark, data_dir, fmt),
                                           read_external_ids(spark, data_dir, fmt))


def security_price_rows(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The rows that ``load_prices`` writes, for reports that need no stored load."""
    id_map = read_external_ids(spark, data_dir, fmt)
    return price_ops.load_prices(read_prices(spark, data_dir, fmt),
                                 read_exchanges(spark, data_dir, fmt), id_map,
                                 stored_timeline(spark, id_map))


def repeated_security_prices(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Securities that a price load would price twice or more for one day and type."""
    return price_ops.repeated_security_prices(security_price_rows(spark, data_dir, fmt))


def price_drop_reasons(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       timeline: DataFrame | None = None) -> DataFrame:
    id_map = read_external_ids(spark, data_dir, fmt)
    timeline = _timeline_for(spark, id_map, timeline)
    return price_ops.price_drop_reasons(read_prices(spark, data_dir, fmt),
                                        read_exchanges(spark, data_dir, fmt), id_map, timeline)


def price_resolution_summary(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                             timeline: DataFrame | None = None) -> DataFrame:
    id_map = read_external_ids(spark, data_dir, fmt)
    timeline = _timeline_for(spark, id_map, timeline)
    return price_ops.price_resolution_summary(read_prices(spark, data_dir, fmt),
                                              read_exchanges(spark, data_dir, fmt), id_map,
                                              timeline)


def identifier_timeline(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per identifier, the date segments [segStart, segEnd) between its validity
    bounds, each with its outcome and the securities a quote dated inside resolves to
    (one row per security; a segment that resolves nothing has one row with null
    secId).  segEnd null means unbounded."""
    return id_ops.timeline(read_external_ids(spark, data_dir, fmt)).select(
        "externalId", "externalIdTypeId", "country", "segStart", "segEnd", "outcome", "secId")


def ids_as_of(spark: SparkSession, data_dir: str, fmt: str = "parquet",
              as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    return id_ops.ids_as_of(read_external_ids(spark, data_dir, fmt), as_of)


def id_map_overlaps(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return id_ops.id_map_overlaps(read_external_ids(spark, data_dir, fmt))


def recycled_identifiers(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return id_ops.recycled_identifiers(read_external_ids(spark, data_dir, fmt))


# Reference SQL (DuckDB dialect) over the raw tables, stating what each query returns.
# Quotes are evaluated one row at a time with EXISTS tests, the direct reading of
# the resolution rules, independent of the timeline used by the jobs above.

# Price date pattern in DuckDB's dialect: year, then optional -month, -day and a time.
_PRICE_DATE_RE = r"'(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$'"

DATED_PRICES_SQL = r"""
SELECT * EXCLUDE (_s, _y, _m, _d),
       CASE WHEN _y <> '' THEN CAST(try_strptime(
           _y || '-' || lpad(CASE WHEN _m = '' THEN '1' ELSE _m END, 2, '0')
              || '-' || lpad(CASE WHEN _d = '' THEN '1' ELSE _d END, 2, '0'),
           '%Y-%m-%d') AS DATE) END AS date2
FROM (
    SELECT *,
           regexp_extract(_s, PATTERN, 1) AS _y,
           regexp_extract(_s, PATTERN, 2) AS _m,
           regexp_extract(_s, PATTERN, 3) AS _d
    FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS _s FROM price_quotes) q
) q
""".replace("PATTERN", _PRICE_DATE_RE)

_BOUND = r"""CASE WHEN regexp_matches(COL, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
THEN CAST(try_strptime(
    regexp_extract(COL, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-'
    || lpad(regexp_extract(COL, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-'
    || lpad(regexp_extract(COL, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0'),
    '%Y-%m-%d') AS DATE) END"""

PARSED_ID_MAP_SQL = (
    "SELECT *, " + _BOUND.replace("COL", "startDate") + " AS startDate2, "
    + _BOUND.replace("COL", "endDate") + " AS endDate2 FROM external_ids")

EXCHANGES_SQL = "SELECT id, name, country FROM exchanges"
SECURITIES_SQL = "SELECT id, name, country FROM securities"

PRICE_DATE_ERRORS_SQL = f"""
SELECT secIdExternal, externalIdTypeId, exchangeName, date, name,
       CASE WHEN date IS NULL THEN 'missing' ELSE 'unparsable' END AS problem
FROM ({DATED_PRICES_SQL}) p
WHERE date2 IS NULL
"""

ID_MAP_DATE_ERRORS_SQL = f"""
SELECT secId, externalId, externalIdTypeId, country, startDate, endDate,
       CASE WHEN startDate IS NULL THEN 'missing' WHEN startDate2 IS NULL THEN 'unparsable' END
           AS startProblem,
       CASE WHEN endDate IS NULL THEN 'missing' WHEN endDate2 IS NULL THEN 'unparsable' END
           AS endProblem
FROM ({PARSED_ID_MAP_SQL}) m
WHERE startDate2 IS NULL OR endDate2 IS NULL
"""

# Common table expressions: p dated quotes, a exchange-attached quotes, m the
# parsed map, u its usable rows, sup superseded mappings, x attached quotes
# with their case tests.
_PRICE_CTES = f"""
WITH p AS ({DATED_PRICES_SQL}),
a AS (
    SELECT p.*, e.id AS exchangeId, e.country AS country
    FROM p JOIN exchanges e
      ON e.country = string_split(p.exchangeName, ':')[1]
     AND e.name = string_split(p.exchangeName, ':')[2]
),
m AS ({PARSED_ID_MAP_SQL}),
u AS (SELECT * FROM m WHERE secId IS NOT NULL),
sup AS (
    SELECT DISTINCT u.secId, u.externalId, u.externalIdTypeId, u.country, u.endDate2
    FROM u
    WHERE EXISTS (SELECT 1 FROM u u2
                  WHERE u2.secId = u.secId AND u2.externalIdTypeId = u.externalIdTypeId
                    AND u2.country = u.country AND u2.startDate2 >= u.endDate2)
),
x AS (
    SELECT a.*,
           EXISTS (SELECT 1 FROM u WHERE u.externalId = a.secIdExternal
                     AND u.externalIdTypeId = a.externalIdTypeId AND u.country = a.country
                     AND u.startDate2 <= a.date2 AND a.date2 < u.endDate2) AS _active,
           EXISTS (SELECT 1 FROM sup s WHERE s.externalId = a.secIdExternal
                     AND s.externalIdTypeId = a.externalIdTypeId AND s.country = a.country
                     AND s.endDate2 <= a.date2) AS _blocked
    FROM a
),
resolved AS (
    SELECT x.* EXCLUDE (_active, _blocked), u.secId, 'active' AS _case
    FROM x JOIN u ON u.externalId = x.secIdExternal AND u.externalIdTypeId = x.externalIdTypeId
                 AND u.country = x.country AND u.startDate2 <= x.date2 AND x.date2 < u.endDate2
    WHERE x._active
    UNION ALL
    SELECT x.* EXCLUDE (_active, _blocked), u.secId, 'revived' AS _case
    FROM x JOIN u ON u.externalId = x.secIdExternal AND u.externalIdTypeId = x.externalIdTypeId
                 AND u.country = x.country AND u.startDate2 <= x.date2 AND u.endDate2 <= x.date2
    WHERE NOT x._active AND NOT x._blocked AND x.date2 < DATE '2299-12-31'
)
"""

ATTACHED_PRICES_SQL = _PRICE_CTES + "SELECT * FROM a"

RESOLVED_IDS_SQL = _PRICE_CTES + """
SELECT a.*, u.secId
FROM a LEFT JOIN u ON u.externalId = a.secIdExternal AND u.externalIdTypeId = a.externalIdTypeId
                  AND u.country = a.country AND u.startDate2 <= a.date2 AND a.date2 < u.endDate2
"""

SUPERSEDED_IDS_SQL = _PRICE_CTES + "SELECT * FROM sup"

_REMAINING = """
remaining AS (
    SELECT a.* FROM a
    WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.externalId = a.secIdExternal
                        AND u.externalIdTypeId = a.externalIdTypeId AND u.country = a.country
                        AND u.startDate2 <= a.date2 AND a.date2 < u.endDate2)
      AND NOT EXISTS (SELECT 1 FROM sup s WHERE s.externalId = a.secIdExternal
                        AND s.externalIdTypeId = a.externalIdTypeId AND s.country = a.country
                        AND s.endDate2 <= a.date2)
),
candidates AS (
    SELECT DISTINCT u.* FROM u
    WHERE EXISTS (SELECT 1 FROM remaining r WHERE u.externalId = r.secIdExternal
                    AND u.externalIdTypeId = r.externalIdTypeId AND u.country = r.country
                    AND u.endDate2 <= r.date2)
)
"""

UNBLOCKED_UNRESOLVED_SQL = _PRICE_CTES + "," + _REMAINING + "SELECT * FROM remaining"

REVIVAL_CANDIDATES_SQL = _PRICE_CTES + "," + _REMAINING + "SELECT * FROM candidates"

REPAIRED_ID_MAP_SQL = _PRICE_CTES + "," + _REMAINING + """
SELECT m.secId, m.externalId, m.externalIdTypeId, m.country, m.startDate,
       CASE WHEN _revive THEN '2299-12-31' ELSE m.endDate END AS endDate,
       m.startDate2,
       CASE WHEN _revive THEN DATE '2299-12-31' ELSE m.endDate2 END AS endDate2
FROM (SELECT m.*, EXISTS (SELECT 1 FROM candidates c
                          WHERE c.secId = m.secId AND c.externalId = m.externalId
                            AND c.externalIdTypeId = m.externalIdTypeId AND c.country = m.country
                            AND c.startDate2 = m.startDate2 AND c.endDate2 = m.endDate2) AS _revive
      FROM m) m
"""

RESOLVED_WITH_REVIVAL_SQL = _PRICE_CTES + "SELECT * EXCLUDE (_case) FROM resolved"

_QUOTE_ROWS = """
SELECT {ids}, date2 AS date, priceType, price FROM (
    SELECT *, 'open' AS priceType, open AS price FROM {src}
    UNION ALL SELECT *, 'close' AS priceType, close AS price FROM {src}
    UNION ALL SELECT *, 'bid' AS priceType, bid AS price FROM {src}
    UNION ALL SELECT *, 'offer' AS priceType, offer AS price FROM {src}
) q
WHERE price > -0.1
"""

LONG_QUOTES_SQL = _PRICE_CTES + _QUOTE_ROWS.format(
    ids="secIdExternal, externalIdTypeId, exchangeId", src="a")

SECURITY_PRICES_SQL = _PRICE_CTES + _QUOTE_ROWS.format(
    ids="secId, exchangeId", src="resolved")

MAP_AS_KNOWN_SQL = f"""
SELECT * REPLACE (CASE WHEN endDate2 > DATE '2015-12-31' THEN DATE '2299-12-31' ELSE endDate2 END
                  AS endDate2)
FROM ({PARSED_ID_MAP_SQL}) m WHERE startDate2 IS NULL OR startDate2 <= DATE '2015-12-31'
"""

PRICE_CHANGES_SQL = f"""
WITH o AS (SELECT *, count(*) AS n FROM ({SECURITY_PRICES_SQL.replace(PARSED_ID_MAP_SQL,
                                                                      MAP_AS_KNOWN_SQL)}) q
           GROUP BY ALL),
c AS (SELECT *, count(*) AS n FROM ({SECURITY_PRICES_SQL}) q GROUP BY ALL)
SELECT secId, exchangeId, date, priceType, price, coalesce(o.n, 0) AS before,
       coalesce(c.n, 0) AS after
FROM o FULL JOIN c USING (secId, exchangeId, date, priceType, price)
WHERE coalesce(o.n, 0) <> coalesce(c.n, 0)
"""

SECURITY_PRICES_WITH_REPEATS_SQL = _PRICE_CTES + """,
unresolved_latest AS (
    SELECT secIdExternal, externalIdTypeId, country, max(date2) AS latest
    FROM x WHERE NOT x._active AND x.date2 IS NOT NULL
    GROUP BY secIdExternal, externalIdTypeId, country
),
reached AS (
    SELECT s.* FROM sup s JOIN unresolved_latest l
      ON s.externalId = l.secIdExternal AND s.externalIdTypeId = l.externalIdTypeId
     AND s.country = l.country AND s.endDate2 <= l.latest
),
repeated AS (
    SELECT r.* FROM resolved r
    LEFT JOIN reached s
      ON s.externalId = r.secIdExternal AND s.externalIdTypeId = r.externalIdTypeId
     AND s.country = r.country AND s.endDate2 <= r.date2
    WHERE r._case = 'active'
    UNION ALL
    SELECT * FROM resolved WHERE _case = 'revived'
)
""" + _QUOTE_ROWS.format(ids="secId, exchangeId", src="repeated")

_CLASSIFIED_QUOTES = f"""
WITH p AS ({DATED_PRICES_SQL}),
ex AS (SELECT DISTINCT country, name FROM exchanges),
a AS (
    SELECT p.*, e.country AS country
    FROM p LEFT JOIN ex e
      ON e.country = string_split(p.exchangeName, ':')[1]
     AND e.name = string_split(p.exchangeName, ':')[2]
),
m AS ({PARSED_ID_MAP_SQL}),
u AS (SELECT * FROM m WHERE secId IS NOT NULL),
sup AS (
    SELECT DISTINCT u.secId, u.externalId, u.externalIdTypeId, u.country, u.endDate2
    FROM u
    WHERE EXISTS (SELECT 1 FROM u u2
                  WHERE u2.secId = u.secId AND u2.externalIdTypeId = u.externalIdTypeId
                    AND u2.country = u.country AND u2.startDate2 >= u.endDate2)
),
c AS (
    SELECT a.*,
           (SELECT count(*) FROM u WHERE u.externalId = a.secIdExternal
              AND u.externalIdTypeId = a.externalIdTypeId AND u.country = a.country
              AND u.startDate2 <= a.date2 AND a.date2 < u.endDate2) AS _nActive,
           EXISTS (SELECT 1 FROM sup s WHERE s.externalId = a.secIdExternal
              AND s.externalIdTypeId = a.externalIdTypeId AND s.country = a.country
              AND s.endDate2 <= a.date2) AS _blocked,
           (SELECT count(*) FROM u WHERE u.externalId = a.secIdExternal
              AND u.externalIdTypeId = a.externalIdTypeId AND u.country = a.country
              AND u.startDate2 <= a.date2 AND u.endDate2 <= a.date2) AS _nRevive,
           (CASE WHEN open > -0.1 THEN 1 ELSE 0 END + CASE WHEN close > -0.1 THEN 1 ELSE 0 END
            + CASE WHEN bid > -0.1 THEN 1 ELSE 0 END + CASE WHEN offer > -0.1 THEN 1 ELSE 0 END)
               AS _quotes
    FROM a
),
k AS (
    SELECT *,
           CASE WHEN country IS NULL THEN 'no_exchange'
                WHEN date2 IS NULL THEN 'unresolved'
                WHEN _nActive > 0 THEN 'active'
                WHEN _blocked THEN 'superseded'
                WHEN date2 < DATE '2299-12-31' AND _nRevive > 0 THEN 'revived'
                ELSE 'unresolved' END AS _class
    FROM c
)
"""

PRICE_DROP_REASONS_SQL = _CLASSIFIED_QUOTES + """
SELECT secIdExternal, externalIdTypeId, exchangeName, date, name, reason FROM (
    SELECT *, CASE WHEN _class = 'no_exchange' THEN 'no_exchange'
                   WHEN date2 IS NULL THEN 'bad_date'
                   WHEN _class = 'superseded' THEN 'superseded'
                   WHEN _class = 'unresolved' THEN 'no_mapping'
                   WHEN _quotes = 0 THEN 'no_quotes' END AS reason
    FROM k
) r
WHERE reason IS NOT NULL
"""

PRICE_RESOLUTION_SUMMARY_SQL = _CLASSIFIED_QUOTES + f"""
SELECT count(*) AS prices,
       count(*) FILTER (WHERE _class = 'no_exchange') AS noExchange,
       count(*) FILTER (WHERE _class = 'active') AS active,
       count(*) FILTER (WHERE _class = 'active' AND _nActive >= 2) AS activeMulti,
       count(*) FILTER (WHERE _class = 'superseded') AS superseded,
       count(*) FILTER (WHERE _class = 'revived') AS revived,
       count(*) FILTER (WHERE _class = 'revived' AND _nRevive >= 2) AS revivedMulti,
       count(*) FILTER (WHERE _class = 'unresolved') AS unresolved,
       (SELECT count(*) FROM ({SECURITY_PRICES_SQL}) o) AS outputRows
FROM k
"""

REVIVED_IDENTIFIER_USAGE_SQL = _PRICE_CTES + """
SELECT secIdExternal AS externalId, externalIdTypeId, country, secId, count(*) AS quotes,
       min(date2) AS firstDate, max(date2) AS lastDate
FROM resolved
WHERE _case = 'revived'
GROUP BY secIdExternal, externalIdTypeId, country, secId
"""

REVIVED_MAPPING_USAGE_SQL = _PRICE_CTES + """,
ended AS (
    SELECT externalId, externalIdTypeId, country, secId, startDate2, endDate2, count(*) AS mappings
    FROM u WHERE startDate2 IS NOT NULL AND endDate2 IS NOT NULL
    GROUP BY ALL
),
hits AS (
    SELECT x.id, x.date2, e.*
    FROM (SELECT *, row_number() OVER () AS id FROM x) x
    JOIN ended e ON e.externalId = x.secIdExternal AND e.externalIdTypeId = x.externalIdTypeId
                AND e.country = x.country AND e.startDate2 <= x.date2 AND e.endDate2 <= x.date2
    WHERE NOT x._active AND NOT x._blocked AND x.date2 < DATE '2299-12-31'
),
several AS (SELECT id AS sharedId FROM hits GROUP BY id HAVING count(DISTINCT secId) > 1)
SELECT externalId, externalIdTypeId, country, secId, startDate2 AS startDate, endDate2 AS endDate,
       mappings, count(*) AS quotes, min(date2) AS firstDate, max(date2) AS lastDate,
       count(sharedId) AS sharedQuotes
FROM hits LEFT JOIN several ON sharedId = id
GROUP BY ALL
"""

REPEATED_SECURITY_PRICES_SQL = f"""
SELECT secId, date, priceType, count(*) AS prices, count(DISTINCT exchangeId) AS exchanges,
       min(price) AS lowest, max(price) AS highest
FROM ({SECURITY_PRICES_SQL}) o
GROUP BY secId, date, priceType
HAVING count(*) >= 2
"""

IDS_AS_OF_SQL = f"""
SELECT externalId, externalIdTypeId, country, secId, count(*) AS mappings
FROM ({PARSED_ID_MAP_SQL}) m
WHERE secId IS NOT NULL AND startDate2 <= DATE '2015-06-30' AND DATE '2015-06-30' < endDate2
GROUP BY externalId, externalIdTypeId, country, secId
"""

ID_MAP_OVERLAPS_SQL = f"""
WITH v AS (
    SELECT DISTINCT externalId, externalIdTypeId, country, secId, startDate2, endDate2
    FROM ({PARSED_ID_MAP_SQL}) m
    WHERE secId IS NOT NULL AND startDate2 IS NOT NULL AND endDate2 IS NOT NULL
)
SELECT a.externalId, a.externalIdTypeId, a.country,
       a.secId AS secIdA, a.startDate2 AS startA, a.endDate2 AS endA,
       b.secId AS secIdB, b.startDate2 AS startB, b.endDate2 AS endB
FROM v a JOIN v b
  ON a.externalId = b.externalId AND a.externalIdTypeId = b.externalIdTypeId
 AND a.country = b.country
 AND (a.secId < b.secId
      OR (a.secId = b.secId AND (a.startDate2 < b.startDate2
          OR (a.startDate2 = b.startDate2 AND a.endDate2 < b.endDate2))))
 AND a.startDate2 < b.endDate2 AND b.startDate2 < a.endDate2
"""

RECYCLED_IDENTIFIERS_SQL = f"""
SELECT externalId, externalIdTypeId, country, count(DISTINCT secId) AS securities,
       count(*) AS mappings, min(startDate2) AS firstStart, max(endDate2) AS lastEnd
FROM ({PARSED_ID_MAP_SQL}) m
WHERE secId IS NOT NULL
GROUP BY externalId, externalIdTypeId, country
HAVING count(DISTINCT secId) >= 2
"""
