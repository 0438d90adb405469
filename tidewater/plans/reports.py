"""Reports built on the weather and price jobs: normals, heat waves, bars, coverage, map reviews.

Each function takes the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import fixed_width, groups
from tidewater.operators import identifiers as id_ops
from tidewater.operators import observations as obs_ops
from tidewater.plans import prices as price_jobs
from tidewater.plans import weather as weather_jobs
from tidewater.sources import readers, sinks


def fixed_width_table(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                      layout: tuple[fixed_width.FieldSpec, ...] = fixed_width.DAILY_SUMMARY
                      ) -> DataFrame:
    """Good observation lines cut into the typed columns of ``layout``."""
    lines = readers.read_observation_lines(spark, data_dir, fmt)
    return fixed_width.cut_lines(obs_ops.data_lines(lines).where("problem IS NULL"), layout)


def monthly_normals(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean temperature per month and country beside the long-term normal of its stations.

    Every station weighs the same.  Its normal for a calendar month is the mean of
    its monthly means over all years.  Readings shrink to one row per station and
    month, combined map-side, before anything is joined.
    """
    readings = (obs_ops.observation_fields(readers.read_observation_lines(spark, data_dir, fmt))
                .where((F.col("temperature") != schemas.MISSING_TEMPERATURE)
                       & F.col("month").between(1, 12)).distinct())
    means = readings.groupBy("stationName", "year", "month").agg(
        F.avg("temperature").alias("mean"))
    means = means.withColumn("normal", F.avg("mean").over(
        Window.partitionBy("stationName", "month")))
    listed = weather_jobs.stations(spark, data_dir, fmt).distinct()
    return (means.join(listed, "stationName").groupBy("year", "month", "country")
            .agg(F.count("*").alias("stations"), F.avg("mean").alias("meanTemp"),
                 F.avg("normal").alias("normalTemp")))


def monthly_price_bars(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Open, high, low and close per security, exchange and month of the loaded prices.

    Only open and close prices count.  Repeated quotes change nothing.
    """
    rows = (price_jobs.security_price_rows(spark, data_dir, fmt)
            .where(F.col("priceType").isin("open", "close") & ~F.isnan("price")))
    first_open = F.max(F.when(F.col("priceType") == "open", F.struct(
        (-F.unix_date("date")).alias("order"), "price")))
    last_close = F.max(F.when(F.col("priceType") == "close", F.struct("date", "price")))
    return (rows.groupBy("secId", "exchangeId", F.trunc("date", "month").alias("month"))
            .agg(first_open["price"].alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), last_close["price"].alias("close"),
                 F.countDistinct("date").alias("days")))


def security_price_coverage(spark: SparkSession, data_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    """How many prices, days and exchanges a price load gives every security.

    Has listed securities without prices as well as priced ids that are not listed.
    """
    per_day = (price_jobs.security_price_rows(spark, data_dir, fmt)
               .groupBy("secId", "exchangeId", "date").agg(F.count("*").alias("prices")))
    covered = per_day.groupBy("secId").agg(
        F.sum("prices").alias("prices"), F.countDistinct("date").alias("days"),
        F.countDistinct("exchangeId").alias("exchanges"), F.min("date").alias("firstDate"),
        F.max("date").alias("lastDate"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("prices", "days", "exchanges")]
    return (price_jobs.read_securities(spark, data_dir, fmt)
            .join(covered, F.col("id") == F.col("secId"), "full")
            .select(F.coalesce("id", "secId").alias("secId"), F.col("id").isNotNull().alias("listed"),
                    "name", "country", *counts, "firstDate", "lastDate"))


def compact_id_map(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The identifier map with one row per unbroken validity range of an identifier's security."""
    return id_ops.compact_ranges(price_jobs.read_external_ids(spark, data_dir, fmt))


def heat_waves(spark: SparkSession, data_dir: str, fmt: str = "parquet",
               threshold: float = 90.0, min_days: int = 3) -> DataFrame:
    """Every run of ``min_days`` or more days on which a station reached ``threshold``."""
    return obs_ops.heat_waves(fixed_width_table(spark, data_dir, fmt), threshold, min_days)


def month_end_prices(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                     max_age: int = 365) -> DataFrame:
    """Close of every security and exchange at each month end, carried on for ``max_age`` days.

    The load shrinks to one close per month, combined map-side.  Each close then fills the
    month ends up to the next month that has one, so no price is compared with a calendar.
    """
    month = F.trunc("date", "month")
    closes = sinks.stored(
        price_jobs.security_price_rows(spark, data_dir, fmt)
        .where((F.col("priceType") == "close") & ~F.isnan("price"))
        .groupBy("secId", "exchangeId", month.alias("month"))
        .agg(F.max(F.struct("date", "price")).alias("last")), "month-closes")
    latest = closes.agg(F.max("month")).first()[0]
    following = F.lead("month").over(Window.partitionBy("secId", "exchangeId").orderBy("month"))
    until = F.least(F.add_months(following, -1), F.lit(latest).cast("date"),
                    F.trunc(F.date_add("last.date", max_age), "month"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return (closes.withColumn("until", until)
            .select("secId", "exchangeId", "last", months.alias("start"))
            .withColumn("monthEnd", F.last_day("start"))
            .select("secId", "exchangeId", "monthEnd", F.col("last.price").alias("close"),
                    F.col("last.date").alias("priceDate"),
                    F.date_diff("monthEnd", "last.date").cast("long").alias("age"))
            .where(F.col("age") <= max_age))


def unambiguous_id_map(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The identifier map in which an identifier names at most one security on any day."""
    return id_ops.unambiguous_ranges(price_jobs.read_external_ids(spark, data_dir, fmt))


def linked_securities(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Securities that have shared identifiers, grouped with all that they are linked to."""
    shared = sinks.stored(id_ops.shared_identifiers(
        price_jobs.read_external_ids(spark, data_dir, fmt)), "shared-identifiers")
    links = shared.select(F.col("secId").alias("a"), F.col("first").alias("b"))
    return id_ops.linked_securities(
        shared, groups.linked_groups(links, lambda rows: sinks.stored(rows, "security-groups")))


# Reference SQL (DuckDB dialect) over the raw tables, stating what each query returns.

def _field_sql(spec: fixed_width.FieldSpec) -> str:
    width = spec.last - spec.first + 1
    text = f"substring(value, {spec.first}, {width})"
    return {
        "string": text,
        "int": f"TRY_CAST(CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') "
               f"THEN trim({text}) END AS INTEGER)",
        "double": f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+(\\.[0-9]+)?') AND NOT "
                  f"(length({text}) = {width} AND regexp_full_match({text}, '9+\\.9+')) "
                  f"THEN CAST(trim({text}) AS DOUBLE) END",
        "date": f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') "
                f"THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END",
    }[spec.kind] + f' AS "{spec.name}"'


DAILY_SUMMARY_SQL = f"""
SELECT {", ".join(map(_field_sql, fixed_width.DAILY_SUMMARY))}
FROM ({weather_jobs.CLASSIFIED_LINES_SQL}) c
WHERE problem IS NULL
"""

MONTHLY_NORMALS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({weather_jobs.TYPED_OBSERVATION_FIELDS_SQL}) o
           WHERE temperature <> 9999.9 AND month BETWEEN 1 AND 12),
m AS (SELECT stationName, year, month, avg(temperature) AS mean FROM r GROUP BY ALL),
n AS (SELECT stationName, month, avg(mean) AS normal FROM m GROUP BY ALL),
s AS (SELECT DISTINCT * FROM ({weather_jobs.PARSED_STATIONS_SQL}) p)
SELECT m.year, m.month, s.country, count(DISTINCT m.stationName) AS stations,
       avg(mean) AS meanTemp, avg(normal) AS normalTemp
FROM m JOIN n ON m.stationName = n.stationName AND m.month = n.month
       JOIN s ON m.stationName = s.stationName
GROUP BY m.year, m.month, s.country
"""

MONTHLY_PRICE_BARS_SQL = f"""
SELECT secId, exchangeId, CAST(date_trunc('month', date) AS DATE) AS month,
       first(price ORDER BY date, price DESC) FILTER (WHERE priceType = 'open') AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY date DESC, price DESC) FILTER (WHERE priceType = 'close') AS close,
       count(DISTINCT date) AS days
FROM ({price_jobs.SECURITY_PRICES_SQL}) o
WHERE priceType IN ('open', 'close') AND NOT isnan(price)
GROUP BY ALL
"""

SECURITY_PRICE_COVERAGE_SQL = f"""
SELECT coalesce(s.id, c.secId) AS secId, s.id IS NOT NULL AS listed, s.name, s.country,
       coalesce(prices, 0) AS prices, coalesce(days, 0) AS days,
       coalesce(exchanges, 0) AS exchanges, firstDate, lastDate
FROM securities s FULL JOIN (
    SELECT secId, count(*) AS prices, count(DISTINCT date) AS days,
           count(DISTINCT exchangeId) AS exchanges, min(date) AS firstDate, max(date) AS lastDate
    FROM ({price_jobs.SECURITY_PRICES_SQL}) o GROUP BY secId) c ON s.id = c.secId
"""

# A range starts where no earlier mapping reaches, and ends where none goes on.
COMPACT_ID_MAP_SQL = f"""
WITH v AS (SELECT * FROM ({price_jobs.PARSED_ID_MAP_SQL}) m
           WHERE secId IS NOT NULL AND startDate2 < endDate2),
starts AS (SELECT DISTINCT externalId, externalIdTypeId, country, secId, startDate2 FROM v
           WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.externalId = v.externalId
               AND w.externalIdTypeId = v.externalIdTypeId AND w.country = v.country
               AND w.secId = v.secId AND w.startDate2 < v.startDate2
               AND w.endDate2 >= v.startDate2)),
ends AS (SELECT DISTINCT externalId, externalIdTypeId, country, secId, endDate2 FROM v
         WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.externalId = v.externalId
               AND w.externalIdTypeId = v.externalIdTypeId AND w.country = v.country
               AND w.secId = v.secId AND w.startDate2 <= v.endDate2 AND w.endDate2 > v.endDate2)),
runs AS (SELECT externalId, externalIdTypeId, country, secId, startDate2 AS startDate,
                min(endDate2) AS endDate
         FROM starts JOIN ends USING (externalId, externalIdTypeId, country, secId)
         WHERE endDate2 > startDate2 GROUP BY ALL)
SELECT r.externalId, r.externalIdTypeId, r.country, r.secId, r.startDate, r.endDate,
       count(*) AS mappings
FROM runs r JOIN v USING (externalId, externalIdTypeId, country, secId)
WHERE v.startDate2 >= r.startDate AND v.endDate2 <= r.endDate
GROUP BY ALL
"""

HEAT_WAVES_SQL = f"""
WITH h AS (SELECT stationName, date, max(maximum) AS maximum FROM ({DAILY_SUMMARY_SQL}) d
           WHERE maximum >= 90 AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY stationName ORDER BY date) AS INTEGER)
             AS run FROM h)
SELECT stationName, min(date) AS firstDate, max(date) AS lastDate, count(*) AS days,
       max(maximum) AS peak, first(date ORDER BY maximum DESC, date) AS peakDate
FROM r GROUP BY stationName, run HAVING count(*) >= 3
"""

MONTH_END_PRICES_SQL = f"""
WITH c AS (SELECT secId, exchangeId, date, max(price) AS price
           FROM ({price_jobs.SECURITY_PRICES_SQL}) o
           WHERE priceType = 'close' AND NOT isnan(price) GROUP BY ALL),
e AS (SELECT last_day(CAST(d AS DATE)) AS monthEnd
      FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), max(date),
                                          INTERVAL 1 MONTH)) AS d FROM c) s)
SELECT secId, exchangeId, monthEnd, arg_max(price, date) AS close, max(date) AS priceDate,
       monthEnd - max(date) AS age
FROM c JOIN e ON date <= monthEnd AND monthEnd - date <= 365
GROUP BY secId, exchangeId, monthEnd
"""

# Every stretch between two bounds has one owner; equal neighbours join.
UNAMBIGUOUS_ID_MAP_SQL = f"""
WITH v AS (SELECT DISTINCT externalId, externalIdTypeId, country, secId, startDate2 AS s,
                           endDate2 AS e
           FROM ({price_jobs.PARSED_ID_MAP_SQL}) m WHERE secId IS NOT NULL AND startDate2 < endDate2),
b AS (SELECT externalId, externalIdTypeId, country, s AS day FROM v
      UNION SELECT externalId, externalIdTypeId, country, e FROM v),
p AS (SELECT *, lead(day) OVER (PARTITION BY externalId, externalIdTypeId, country ORDER BY day)
             AS until FROM b),
o AS (SELECT p.*, first(v.secId ORDER BY e DESC, s DESC, v.secId DESC) AS secId
      FROM p JOIN v USING (externalId, externalIdTypeId, country) WHERE s <= day AND day < e
      GROUP BY ALL),
n AS (SELECT *, coalesce(lag(until) OVER w = day AND lag(secId) OVER w = secId, false) AS same
      FROM o WINDOW w AS (PARTITION BY externalId, externalIdTypeId, country ORDER BY day)),
g AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (
          PARTITION BY externalId, externalIdTypeId, country ORDER BY day) AS run FROM n),
r AS (SELECT externalId, externalIdTypeId, country, secId, min(day) AS startDate,
             max(until) AS endDate FROM g GROUP BY externalId, externalIdTypeId, country, secId, run)
SELECT externalId, externalIdTypeId, country, r.secId, startDate, endDate,
       count(DISTINCT v.secId) - 1 AS rivals
FROM r JOIN v USING (externalId, externalIdTypeId, country)
WHERE s < endDate AND startDate < e
GROUP BY ALL
"""

LINKED_SECURITIES_SQL = f"""
WITH RECURSIVE n AS (SELECT DISTINCT externalId, externalIdTypeId, country, secId
                     FROM ({price_jobs.PARSED_ID_MAP_SQL}) m WHERE secId IS NOT NULL),
l AS (SELECT DISTINCT a.secId AS a, b.secId AS b
      FROM n a JOIN n b USING (externalId, externalIdTypeId, country) WHERE a.secId <> b.secId),
reach AS (SELECT a, b FROM l UNION SELECT reach.a, l.b FROM reach JOIN l ON reach.b = l.a),
g AS (SELECT a AS secId, min(b) AS groupId, count(*) AS securities FROM reach GROUP BY a),
i AS (SELECT groupId, count(DISTINCT (externalId, externalIdTypeId, country)) AS identifiers
      FROM n JOIN g USING (secId)
      WHERE (externalId, externalIdTypeId, country) IN (
          SELECT (externalId, externalIdTypeId, country) FROM n
          GROUP BY externalId, externalIdTypeId, country HAVING count(*) >= 2)
      GROUP BY groupId)
SELECT secId, groupId, securities, identifiers,
       (SELECT count(*) FROM l WHERE a = secId) AS links
FROM g JOIN i USING (groupId)
"""
