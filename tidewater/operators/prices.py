"""Price operators: exchange attachment, identifier resolution, reshaping, reports.

Two forms of resolution are offered:

* ``resolve_with_revival`` (used by ``load_prices``) joins each quote once to
  the resolution timeline of its identifier (see ``identifiers.compact_timeline``), so
  the quotes, by far the largest input, are shuffled once;
* the step functions ``resolve_ids`` -> ``drop_superseded`` ->
  ``revival_candidates`` -> ``extend_ids`` -> ``resolve_with_repaired_map``
  produce the same rows the long way and expose the repaired identifier map.

A quote row's result depends only on that row and the map, never on other
quotes, except in ``resolve_with_repeats``, a compatibility mode whose repeat
counts depend on the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import identifiers
from tidewater.operators.identifiers import ACTIVE, KEY, NONE, REVIVED, SUPERSEDED
from tidewater.operators.joins import spread_nulls

PRICE_COLUMNS = [f.name for f in schemas.PRICE_QUOTES.fields]
LEADING_COLUMNS = PRICE_COLUMNS[:5]

# Reasons a stored quote row yields no security price, in the order they are tested.
NO_EXCHANGE = "no_exchange"
BAD_DATE = "bad_date"
NO_MAPPING = "no_mapping"
NO_QUOTES = "no_quotes"


def _exchange_tokens(prices: DataFrame) -> DataFrame:
    parts = F.split(F.col("exchangeName"), ":")
    return prices.withColumns({"_xCountry": F.get(parts, 0), "_xName": F.get(parts, 1)})


def attach_exchange(prices: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Adds ``exchangeId`` and ``country`` from a ``COUNTRY:NAME[:...]`` exchange string.

    Tokens compare exactly.  No colon, a null name or an unknown exchange drop
    the quote; a (country, name) listed under two ids gives two rows.  The
    exchange list is a small dimension: the planner broadcasts it by size.
    """
    ex = exchanges.select(F.col("id").alias("exchangeId"), F.col("country").alias("_eCountry"),
                          F.col("name").alias("_eName"))
    tokens = _exchange_tokens(prices)
    cond = (F.col("_xCountry") == F.col("_eCountry")) & (F.col("_xName") == F.col("_eName"))
    return (tokens.join(ex, cond, "inner")
            .select(*prices.columns, "exchangeId", F.col("_eCountry").alias("country")))


def _pairs(prefix: str) -> list[tuple[str, str]]:
    """Quote-side and prefixed map-side columns of the identifier key."""
    return [("secIdExternal", f"{prefix}externalId"),
            ("externalIdTypeId", f"{prefix}externalIdTypeId"),
            ("country", f"{prefix}country")]


def _key_equal(prefix: str):
    cond = None
    for quote_col, map_col in _pairs(prefix):
        term = F.col(quote_col) == F.col(map_col)
        cond = term if cond is None else cond & term
    return cond


def _renamed_map(id_map: DataFrame, prefix: str, columns) -> DataFrame:
    return id_map.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


def resolve_ids(attached: DataFrame, id_map: DataFrame) -> DataFrame:
    """Adds ``secId`` of each mapping valid on the price date (start <= date2 < end).

    One row per (quote, valid mapping); a quote without one appears once with a
    null ``secId``.  Null dates or bounds never match.
    """
    m = _renamed_map(identifiers.usable_mappings(id_map), "_m",
                     ["secId", *KEY, "startDate2", "endDate2"])
    valid = (F.col("_mstartDate2") <= F.col("date2")) & (F.col("date2") < F.col("_mendDate2"))
    return (spread_nulls(attached, m, _pairs("_m"), valid, "left")
            .select(*attached.columns, F.col("_msecId").alias("secId")))


def drop_superseded(resolved: DataFrame, superseded: DataFrame) -> DataFrame:
    """Unresolved quotes (null ``secId``) that no superseded mapping blocks.

    A quote is blocked when a superseded mapping with its key ended on or before
    its date; one such mapping suffices.  ``secId`` is dropped.
    """
    unresolved = resolved.where(F.col("secId").isNull()).drop("secId")
    s = _renamed_map(superseded, "_s", [*KEY, "endDate2"])
    return spread_nulls(unresolved, s, _pairs("_s"), F.col("_sendDate2") <= F.col("date2"),
                        "left_anti")


def revival_candidates(remaining: DataFrame, id_map: DataFrame) -> DataFrame:
    """Distinct expired mappings (all eight columns) that a remaining quote still uses.

    A mapping qualifies when some remaining quote with its key is dated on or
    after its end; the start is not checked.  Only the latest quote date per
    key matters, so the quotes are first reduced to that (combined map-side).
    """
    latest = (remaining.where(F.col("date2").isNotNull())
              .groupBy("secIdExternal", "externalIdTypeId", "country")
              .agg(F.max("date2").alias("_latest")))
    latest = latest.select(F.col("secIdExternal").alias("_pExternalId"),
                           F.col("externalIdTypeId").alias("_pType"),
                           F.col("country").alias("_pCountry"), "_latest")
    mappings = identifiers.usable_mappings(id_map)
    cond = ((F.col("externalId") == F.col("_pExternalId"))
            & (F.col("externalIdTypeId") == F.col("_pType"))
            & (F.col("country") == F.col("_pCountry"))
            & (F.col("endDate2") <= F.col("_latest")))
    return mappings.join(latest, cond, "left_semi").distinct()


_MATCH_COLUMNS = ["secId", *KEY, "startDate2", "endDate2"]


def extend_ids(id_map: DataFrame, candidates: DataFrame) -> DataFrame:
    """The repaired map: every candidate's end moves to 2299-12-31; all rows kept.

    Matching is on secId, the key and both parsed bounds, none of them null, so
    a mapping with a null start is never extended.  The candidates are reduced
    to distinct match columns first, which keeps the row count equal to the map's.
    """
    marks = (candidates.select(*_MATCH_COLUMNS).dropna().distinct()
             .select(*[F.col(c).alias(f"_c{c}") for c in _MATCH_COLUMNS])
             .withColumn("_revive", F.lit(True)))
    marked = spread_nulls(id_map, marks, [(c, f"_c{c}") for c in _MATCH_COLUMNS], how="left")
    revive = F.coalesce(F.col("_revive"), F.lit(False))
    return marked.select(
        "secId", *KEY, "startDate",
        F.when(revive, F.lit(schemas.OPEN_END_TEXT)).otherwise(F.col("endDate")).alias("endDate"),
        "startDate2",
        F.when(revive, F.lit(schemas.OPEN_END)).otherwise(F.col("endDate2")).alias("endDate2"))


def resolve_with_repaired_map(attached: DataFrame, id_map: DataFrame) -> DataFrame:
    """Resolution the long way: first pass, drop blocked quotes, revive, second pass.

    Gives the same rows as ``resolve_with_revival``.
    """
    resolved = resolve_ids(attached, id_map)
    ready = resolved.where(F.col("secId").isNotNull())
    remaining = drop_superseded(resolved, identifiers.superseded_ids(id_map))
    repaired = extend_ids(id_map, revival_candidates(remaining, id_map))
    second = resolve_ids(remaining, repaired).where(F.col("secId").isNotNull())
    return ready.unionByName(second)


def join_timeline(attached: DataFrame, timeline: DataFrame, how: str = "inner") -> DataFrame:
    """Each quote joined to its identifier's segment on the quote date.

    An equi join on the identifier key with the segment bounds as a residual
    test; each quote meets only its own identifier's segments.  A heavily
    quoted identifier makes one shuffle partition large; adaptive execution
    splits it across tasks when both inputs reach the join through a shuffle,
    which is why jobs pass a stored timeline (``plans.prices.stored_timeline``).
    """
    renamed = {k: f"_t{k}" for k in KEY}
    t = timeline.select(*[F.col(c).alias(renamed.get(c, c)) for c in timeline.columns])
    inside = identifiers.in_segment(F.col("date2"), F.col("segStart"), F.col("segEnd"))
    if how == "inner":
        return attached.join(t, _key_equal("_t") & inside, how)
    return spread_nulls(attached, t, _pairs("_t"), inside, how)


def _timeline(id_map: DataFrame | None, timeline: DataFrame | None) -> DataFrame:
    return timeline if timeline is not None else identifiers.compact_timeline(id_map)


def resolve_with_revival(attached: DataFrame, id_map: DataFrame | None,
                         timeline: DataFrame | None = None) -> DataFrame:
    """Every exchange-attached quote resolved to securities, one row per security.

    Active mappings first; otherwise nothing if a superseded mapping ended by
    the quote date; otherwise every expired mapping that started by then
    (before 2299-12-31).  Repeated quotes and mappings each count.  ``timeline``
    may be passed precomputed (and stored) from ``identifiers.compact_timeline(id_map)``.
    """
    joined = join_timeline(attached, _timeline(id_map, timeline), "inner")
    return joined.select(*attached.columns, F.explode("secIds").alias("secId"))


def quotes_long(rows: DataFrame, id_columns) -> DataFrame:
    """One row per quote column above the floor of -0.1 (NaN counts as largest).

    ``priceType`` is the column name and ``price`` its value; ``date`` is
    ``date2``.  One Expand over the input, no union of four scans.
    """
    ids = list(id_columns)
    wide = rows.select(*[c for c in ids if c != "date"], F.col("date2").alias("date"),
                       *schemas.QUOTE_COLUMNS)
    return (wide.unpivot([*ids], list(schemas.QUOTE_COLUMNS), "priceType", "price")
            .where(F.col("price") > F.lit(schemas.QUOTE_FLOOR)))


def _has_quote():
    cond = None
    for q in schemas.QUOTE_COLUMNS:
        term = F.coalesce(F.col(q) > F.lit(schemas.QUOTE_FLOOR), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def _quote_count():
    total = None
    for q in schemas.QUOTE_COLUMNS:
        term = F.coalesce(F.col(q) > F.lit(schemas.QUOTE_FLOOR), F.lit(False)).cast("long")
        total = term if total is None else total + term
    return total


SECURITY_PRICE_IDS = ["secId", "exchangeId", "date"]


def security_prices(resolved: DataFrame) -> DataFrame:
    """Resolved quote rows reshaped into (secId, exchangeId, date, priceType, price)."""
    return quotes_long(resolved, SECURITY_PRICE_IDS).select(
        *[f.name for f in schemas.SECURITY_PRICES.fields])


def load_prices(prices: DataFrame, exchanges: DataFrame, id_map: DataFrame,
                timeline: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Long security prices from wide quotes: attach, resolve with revival, reshape.

    ``partitions`` deals the resolved quotes out evenly to that many tasks.  This
    comes before the reshaping, which makes up to four rows of each.  Quotes with no
    quote above the floor are dropped before the join (they could not produce a row) and
    only the needed columns travel.
    """
    attached = attach_exchange(prices, exchanges)
    slim = attached.where(_has_quote()).select(
        "secIdExternal", "externalIdTypeId", "country", "date2", "exchangeId",
        *schemas.QUOTE_COLUMNS)
    resolved = resolve_with_revival(slim, id_map, timeline)
    return security_prices(resolved.repartition(partitions) if partitions else resolved)


PRICE_ROW = [f.name for f in schemas.SECURITY_PRICES.fields]


def price_changes(loaded: DataFrame, prices: DataFrame, exchanges: DataFrame,
                  changed: DataFrame) -> DataFrame:
    """Loaded prices whose number of rows a new identifier map alters.

    ``loaded`` is the table made with the old map and ``changed`` a stored table of
    ``identifiers.timeline_changes``.  Only quotes dated inside a changed stretch of their
    identifier are resolved, once for both maps.  Returns the price columns with ``before``
    and ``after``, the numbers of equal rows.
    """
    slim = attach_exchange(prices, exchanges).where(_has_quote()).select(
        "secIdExternal", "externalIdTypeId", "country", "date2", "exchangeId",
        *schemas.QUOTE_COLUMNS)
    moves = F.concat(F.transform("oldIds", lambda s: F.struct(s.alias("secId"), F.lit(-1).alias("rows"))),
                     F.transform("newIds", lambda s: F.struct(s.alias("secId"), F.lit(1).alias("rows"))))
    moved = join_timeline(slim, changed).select(
        "exchangeId", "date2", *schemas.QUOTE_COLUMNS, F.inline(moves))
    net = (quotes_long(moved, [*SECURITY_PRICE_IDS, "rows"])
           .groupBy(*PRICE_ROW).agg(F.sum("rows").alias("rows")).where(F.col("rows") != 0))
    # Rows of the table count zero changes, changes count no rows of the table.
    touched = loaded.join(net.select("secId", "date").distinct(), ["secId", "date"], "left_semi")
    return (touched.select(*PRICE_ROW, F.lit(1).alias("before"), F.lit(0).alias("rows"))
            .unionByName(net.withColumn("before", F.lit(0)))
            .groupBy(*PRICE_ROW)
            .agg(F.sum("before").alias("before"), F.sum("rows").alias("rows"))
            .where(F.col("rows") != 0)
            .select(*PRICE_ROW, "before", (F.col("before") + F.col("rows")).alias("after")))


def updated_prices(loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """``loaded`` with every row of ``changes`` in its new number."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("after").cast("int")))
    return (loaded.join(changes, PRICE_ROW, "left_anti").select(*PRICE_ROW)
            .unionByName(changes.select(*PRICE_ROW, copies.alias("copy")).drop("copy")))


def resolve_with_repeats(attached: DataFrame, id_map: DataFrame,
                         timeline: DataFrame | None = None) -> DataFrame:
    """Resolution in the batch-dependent repeat mode, kept for compatibility with
    loads that counted rows this way.

    A row resolved by an active mapping is emitted max(1, k) times, where k
    counts the distinct superseded (secId, endDate2) of its key that ended by
    its date and that some unresolved row of the batch (same key, no active
    mapping, dated on or after that end) reaches.  Revived rows are not repeated.
    """
    resolution = _timeline(id_map, timeline)
    # Which identifiers have unresolved quotes, and until when, shows from their dates alone.
    dates = (attached.where(F.col("date2").isNotNull())
             .select("secIdExternal", "externalIdTypeId", "country", "date2").distinct())
    unresolved_latest = (join_timeline(dates, resolution, "left")
                         .where(F.col("outcome").isNull() | (F.col("outcome") != ACTIVE))
                         .groupBy(F.col("secIdExternal").alias("_uExternalId"),
                                  F.col("externalIdTypeId").alias("_uType"),
                                  F.col("country").alias("_uCountry"))
                         .agg(F.max("date2").alias("_uLatest")))
    sup = identifiers.superseded_ids(id_map)
    reached = (sup.join(unresolved_latest,
                        (F.col("externalId") == F.col("_uExternalId"))
                        & (F.col("externalIdTypeId") == F.col("_uType"))
                        & (F.col("country") == F.col("_uCountry"))
                        & (F.col("endDate2") <= F.col("_uLatest")), "inner")
               .select(*[F.col(k).alias(f"_r{k}") for k in KEY], F.col("endDate2").alias("_rEnd"),
                       F.col("secId").alias("_rSecId")))
    # Resolving rows meet the reached mappings only when active, so revived rows
    # come through once and active rows max(1, k) times.
    resolving = join_timeline(attached, resolution).withColumn("_tSecId", F.explode("secIds"))
    repeats_when = (F.col("outcome") == ACTIVE) & (F.col("_rEnd") <= F.col("date2"))
    repeated = spread_nulls(resolving, reached, _pairs("_r"), repeats_when, "left")
    return repeated.select(*attached.columns, F.col("_tSecId").alias("secId"))


def load_prices_repeats(prices: DataFrame, exchanges: DataFrame, id_map: DataFrame,
                        timeline: DataFrame | None = None,
                        partitions: int | None = None) -> DataFrame:
    """``load_prices`` in the batch-dependent repeat mode (see ``resolve_with_repeats``)."""
    attached = attach_exchange(prices, exchanges).select(
        "secIdExternal", "externalIdTypeId", "country", "date2", "exchangeId",
        *schemas.QUOTE_COLUMNS)
    resolved = resolve_with_repeats(attached, id_map, timeline)
    return security_prices(resolved.repartition(partitions) if partitions else resolved)


def _with_counts(prices: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Each stored quote row once, with its country, its exchange count and its
    number of quotes above the floor.

    Exchanges are reduced to distinct (country, name) with their id count, so a
    quote matching two ids is decided once yet its output is counted for both.
    """
    ex = (exchanges.groupBy(F.col("country").alias("_eCountry"), F.col("name").alias("_eName"))
          .agg(F.count(F.lit(1)).alias("exchanges")))
    tokens = _exchange_tokens(prices)
    # The exchange list is a small, bounded dimension that the planner
    # broadcasts, so quotes without tokens never meet a shuffle here.
    return (tokens.join(ex, (F.col("_xCountry") == F.col("_eCountry"))
                        & (F.col("_xName") == F.col("_eName")), "left")
            .select(*LEADING_COLUMNS, "date2", F.col("_eCountry").alias("country"), "exchanges",
                    _quote_count().alias("quotes")))


def _outcomes(counted: DataFrame, id_map: DataFrame, timeline: DataFrame | None) -> DataFrame:
    """``counted`` with the segment outcome and the number of resolving mappings."""
    segments = (_timeline(id_map, timeline).groupBy(*KEY, "segStart", "segEnd", "outcome")
                .agg(F.sum(F.size("secIds")).alias("resolving")))
    return (join_timeline(counted, segments, "left")
            .select(*counted.columns, "outcome", "resolving"))


def price_drop_reasons(prices: DataFrame, exchanges: DataFrame, id_map: DataFrame,
                       timeline: DataFrame | None = None) -> DataFrame:
    """Every stored quote row that yields no security price, with the first reason:
    no_exchange, bad_date, superseded, no_mapping, no_quotes."""
    o = _outcomes(_with_counts(prices, exchanges), id_map, timeline)
    reason = (F.when(F.col("exchanges").isNull(), F.lit(NO_EXCHANGE))
              .when(F.col("date2").isNull(), F.lit(BAD_DATE))
              .when(F.col("outcome") == SUPERSEDED, F.lit(SUPERSEDED))
              .when(F.col("outcome").isNull() | (F.col("outcome") == NONE), F.lit(NO_MAPPING))
              .when(F.col("quotes") == 0, F.lit(NO_QUOTES)))
    return (o.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*LEADING_COLUMNS, "reason"))


def price_resolution_summary(prices: DataFrame, exchanges: DataFrame, id_map: DataFrame,
                             timeline: DataFrame | None = None) -> DataFrame:
    """One row of reconciliation counts over the stored quote rows.

    noExchange + active + superseded + revived + unresolved = prices, and
    outputRows equals the row count of ``load_prices``.  Quotes that are decided
    alike are counted first, so the join sees one row per identifier and date.
    """
    alike = (_with_counts(prices, exchanges)
             .groupBy("secIdExternal", "externalIdTypeId", "country", "date2", "exchanges", "quotes")
             .agg(F.count(F.lit(1)).alias("rows")))
    o = _outcomes(alike, id_map, timeline)
    has_ex = F.col("exchanges").isNotNull()
    outcome = F.col("outcome")

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("long")

    resolved = has_ex & outcome.isin(ACTIVE, REVIVED)
    return o.agg(
        count_if(F.lit(True)).alias("prices"),
        count_if(~has_ex).alias("noExchange"),
        count_if(has_ex & (outcome == ACTIVE)).alias("active"),
        count_if(has_ex & (outcome == ACTIVE) & (F.col("resolving") >= 2)).alias("activeMulti"),
        count_if(has_ex & (outcome == SUPERSEDED)).alias("superseded"),
        count_if(has_ex & (outcome == REVIVED)).alias("revived"),
        count_if(has_ex & (outcome == REVIVED) & (F.col("resolving") >= 2)).alias("revivedMulti"),
        count_if(has_ex & (outcome.isNull() | (outcome == NONE))).alias("unresolved"),
        F.coalesce(F.sum(F.when(resolved, F.col("rows") * F.col("exchanges")
                                * F.col("resolving") * F.col("quotes"))), F.lit(0)).cast("long").alias("outputRows"),
    )


def revived_identifier_usage(attached: DataFrame, id_map: DataFrame,
                             timeline: DataFrame | None = None) -> DataFrame:
    """Per identifier and revived security: the exchange-attached quotes that
    revival resolved to it, and the first and last such quote date.

    Revival gives a quote to every expired mapping of its identifier, so an
    identifier with several rows here handed the same quotes to several
    securities.  Quotes are counted per identifier and date before the join.
    """
    per_date = (attached.groupBy("secIdExternal", "externalIdTypeId", "country", "date2")
                .agg(F.count(F.lit(1)).alias("rows")))
    joined = join_timeline(per_date, _timeline(id_map, timeline), "inner")
    return (joined.where(F.col("outcome") == REVIVED)
            .withColumn("_tSecId", F.explode("secIds"))
            .groupBy(F.col("secIdExternal").alias("externalId"), "externalIdTypeId", "country",
                     F.col("_tSecId").alias("secId"))
            .agg(F.sum("rows").alias("quotes"), F.min("date2").alias("firstDate"),
                 F.max("date2").alias("lastDate")))


def revived_mapping_usage(attached: DataFrame, id_map: DataFrame) -> DataFrame:
    """Per revived mapping, with its own bounds: the quotes that revival resolved through it.

    A mapping serves every revived quote of its identifier from the day on which it has both
    started and ended.  So quotes are counted per day and summed from the latest day
    backwards; each mapping reads the sums at its day, and no quote is paired with a
    mapping.  ``mappings`` counts equal rows of the map.  ``sharedQuotes`` are those also given to
    another security: the quotes from the day on which a mapping of one serves as well.
    """
    quote_key = [F.col(quote).alias(key) for quote, key in
                 zip(("secIdExternal", "externalIdTypeId", "country"), KEY, strict=True)]
    per_day = (attached.where(F.col("date2").isNotNull()).groupBy(*quote_key, "date2")
               .agg(F.count("*").alias("rows")))
    revived = (per_day.join(identifiers.segments(id_map).where(F.col("outcome") == REVIVED), KEY)
               .where(identifiers.in_segment(F.col("date2"), F.col("segStart"), F.col("segEnd")))
               .select(*KEY, F.col("date2").alias("day"), "rows", F.col("date2").alias("quoted")))

    by_key = Window.partitionBy(*KEY)
    mapping = ["secId", "startDate2", "endDate2", "mappings"]
    serving = (identifiers.usable_mappings(id_map)
               .where(F.col("startDate2").isNotNull() & F.col("endDate2").isNotNull())
               .groupBy(*KEY, *mapping[:3]).agg(F.count("*").alias("mappings"))
               .withColumn("since", F.greatest("startDate2", "endDate2"))
               .withColumn("first", F.min(F.struct("since", "secId")).over(by_key))
               .withColumn("second", F.min(F.when(F.col("secId") != F.col("first.secId"),
                                                  F.col("since"))).over(by_key)))
    other = F.when(F.col("secId") == F.col("first.secId"), F.col("second")).otherwise(F.col("first.since"))
    asks = serving.select(*KEY, *mapping, F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(False).alias("shared")),
        F.struct(F.when(other.isNotNull(), F.greatest("since", other)).alias("day"),
                 F.lit(True).alias("shared"))))).where(F.col("day").isNotNull())

    from_day_on = by_key.orderBy(F.desc("day"))       # equal days count in
    own = ~F.col("shared")
    return (revived.unionByName(asks, allowMissingColumns=True)
            .withColumns({"quotes": F.sum("rows").over(from_day_on),
                          "firstDate": F.min("quoted").over(from_day_on),
                          "lastDate": F.max("quoted").over(from_day_on)})
            .where(F.col("shared").isNotNull() & F.col("quotes").isNotNull())
            .groupBy(*KEY, *mapping)
            .agg(F.max(F.when(own, F.col("quotes"))).alias("quotes"),
                 F.max(F.when(own, F.col("firstDate"))).alias("firstDate"),
                 F.max(F.when(own, F.col("lastDate"))).alias("lastDate"),
                 F.coalesce(F.max(F.when(~own, F.col("quotes"))), F.lit(0)).alias("sharedQuotes"))
            .select(*KEY, "secId", F.col("startDate2").alias("startDate"),
                    F.col("endDate2").alias("endDate"), "mappings", "quotes", "firstDate",
                    "lastDate", "sharedQuotes"))


def repeated_security_prices(security_prices_rows: DataFrame) -> DataFrame:
    """Securities priced more than once for the same day and price type.

    One row per (secId, date, priceType) with two or more loaded prices: how
    many, on how many exchanges, and the lowest and highest price.  Overlapping
    mappings, revived identifiers and repeated quotes show up here.  The counts
    combine map-side, so a heavily priced security costs each task one row per
    day and type.
    """
    return (security_prices_rows.groupBy("secId", "date", "priceType")
            .agg(F.count(F.lit(1)).alias("prices"),
                 F.countDistinct("exchangeId").alias("exchanges"),
                 F.min("price").alias("lowest"), F.max("price").alias("highest"))
            .where(F.col("prices") >= 2))


def price_date_errors(prices: DataFrame) -> DataFrame:
    """Quote rows whose date is missing or unparsable: they can never resolve."""
    problem = F.when(F.col("date").isNull(), F.lit("missing")).otherwise(F.lit("unparsable"))
    return (prices.where(F.col("date2").isNull())
            .select(*LEADING_COLUMNS, problem.alias("problem")))
