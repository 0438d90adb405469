"""Operators on the identifier map, a dimension with validity ranges.

A mapping row says that vendor identifier ``(externalId, externalIdTypeId,
country)`` names security ``secId`` from ``startDate2`` (inclusive) to
``endDate2`` (exclusive).  A null bound never matches: a null end is not open
ended.  Mappings with a null ``secId`` are ignored by every resolution step.

The central structure is the *resolution timeline*: for every identifier key,
the date axis is cut at the key's start and end dates (and at the open end
2299-12-31).  Between two cut points nothing about the key changes, so the
outcome for any price date inside a segment is the same:

* ``active``: some mapping covers the segment; it yields one row per such mapping;
* ``superseded``: otherwise, some mapping that ended by the segment start has a
  successor, so the identifier cannot be resolved safely; no row;
* ``revived``: otherwise, one row per mapping that started and ended by the
  segment start (expired mappings brought back), before the open end;
* ``none``: nothing applies.

The timeline is computed from the map alone, so its cost grows with the map,
not with the quotes; each quote then needs a single range join to its segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.dates import date_problem

KEY = list(schemas.ID_KEY)
SECURITY = list(schemas.SECURITY_KEY)

ACTIVE = "active"
SUPERSEDED = "superseded"
REVIVED = "revived"
NONE = "none"


def usable_mappings(id_map: DataFrame) -> DataFrame:
    """Mappings that can resolve anything: those with a security id."""
    return id_map.where(F.col("secId").isNotNull())


def with_superseded_flag(id_map: DataFrame) -> DataFrame:
    """Usable mappings plus ``superseded``: some mapping of the same security,
    type and country (any identifier, possibly itself) starts on or after this
    one's end.  Comparisons with null are false.

    The latest start per security is an aggregation combined map-side, joined
    back on the security key.  That join puts all mappings of one security into
    one task; their number depends on the map alone, not on the quotes.
    """
    mappings = usable_mappings(id_map)
    latest = (mappings.groupBy(*SECURITY)
              .agg(F.max("startDate2").alias("_latestStart")))
    return (mappings.join(latest, SECURITY, "inner")
            .withColumn("superseded",
                        F.coalesce(F.col("_latestStart") >= F.col("endDate2"), F.lit(False)))
            .drop("_latestStart"))


def superseded_ids(id_map: DataFrame) -> DataFrame:
    """Distinct (secId, externalId, externalIdTypeId, country, endDate2) of
    superseded mappings, over the whole map."""
    return (with_superseded_flag(id_map).where("superseded")
            .select("secId", *KEY, "endDate2")
            .distinct())


def segments(id_map: DataFrame) -> DataFrame:
    """The date segments of every identifier key and their outcome, one row each.

    Columns: the key, ``segStart``, ``segEnd`` (null = unbounded) and ``outcome``.  One
    sweep over a key's sorted bounds finds them, so rows and work follow the number of its
    mappings.  A mapping counts from its start and no longer from its end, which tells
    whether any is active.  Blocking and revival depend on two dates of the key: the
    earliest end of a superseded mapping and the earliest date by which some mapping has
    both started and ended.  Repeated bounds give empty segments, which are dropped.
    """
    return _sweep(id_map).drop("revived")


def _sweep(id_map: DataFrame) -> DataFrame:
    """``segments`` with ``revived``: the securities of all mappings that had started and
    ended by a revived segment's start, in the order in which they did."""
    start, end = F.col("startDate2"), F.col("endDate2")
    covers = F.coalesce(start < end, F.lit(False)).cast("int")
    nobody = F.lit(None).cast("long")
    cuts = (with_superseded_flag(id_map)
            .select(*KEY,
                    F.inline(F.array(
                        F.struct(start.alias("segStart"), covers.alias("_opened"),
                                 F.when(start > end, F.col("secId")).alias("_serves")),
                        F.struct(end.alias("segStart"), (-covers).alias("_opened"),
                                 F.when(start <= end, F.col("secId")).alias("_serves")),
                        F.struct(F.lit(schemas.OPEN_END).alias("segStart"),
                                 F.lit(0).alias("_opened"), nobody.alias("_serves")))),
                    F.when(F.col("superseded"), end).alias("_blockingEnd"),
                    F.when(start.isNotNull() & end.isNotNull(), F.greatest(start, end))
                    .alias("_revivable"))
            .where(F.col("segStart").isNotNull()))
    by_key = Window.partitionBy(*KEY)
    in_order = by_key.orderBy("segStart")
    seg_start, seg_end = F.col("segStart"), F.col("segEnd")
    outcome = (F.when(F.col("_active") > 0, F.lit(ACTIVE))
               .when(seg_start >= F.col("_firstBlockingEnd"), F.lit(SUPERSEDED))
               .when((seg_start < F.lit(schemas.OPEN_END))
                     & (seg_start >= F.col("_firstRevivable")), F.lit(REVIVED))
               .otherwise(F.lit(NONE)))
    return (cuts.withColumns({
                "segEnd": F.lead("segStart").over(in_order),
                "_active": F.sum("_opened").over(in_order),
                "_served": F.collect_list("_serves").over(in_order),
                "_firstBlockingEnd": F.min("_blockingEnd").over(by_key),
                "_firstRevivable": F.min("_revivable").over(by_key)})
            .where(seg_end.isNull() | (seg_start < seg_end))
            .select(*KEY, "segStart", "segEnd", outcome.alias("outcome"), "_served")
            .withColumn("revived", F.when(F.col("outcome") == REVIVED, F.col("_served")))
            .drop("_served"))


def compact_timeline(id_map: DataFrame) -> DataFrame:
    """What a quote of each identifier key resolves to, by its date.

    Columns: those of ``segments`` and ``secIds``, the securities that a quote dated inside
    gets, one entry per resolving mapping; it is empty where nothing resolves.  A segment has
    one row, or one per mapping that covers it.  So rows grow with the number of mappings
    also for an identifier with many expired ones, each of which serves all later gaps.
    """
    m = usable_mappings(id_map).select(
        *[F.col(k).alias(f"_m{k}") for k in KEY], "secId",
        F.col("startDate2").alias("_mStart"), F.col("endDate2").alias("_mEnd"))
    # Cut points include every bound, so a mapping covers a whole segment or none of it.
    covers = ((F.col("outcome") == ACTIVE) & (F.col("_mStart") <= F.col("segStart"))
              & (F.col("_mEnd") > F.col("segStart")))
    same_key = [F.col(k) == F.col(f"_m{k}") for k in KEY]
    covering = F.when(F.col("secId").isNotNull(), F.array("secId")).otherwise(
        F.array().cast("array<long>"))
    return (_sweep(id_map).join(m, same_key[0] & same_key[1] & same_key[2] & covers, "left")
            .select(*KEY, "segStart", "segEnd", "outcome",
                    F.coalesce("revived", covering).alias("secIds")))


def timeline_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Where two ``compact_timeline`` tables give a quote different securities.

    Returns the key, ``segStart``, ``segEnd`` (null = unbounded), ``oldIds`` and ``newIds``, the
    securities before and after, one entry per resolving mapping.  One sweep over the
    sorted bounds of both tables; stretches that resolve alike are left out.
    """
    cuts = None
    for side, table in (("oldIds", old), ("newIds", new)):
        found = (table.groupBy(*KEY, "segStart")
                 .agg(F.sort_array(F.flatten(F.collect_list("secIds"))).alias(side)))
        cuts = cuts.unionByName(found, allowMissingColumns=True) if cuts else found
    in_order = Window.partitionBy(*KEY).orderBy("segStart")
    ids = {side: F.coalesce(F.last(side, ignorenulls=True).over(in_order),
                            F.array().cast("array<long>")) for side in ("oldIds", "newIds")}
    return (cuts.groupBy(*KEY, "segStart")
            .agg(*[F.first(side, ignorenulls=True).alias(side) for side in ids])
            .withColumns(ids | {"segEnd": F.lead("segStart").over(in_order)})
            .where(F.col("oldIds") != F.col("newIds"))
            .select(*KEY, "segStart", "segEnd", *ids))


def map_as_known(id_map: DataFrame, known) -> DataFrame:
    """The map as it stood on the day ``known``: no later starts, and later ends still open."""
    day = F.lit(known).cast("date")
    return (id_map.where(F.col("startDate2").isNull() | (F.col("startDate2") <= day))
            .withColumn("endDate2", F.when(F.col("endDate2") > day, F.lit(schemas.OPEN_END))
                        .otherwise(F.col("endDate2"))))


def timeline(id_map: DataFrame) -> DataFrame:
    """``compact_timeline`` with one row per segment and resolving mapping (``secId``).

    A segment that resolves nothing has one row with a null ``secId``.
    """
    return compact_timeline(id_map).select(*KEY, "segStart", "segEnd", "outcome",
                                           F.explode_outer("secIds").alias("secId"))


def in_segment(date: Column, seg_start: Column, seg_end: Column) -> Column:
    return (seg_start <= date) & (seg_end.isNull() | (date < seg_end))


def ids_as_of(id_map: DataFrame, as_of) -> DataFrame:
    """Securities each identifier names on ``as_of``, with the number of mapping rows."""
    day = F.lit(as_of).cast("date")
    return (usable_mappings(id_map)
            .where((F.col("startDate2") <= day) & (day < F.col("endDate2")))
            .groupBy(*KEY, "secId")
            .agg(F.count(F.lit(1)).alias("mappings")))


def id_map_overlaps(id_map: DataFrame) -> DataFrame:
    """Unordered pairs of distinct mappings of one identifier whose ranges share a day.

    Exact repeats collapse first.  The self join is an equi join on the key with
    the overlap as a residual test, so only pairs within one identifier are
    ever compared; A is the smaller member by (secId, start, end).
    """
    versions = (usable_mappings(id_map)
                .where(F.col("startDate2").isNotNull() & F.col("endDate2").isNotNull())
                .select(*KEY, "secId", "startDate2", "endDate2")
                .distinct())
    a = versions.select(*KEY, F.col("secId").alias("secIdA"), F.col("startDate2").alias("startA"),
                        F.col("endDate2").alias("endA"))
    b = versions.select(*[F.col(k).alias(f"_{k}") for k in KEY],
                        F.col("secId").alias("secIdB"), F.col("startDate2").alias("startB"),
                        F.col("endDate2").alias("endB"))
    same_key = [F.col(k) == F.col(f"_{k}") for k in KEY]
    a_first = F.struct("secIdA", "startA", "endA") < F.struct("secIdB", "startB", "endB")
    overlap = (F.col("startA") < F.col("endB")) & (F.col("startB") < F.col("endA"))
    cond = same_key[0] & same_key[1] & same_key[2] & a_first & overlap
    return a.join(b, cond, "inner").select(*KEY, "secIdA", "startA", "endA",
                                           "secIdB", "startB", "endB")


def recycled_identifiers(id_map: DataFrame) -> DataFrame:
    """Identifiers that have named two or more securities over time."""
    return (usable_mappings(id_map).groupBy(*KEY)
            .agg(F.countDistinct("secId").alias("securities"),
                 F.count(F.lit(1)).alias("mappings"),
                 F.min("startDate2").alias("firstStart"),
                 F.max("endDate2").alias("lastEnd"))
            .where(F.col("securities") >= 2))


def id_map_date_errors(id_map: DataFrame) -> DataFrame:
    """Mappings with a missing or unparsable bound, with the problem of each bound."""
    return (id_map.where(F.col("startDate2").isNull() | F.col("endDate2").isNull())
            .select("secId", *KEY, "startDate", "endDate",
                    date_problem(F.col("startDate"), F.col("startDate2")).alias("startProblem"),
                    date_problem(F.col("endDate"), F.col("endDate2")).alias("endProblem")))


def compact_ranges(id_map: DataFrame) -> DataFrame:
    """Merge repeated, overlapping and adjoining mappings of an identifier to one security.

    One row per unbroken run of days, from ``startDate`` to before ``endDate``, with
    the number of ``mappings`` in it.  Mappings that cover no day are left out.
    Repeated rows are counted map-side first.
    """
    named = [*KEY, "secId"]
    ranges = (usable_mappings(id_map).where(F.col("startDate2") < F.col("endDate2"))
              .groupBy(*named, "startDate2", "endDate2").agg(F.count("*").alias("mappings")))
    in_order = Window.partitionBy(*named).orderBy("startDate2", "endDate2")
    reached = F.max("endDate2").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("startDate2") > reached, F.lit(True)).cast("int")
    return (ranges.withColumn("starts", starts)
            .withColumn("run", F.sum("starts").over(in_order))
            .groupBy(*named, "run")
            .agg(F.min("startDate2").alias("startDate"), F.max("endDate2").alias("endDate"),
                 F.sum("mappings").alias("mappings"))
            .drop("run"))


def unambiguous_ranges(id_map: DataFrame) -> DataFrame:
    """The map with at most one security per identifier on any day.

    A day goes to the covering mapping with the latest end, then the latest start, then
    the largest secId.  The greatest (end, start, secId) of all mappings begun by a day is
    that mapping, or shows that none covers the day, so one sweep over the sorted starts
    finds every owner.  Returns one row per unbroken run of days of one owner, from
    ``startDate`` to before ``endDate``, with ``rivals``, the number of other securities that
    some mapping names on a day of the run.
    """
    ranges = (usable_mappings(id_map).where(F.col("startDate2") < F.col("endDate2"))
              .groupBy(*KEY, "startDate2")
              .agg(F.max(F.struct("endDate2", "startDate2", "secId")).alias("best")))
    in_order = Window.partitionBy(*KEY).orderBy("startDate2")
    until = F.least(F.lead("startDate2").over(in_order), F.col("owner.endDate2"))
    goes_on = ((F.lag("owner.secId").over(in_order) == F.col("secId"))
               & (F.lag("until").over(in_order) == F.col("startDate2")))
    runs = (ranges.withColumn("owner", F.max("best").over(in_order))
            .withColumn("until", until).withColumn("secId", F.col("owner.secId"))
            .withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("starts").over(in_order))
            .groupBy(*KEY, "secId", "run")
            .agg(F.min("startDate2").alias("startDate"), F.max("until").alias("endDate")))
    others = compact_ranges(id_map).select(
        *[F.col(k).alias(f"_{k}") for k in KEY], F.col("secId").alias("_rival"),
        F.col("startDate").alias("_from"), F.col("endDate").alias("_until"))
    same_key = [F.col(k) == F.col(f"_{k}") for k in KEY]
    rival = ((F.col("_rival") != F.col("secId")) & (F.col("_from") < F.col("endDate"))
             & (F.col("startDate") < F.col("_until")))
    return (runs.join(others, same_key[0] & same_key[1] & same_key[2] & rival, "left")
            .groupBy(*KEY, "secId", "startDate", "endDate")
            .agg(F.countDistinct("_rival").alias("rivals")))


def shared_identifiers(id_map: DataFrame) -> DataFrame:
    """Each security of every identifier that has named two or more, with the smallest
    (``first``) and the number (``sharing``) of the identifier's securities."""
    named = usable_mappings(id_map).select(*KEY, "secId").distinct()
    by_key = Window.partitionBy(*KEY)
    return (named.withColumns({"first": F.min("secId").over(by_key),
                               "sharing": F.count("*").over(by_key)})
            .where(F.col("sharing") >= 2))


def linked_securities(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Securities that share identifiers, with the group of all that they are linked to.

    ``shared`` is a stored table of ``shared_identifiers`` and ``groups`` labels its
    securities (node, component).  ``links`` counts the other securities that share an
    identifier with this one.  For a security with one shared identifier that is the number
    of its securities less one; only those with several have their partners listed.
    """
    per_security = shared.groupBy("secId").agg(F.count("*").alias("named"),
                                               F.max("sharing").alias("sharing"))
    several = per_security.where(F.col("named") > 1).select("secId")
    partners = (shared.join(several, "secId").select(*KEY, "secId")
                .join(shared.select(*KEY, F.col("secId").alias("partner")), KEY)
                .where(F.col("partner") != F.col("secId"))
                .groupBy("secId").agg(F.countDistinct("partner").alias("partners")))
    labels = groups.select(F.col("node").alias("secId"), F.col("component").alias("groupId"))
    securities = labels.groupBy("groupId").agg(F.count("*").alias("securities"))
    identifiers = (shared.where(F.col("secId") == F.col("first")).join(labels, "secId")
                   .groupBy("groupId").agg(F.count("*").alias("identifiers")))
    return (per_security.join(partners, "secId", "left").join(labels, "secId")
            .join(securities.join(identifiers, "groupId"), "groupId")
            .select("secId", "groupId", "securities", "identifiers",
                    F.coalesce("partners", F.col("sharing") - 1).alias("links")))
