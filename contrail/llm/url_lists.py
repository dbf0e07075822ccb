"""URL filters: which lists named a capture's site at the time it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from contrail.llm.texts import free_name


def site_names(url: str) -> Column:
    """The host of a URL and every domain above it: a.b.example -> [a.b.example, b.example, example]."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("."))
    parts = F.split(host, r"\.")
    return F.when(host != "", F.transform(F.sequence(F.lit(1), F.size(parts)),
                                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")))


def validity(entries: DataFrame) -> DataFrame:
    """(list_name, site, active_from, active_to): when each site was on each list.

    ``entries`` holds dated changes (list_name, site, listed_at, listed); a
    site stays as its last change left it, with ``active_to`` null until the
    next one. Of changes at the same moment, a removal counts. Rows with a null
    name, site or time are left out.
    """
    changes = entries.select("list_name", F.lower("site").alias("site"), "listed_at", "listed").dropna(
        subset=["list_name", "site", "listed_at"]).groupBy("list_name", "site", "listed_at").agg(
        F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    history = W.Window.partitionBy("list_name", "site").orderBy("listed_at")
    turns = changes.withColumn("was", F.lag("listed", 1, False).over(history)).where("listed != was")
    return turns.withColumn("active_to", F.lead("listed_at").over(history)).where("listed").select(
        "list_name", "site", F.col("listed_at").alias("active_from"), "active_to")


def lists_at_fetch(captures: DataFrame, entries: DataFrame, url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``on_lists``: the lists, in order, that named the site when it was fetched.

    A list names a site by its host or any domain above it, from an entry's
    moment up to the next change, which no longer counts. The array is empty
    for a null or malformed URL, a null time, and sites never listed. Rows
    and columns of ``captures`` all stay; a clashing name gets an underscore.

    Both sides are cut by month before the join, so a capture meets only the
    intervals of its month, however long a site's history is. Each different
    pair of host and time is looked up once.
    """
    out, site, moment = (free_name(captures, n) for n in ("on_lists", "site_names", "moment"))
    seen = captures.withColumn(site, site_names(url)).withColumn(moment, F.col(fetched_at).cast("timestamp"))
    asked = seen.select(F.col(site).alias("names"), F.col(moment).alias("moment")).dropna().distinct()
    last = asked.agg(F.max("moment").alias("latest"))
    periods = validity(entries).join(F.broadcast(last), F.col("active_from") <= F.col("latest")).withColumn(
        "month", F.explode(F.sequence(F.trunc("active_from", "month"), F.trunc(
            F.least("latest", F.coalesce("active_to", "latest")), "month"), F.expr("interval 1 month"))))
    looked_up = asked.withColumn("site", F.explode("names")).withColumn("month", F.trunc("moment", "month"))
    found = looked_up.join(periods, ["site", "month"]).where(
        (F.col("moment") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("moment") < F.col("active_to"))))
    lists = found.groupBy("names", "moment").agg(F.array_sort(F.collect_set("list_name")).alias(out)).select(
        F.col("names").alias(f"{site}_found"), F.col("moment").alias(f"{moment}_found"), out)
    return seen.join(lists, (F.col(site) == F.col(f"{site}_found")) & (F.col(moment) == F.col(f"{moment}_found")),
                     "left").select(*captures.columns, F.coalesce(out, F.array().cast("array<string>")).alias(out))
