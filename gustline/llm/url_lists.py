"""Judge web captures by host lists as they stood when each page was fetched.

A list is a log: on some day a host is blocked, allowed, or taken off the list.
Entries become intervals during which they hold, and every capture is joined with
the intervals of its host and of the domains above it that cover its fetch time.
The most specific of them decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals are cut at multiples of this, so that a host with a long history spreads over many join keys.
PERIOD_DAYS = 90


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and final dot; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#\s]*)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and all domains above it, most specific first."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def _period(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / (PERIOD_DAYS * 86400))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host, verdict, since, until`` from dated entries ``host, verdict, listed_at``.

    An entry holds until the next one for its host; ``until`` is null for the last.
    Any verdict but ``block`` and ``allow`` takes the host off the list.  Of
    entries for one host and time, ``block`` beats ``allow``, and both beat a
    removal.  Entries without host or time are ignored.  The next entry is sought
    within a period first and then among the periods' first entries, so a host with
    very many entries does not meet in one task.
    """
    rank = F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1).otherwise(0)
    entries = (
        entries.select(F.lower("host").alias("host"), F.col("listed_at").alias("since"), rank.alias("rank"))
        .dropna()
        .groupBy("host", "since")
        .agg(F.max("rank").alias("rank"))
        .withColumn("period", _period(F.col("since")))
    )
    later = Window.partitionBy("host").orderBy("period")
    periods = entries.groupBy("host", "period").agg(F.min("since").alias("first"))
    periods = periods.select("host", "period", F.lead("first").over(later).alias("next_first"))
    within = Window.partitionBy("host", "period").orderBy("since")
    return (
        entries.withColumn("next", F.lead("since").over(within))
        .join(periods, ["host", "period"])
        .where("rank > 0")
        .select(
            "host", F.when(F.col("rank") == 2, "block").otherwise("allow").alias("verdict"),
            "since", F.coalesce("next", "next_first").alias("until"),
        )
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, host, verdict, listed_host, listed_at, keep`` for every capture.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``, ``entries`` needs
    ``host``, ``verdict`` and ``listed_at``; other columns are ignored.  ``keep``
    is false where the verdict is ``block``.  A capture that no entry covers, or
    without a host or fetch time, has no verdict and is kept.  Repeated rows stay.
    """
    captures = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    visits = captures.select("host", "fetched_at").dropna().distinct()
    span = captures.agg(F.min("fetched_at").alias("oldest"), F.max("fetched_at").alias("newest"))
    first, last = F.greatest("since", "oldest"), F.least(F.coalesce("until", "newest"), "newest")
    intervals = (
        validity_intervals(entries)
        .join(F.broadcast(span))  # one row
        .where(first <= last)
        .select(
            F.col("host").alias("listed_host"), "verdict", F.col("since").alias("listed_at"), "until",
            F.explode(F.sequence(_period(first), _period(last))).alias("period"),
        )
    )
    covering = (F.col("listed_at") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = (
        visits.select("*", F.explode(domains_of(F.col("host"))).alias("listed_host"), _period(F.col("fetched_at")).alias("period"))
        .join(intervals, ["listed_host", "period"])
        .where(covering)
        .groupBy("host", "fetched_at")
        .agg(F.max_by(F.struct("verdict", "listed_host", "listed_at"), F.length("listed_host")).alias("entry"))
    )
    return captures.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", "entry.verdict", "entry.listed_host", "entry.listed_at",
        (F.coalesce("entry.verdict", F.lit("allow")) != "block").alias("keep"),
    )
