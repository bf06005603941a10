"""Mix text sources to target weights by highest quotients (Sainte-Laguë).

A training mix wants fixed shares of words per source, whatever the sources'
sizes.  Targets are cut into equal blocks of words; whole blocks go to sources,
and within a source to its shards, by the highest quotients ``share / (2k - 1)``.
Each shard then takes its blocks from its documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.shared import stored
from gustline.sources.tables import read_table

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Size and target of each source as DuckDB states them; weights 5, 2, 1 and a ceiling of three sizes.
SOURCE_TARGETS_SQL = r"""
with recursive sizes as (
    select source, sum(coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0)) as size
    from documents group by source
), ranked as (
    select *, [5, 2, 1][1 + (row_number() over (order by source nulls last) - 1) % 3] as weight from sizes
), rounds as (
    select 0 as n, source, size, weight, 0.0::double as target, false as full_up from ranked
    union all
    select n + 1, source, size, weight,
        case when full_up then target else least(3.0 * size, open_share) end,
        full_up or open_share >= 3.0 * size
    from (
        select *, weight * ((sum(size) over ()) - coalesce(sum(target) filter (full_up) over (), 0))
            / nullif(sum(weight) filter (not full_up) over (), 0) as open_share
        from rounds
    ) where n < 40
)
select source, size::bigint as source_size, target from rounds where n = 40
"""


def apportion(parts: DataFrame, key: str, share: str, seats: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``blocks``: ``seats`` whole blocks dealt to the rows by highest quotients.

    ``seats`` holds the same number in all rows of a ``within`` group.  A row's
    k-th block has the quotient ``share / (2k - 1)``; the highest win, ties go to
    the smaller ``key``.  Only quotients near the limit are ranked: the rest of a
    row's blocks is certain, because rounding all exact quotas misses ``seats`` by
    at most half a block for each row.  Rows without a share get no block.
    """
    group = Window.partitionBy(*within)
    part = F.col(share) / F.sum(share).over(group)
    near = parts.where(F.col(share) > 0).select(
        *within, key, share, seats,
        F.round(part * F.col(seats)).cast("long").alias("_near"),
        (F.ceil(part * F.count(F.lit(1)).over(group) / 2) + 1).alias("_spread"),
    ).withColumn("_certain", F.greatest(F.col("_near") - F.col("_spread") - 1, F.lit(0)))
    open_seats = near.withColumn("_open", F.col(seats) - F.sum("_certain").over(group)).select(
        *within, key, "_certain", "_open", share,
        F.explode(F.sequence(F.col("_certain") + 1, F.col("_near") + F.col("_spread") + 1)).alias("_k"),
    )
    best_first = group.orderBy((F.col(share) / (2 * F.col("_k") - 1)).desc(), F.col(key))
    dealt = (
        open_seats.withColumn("_won", (F.row_number().over(best_first) <= F.col("_open")).cast("long"))
        .groupBy(*within, key)
        .agg((F.first("_certain") + F.sum("_won")).alias("blocks"))
    )
    return parts.join(dealt, [*within, key], "left").withColumn("blocks", F.coalesce("blocks", F.lit(0).cast("long")))


def source_targets(sizes: DataFrame, weights: Sequence[int], ceiling: int) -> DataFrame:
    """One row per source: its place in code-point order (null last), size and target words.

    Together the targets share all words by weight.  No target exceeds
    ``ceiling`` times its source; what is cut off goes to the other sources by
    weight.  In the order of ``ceiling * size / weight`` the sources at their
    ceiling come first, which gives the common level in one pass.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        F.row_number().over(in_order).alias("place"), "source", "source_size"
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (1 + (F.col("place") - 1) % len(weights)).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", ceiling * F.col("source_size").cast("double"))
    fills = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, after = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sources.withColumn("_level", level)
        .withColumn(
            "_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("most"), F.col("_level"))).over(everything)
        )
        .withColumn("target", F.least("most", F.coalesce(F.col("_level") * F.col("weight"), F.col("most"))))
        .select("place", "source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    ceiling: int = 3,
    block_words: int = 256,
    shard_words: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id, size, source_size, target, taken``: words in the text (a
    null or empty text has 0), in its source, wanted from its source, and taken
    from the document, repeats counted.  A null source is a source of its own.

    Sources are split into shards of about ``shard_words`` words by a hash of
    ``doc_id``, so the largest source is spread like any other.  Blocks have
    ``block_words`` words, or fewer where that would be over 0.5% of the smallest
    target.  A shard goes through its documents in an order fixed by ``seed``,
    again from the start when all are taken, and stops when its blocks are full;
    so no document is taken more than ``ceiling`` times, and a rerun takes the
    same words.  Repeated rows are separate documents; which of them a shard stops
    in is arbitrary, the amounts are the same.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes",
    )
    everything = Window.partitionBy()
    sources = source_targets(sizes, weights, ceiling)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    sources = sources.withColumn(
        "block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.coalesce(smallest, F.lit(0.0)) / 200))).cast("long")
    ).withColumn("seats", F.round(F.sum("target").over(everything) / F.col("block")).cast("long"))
    sources = apportion(sources, "place", "target", "seats").select(
        "place", "source", "source_size", "target", "block", F.col("blocks").alias("source_blocks"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("shards"),
    )
    sources = stored(sources, "mix-sources")

    placed = sizes.join(
        sources.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))
    shards = placed.groupBy("place", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"), F.first("block").alias("block")
    )
    wanted = apportion(shards, "shard", "shard_size", "source_blocks", ["place"]).select(
        "place", "shard", "shard_size",
        F.least(F.col("blocks") * F.col("block"), ceiling * F.col("shard_size")).alias("wanted"),
    )
    in_turn = (
        Window.partitionBy("place", "shard")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("wanted") / F.col("shard_size"))).otherwise(F.lit(0))
    left = F.col("wanted") - rounds * F.col("shard_size") - F.coalesce(F.sum("size").over(in_turn), F.lit(0))
    return placed.join(wanted, ["place", "shard"]).select(
        "doc_id", "size", "source_size", "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes from each document of the folder."""
    return mix_sources(read_table(spark, folder, "documents"))
