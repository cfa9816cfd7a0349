"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words a mix takes are dealt out in blocks of equal size.  Every source is
split into shards of bounded size, and each block goes to the shard with the
highest quotient ``votes / (2 * blocks + 1)``, its votes being its share of
its source's target.  A shard's documents stand in a seeded order, and its
quota is the first so many blocks of them, starting over when the shard is
used up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.llm.common import broadcast_if_small, set_aside
from qualis.operators.ranking import with_position
from qualis.session import materialize

SOURCE_KEYS = ["_no_source", "_source"]
SHARD_KEYS = [*SOURCE_KEYS, "_shard"]


@dataclass(frozen=True)
class Mix:
    """What a mix asks for.

    ``weights`` repeat over the sources in code-point order, null last.  The
    sources share ``share`` times all words; none gets more than ``most``
    times its own.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    most: float = 2.0
    block_words: int = 16
    shard_words: int = 1_048_576
    seed: int = 1


def source_targets(sized: DataFrame, mix: Mix) -> DataFrame:
    """``_no_source, _source, source_size, target`` for each source.

    What a source can't take is shared again among the others by weight.  Each
    round is one aggregate over the sources; only three sums reach the driver.
    """
    sizes = sized.groupBy(*SOURCE_KEYS).agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in mix.weights]),
                          (F.col("_rank") % len(mix.weights) + 1).cast("int"))
    sources = materialize(with_position(sizes, [F.asc(c) for c in SOURCE_KEYS], "_rank").withColumn("_weight", weight))
    most = F.col("source_size") * F.lit(mix.most)
    all_words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_most = most <= F.col("_weight") * F.lit(level)
        n, words, weights = sources.agg(
            F.count_if(at_most), F.coalesce(F.sum(F.when(at_most, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("_weight"))), F.lit(0.0))).first()
        if n == full or not weights:
            break
        full, level = n, (mix.share * all_words - words) / weights
    target = F.when(at_most, most).otherwise(F.col("_weight") * F.lit(level))
    return sources.select(*SOURCE_KEYS, "source_size", target.cast("double").alias("target"))


def apportion(cells: DataFrame, keys: list[str], seats: int) -> DataFrame:
    """``cells`` with ``seats``: the blocks that each gets by the highest quotients of ``votes``.

    A cell's quotients are its votes over 1/2, 3/2, 5/2 and so on, and the
    ``seats`` highest of all win, ties by ``keys``.  Bounds on the lowest
    winning quotient settle all but at most two quotients a cell on average;
    only those are listed and ranked.
    """
    n, votes = cells.agg(F.count_if(F.col("votes") > 0), F.coalesce(F.sum("votes"), F.lit(0.0))).first()
    if seats <= 0 or not votes:
        return cells.withColumn("seats", F.lit(0).cast("bigint"))

    def above(quotient: float) -> Column:
        return F.floor(F.col("votes") / F.lit(quotient) + 0.5).cast("bigint")

    sure = above(votes / (seats - n / 2)) if seats > n / 2 else F.lit(0).cast("bigint")
    bounded = cells.withColumn("_sure", sure).withColumn("_most", above(votes / (seats + n / 2 + 1)))
    left = seats - (bounded.agg(F.sum("_sure")).first()[0] or 0)
    contested = (bounded.where(F.col("_most") > F.col("_sure"))
                 .select(*keys, "votes", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat"))
                 .withColumn("_quotient", F.col("votes") / (F.col("_seat") + 0.5)))
    won = (with_position(contested, [F.desc("_quotient"), *map(F.asc, keys), F.asc("_seat")], "_place")
           .where(F.col("_place") < left).groupBy(*keys).agg(F.count(F.lit(1)).alias("_won")))
    return (bounded.join(won, keys, "left")
            .withColumn("seats", F.col("_sure") + F.coalesce("_won", F.lit(0))).drop("_sure", "_most", "_won"))


def _keyed(docs: DataFrame, mix: Mix) -> DataFrame:
    return docs.withColumns({
        "_no_source": F.col("source").isNull(), "_source": F.coalesce("source", F.lit("")),
        "_order": F.xxhash64(F.lit(mix.seed), F.col("doc_id"))})


def mix_sources(docs: DataFrame, mix: Mix = Mix(), sizes: DataFrame | None = None) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (its words); other columns
    are kept, and earlier ones of the added names replaced.  ``sizes`` may give
    the same three columns in a form cheaper to read more than once.

    ``taken`` is how many of its words the mix takes, repeats counted: the
    first ``taken % size`` words once more than the rest.  No document gives
    more than ``most`` times its size.  The draw depends on the seed and the
    ids only, so reruns agree.  A null source is a source of its own; empty
    documents give nothing; rows sharing an id share their part of a quota by
    size; an empty table stays empty.
    """
    docs, restored = set_aside(docs, "doc_id", "source", "size")
    thin = _keyed((docs if sizes is None else sizes).select("doc_id", "source", "size"), mix)
    targets = materialize(source_targets(thin, mix)
                          .withColumn("_shards", F.ceil(F.col("source_size") / mix.shard_words)))
    targets = broadcast_if_small(targets)
    shard = F.pmod("_order", F.greatest("_shards", F.lit(1))).alias("_shard")
    lines = (thin.join(targets, SOURCE_KEYS).withColumn("_shard", shard)
             .groupBy(*SHARD_KEYS, "_order").agg(F.sum("size").alias("_words"), F.first("source_size").alias("source_size"),
                                                 F.first("target").alias("target")))
    lines = materialize(lines)
    cells = materialize(lines.groupBy(*SHARD_KEYS).agg(F.sum("_words").alias("_all"), F.first("source_size").alias("source_size"),
                                                       F.first("target").alias("target"))
                        .where(F.col("_all") > 0)
                        .withColumn("votes", F.col("target") * F.col("_all") / F.col("source_size")))
    wanted = cells.agg(F.sum("votes")).first()[0] or 0
    quota = F.least(F.col("seats") * F.lit(mix.block_words), F.floor(F.col("_all") * F.lit(mix.most)))
    quotas = materialize(apportion(cells, SHARD_KEYS, round(wanted / mix.block_words))
                         .withColumn("_quota", quota)
                         .select(*SHARD_KEYS, F.floor(F.col("_quota") / F.col("_all")).alias("_passes"),
                                 (F.col("_quota") % F.col("_all")).alias("_rest")))
    before = Window.partitionBy(*SHARD_KEYS).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    part = F.col("_rest") - F.col("_before")
    last = (lines.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
            .join(broadcast_if_small(quotas), SHARD_KEYS)
            .where((part > 0) & (part <= F.col("_words")))
            .select(*SHARD_KEYS, F.col("_order").alias("_last"), part.alias("_part"), F.col("_words").alias("_group")))
    plan = broadcast_if_small(materialize(quotas.join(last, SHARD_KEYS, "left").drop("_rest")))
    extra = (F.when(F.col("_order") < F.col("_last"), F.col("size"))
             .when(F.col("_order") == F.col("_last"), F.floor(F.col("_part") * F.col("size") / F.col("_group")))
             .otherwise(0))
    taken = F.coalesce(F.col("_passes") * F.col("size") + extra, F.lit(0)).cast("bigint")
    return restored(_keyed(docs, mix).join(targets, SOURCE_KEYS)
            .withColumn("_shard", shard).join(plan, SHARD_KEYS, "left").withColumn("taken", taken)
            .drop(*SHARD_KEYS, "_order", "_shards", "_passes", "_last", "_part", "_group"))


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its first ``words`` words, spacing kept."""
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    pieces = F.split(text, r"[\x20\x09-\x0D]+", (words + leading + 1).cast("int"))
    rest = F.when(F.size(pieces) > words + leading, F.length(F.element_at(pieces, -1))).otherwise(0)
    return F.rtrim(F.left(text, F.length(text) - rest))


def written_out(mixed: DataFrame) -> DataFrame:
    """The mix as documents: one row for each time a document is taken, the last perhaps in part."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") - F.col("size") * (F.col("_copy") - 1)
    return (mixed.where(F.col("taken") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .withColumn("text", F.when(rest < F.col("size"), first_words(F.col("text"), rest)).otherwise(F.col("text")))
            .drop("_copy"))
