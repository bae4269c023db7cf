"""Mix sources to target weights.

1. Targets: every source wants its weight's share of ``share`` times all words, but
   never more than ``passes`` times its own; the excess goes to the others by weight.
2. Blocks: the words of a source, documents in a hashed order, are cut into
   blocks of ``block`` words; a block holds parts of one or more documents.
3. Draws: the mix is a sequence of output shards of ``shard_slots`` slots.  In each
   shard a source gets the whole part of its expected slots, and the slots left over
   are a multinomial draw by the remaining fractions.
4. Permutation: the slots of a source are numbered through all shards and mapped to
   its blocks by a pseudorandom permutation for each pass, then joined by index.  So
   every block is used before any is used again, and none more than ``passes`` times.
   Slots beyond that stay empty; only sources at their limit have any.
5. The mix: the text of its block stands in every slot, so a block that is used twice
   is there twice.  Within a shard the slots of all sources are interleaved.

Cases: a null text has size 0 and is never taken; a null source comes last; without
any words all targets are 0.  Null and repeated keys are documents of their own.  The
same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrail.llm.common import WORD, stage

#: Multipliers of the permutations; two primes, one of which fits any block count.
PRIMES = (1_000_003, 1_000_033)
BUCKET_ROWS = 2_000
SHARDS_LISTED = 1_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """Add number, weight and target to (source, source_size), one row per source.

    With the sources in order of limit / weight, a common level times the weight
    reaches the limits of the first ones.  The level is the largest that follows from
    assuming that exactly the first k are at their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sized = (totals.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
             .withColumn("_limit", F.col("source_size") * passes))
    order = Window.orderBy(F.col("_limit") / F.col("weight"), "number")
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * share - below) / above
    return (sized.withColumn("_level", level).withColumn("_level", F.max("_level").over(everyone))
            .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("weight")))
            .select("number", "source", "source_size", "weight", "target"))


def bucket_offsets(sums: DataFrame) -> DataFrame:
    """(number, bucket, offset) from (number, bucket, sum): the sum of all earlier buckets."""
    earlier = Window.partitionBy("number").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("number", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))


def running_start(rows: DataFrame, offsets: DataFrame, order: list[str], value: str) -> DataFrame:
    """Add ``start``, the sum of ``value`` over earlier rows of the same source number.

    ``offsets`` has the sums by bucket, so that no task holds all rows of a large source."""
    own = Window.partitionBy("number", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_own", F.coalesce(F.sum(value).over(own), F.lit(0))).join(offsets, ["number", "_bucket"])
            .withColumn("start", F.col("_offset") + F.col("_own")).drop("_bucket", "_offset", "_own"))


def block_texts(placed: DataFrame, block: int) -> DataFrame:
    """Cut each text where a block of its source ends: (number, start, key, block, position,
    text), where ``position`` is the place of the part's first word in the block.

    The parts of a document, one after the other, are its text again.
    """
    word = WORD + r"+[\x20\x09-\x0D]*+"
    offset = F.col("start") % block
    parts = F.regexp_extract_all("text", F.concat(
        F.lit(rf"\A[\x20\x09-\x0D]*+(?:{word}){{1,"), (block - offset).cast("string"), F.lit(rf"}}+|(?:{word}){{1,{block}}}+")), F.lit(0))
    return (placed.where("size > 0").select("number", "start", "key", F.posexplode(parts).alias("_part", "text"))
            .select("number", "start", "key", (F.floor(F.col("start") / block) + F.col("_part")).alias("block"),
                    F.when(F.col("_part") == 0, offset).otherwise(0).cast("int").alias("position"), "text"))


def draw_slots(targets: DataFrame, block: int, shard_slots: int, passes: int, seed: int) -> DataFrame:
    """(shard, slot, number, block): the source and block behind every slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block)
    wanted = targets.where("source_size > 0").select(
        "number", blocks.alias("blocks"), (F.col("target") * blocks / F.col("source_size")).alias("wanted"))
    total = wanted.agg(F.ceil(F.sum("wanted"))).first()[0] or 0
    shards = max(1, -(-total // shard_slots))
    # The wanted slots of a source, spread evenly over shards; the last may be shorter.
    size = F.least(F.lit(shard_slots), F.lit(total) - F.col("shard") * shard_slots)
    expected = F.col("wanted") * size / F.lit(float(max(total, 1)))
    shard = Window.partitionBy("shard")
    upper = F.sum("_rest").over(shard.orderBy("number"))
    dice = F.filter(F.sequence(F.lit(1), F.col("_left")), lambda i: (
        (F.pmod(F.xxhash64(F.lit(seed), "shard", i), F.lit(1 << 40)) / float(1 << 40) * F.col("_all") >= F.col("_upper") - F.col("_rest"))
        & (F.pmod(F.xxhash64(F.lit(seed), "shard", i), F.lit(1 << 40)) / float(1 << 40) * F.col("_all") < F.col("_upper"))))
    # Shards are listed in two steps, so that no row has to hold them all.
    last = F.lit(shards - 1)
    drawn = (wanted.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.floor(last / SHARDS_LISTED)))).repartition("_bucket")
             .withColumn("shard", F.explode(F.sequence(F.col("_bucket") * SHARDS_LISTED, F.least(last, (F.col("_bucket") + 1) * SHARDS_LISTED - 1))))
             .withColumn("_whole", F.floor(expected)).withColumn("_rest", expected - F.col("_whole"))
             .withColumn("_left", F.round(F.sum("_rest").over(shard)).cast("long"))
             .withColumn("_all", F.sum("_rest").over(shard)).withColumn("_upper", upper)
             .withColumn("slots", F.col("_whole") + F.when(F.col("_left") > 0, F.size(dice)).otherwise(0))
             .select("_bucket", "shard", "number", "blocks", "slots"))
    # Where a source's slots begin in the shard, and how many the shard has.
    drawn = stage(drawn.withColumn("_first", F.sum("slots").over(shard.orderBy("number")) - F.col("slots"))
                  .withColumn("_slots", F.sum("slots").over(shard)), "mix-draws")
    offsets = bucket_offsets(drawn.groupBy("number", "_bucket").agg(F.sum("slots").alias("_sum")))
    turn = lambda n, *by: F.pmod(F.xxhash64(F.lit(seed), *by), n)
    step = lambda n: F.greatest(F.when(n % PRIMES[0] == 0, PRIMES[1]).otherwise(PRIMES[0]) % n, F.lit(1))
    blocks, slots, use = F.col("blocks"), F.col("_slots"), F.col("start") + F.col("_nth")
    return (running_start(drawn, offsets, ["shard"], "slots").where("slots > 0")
            .withColumn("_nth", F.explode(F.sequence(F.lit(0), F.col("slots") - 1))).where(use < blocks * passes)
            .select("shard", (((F.col("_first") + F.col("_nth")) * step(slots) + turn(slots, "shard")) % slots).alias("slot"), "number",
                    (((use % blocks) * step(blocks) + turn(blocks, "number", F.floor(use / blocks))) % blocks).alias("block")))


class Mix:
    """The mix of ``docs`` and what it is made from.

    ``targets`` has number, source, source_size, weight and target of every source.
    ``placed`` has every document's number, key, text, size and ``start``, the place of
    its first word in its source; number and start tell documents with words apart.
    """

    def __init__(self, docs: DataFrame, key: str = "doc_id", source: str = "source", weights: tuple[int, ...] = (3, 1, 2),
                 share: float = 1.5, passes: int = 2, block: int = 256, shard_slots: int = 4096, seed: int = 7):
        buckets = 1 + docs.count() // BUCKET_ROWS
        sized = docs.select(
            F.col(key).alias("key"), F.col(source).alias("_source"), "text", count_words(F.col("text")).alias("size"),
            F.xxhash64(key, "text").alias("_order")).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
        sums = stage(sized.groupBy(F.col("_source").alias("source"), "_bucket").agg(F.sum("size").alias("_sum")), "mix-sizes")
        self.targets = stage(source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")),
                                            weights, share, passes), "mix-targets")
        names = F.broadcast(self.targets.select("number", "source"))
        named = lambda rows, name: rows.join(names, F.col(name).eqNullSafe(names["source"]))
        offsets = bucket_offsets(sums.withColumnRenamed("source", "_source").join(
            names, F.col("_source").eqNullSafe(F.col("source"))))
        self.placed = running_start(named(sized, "_source").drop("_source", "source"), offsets, ["_order", "key", "size"], "size").drop("_order")
        slots = draw_slots(self.targets, block, shard_slots, passes, seed)
        self.rows = block_texts(self.placed, block).join(slots, ["number", "block"]).join(names, "number")

    def taken(self) -> DataFrame:
        """key, size, source_size, target and taken (words in the mix) for every document."""
        taken = (self.rows.groupBy("number", "start").agg(F.sum(count_words(F.col("text"))).alias("taken"))
                 .select(F.col("number").alias("_number"), F.col("start").alias("_start"), "taken"))
        return (self.placed.select("number", "start", "key", "size")
                .join(taken, (F.col("number") == F.col("_number")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0), "left")
                .join(F.broadcast(self.targets.select("number", "source_size", "target")), "number")
                .select("key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_sources(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: shard, slot, position, source, ``key`` and text.

    A slot holds a block, one row for each document in it, in the order of ``position``.
    ``settings`` are those of ``Mix``."""
    return Mix(docs, key, **settings).rows.select("shard", "slot", "position", "source", F.col("key").alias(key), "text")
