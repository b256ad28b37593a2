"""Mixing sources to target weights along a low-discrepancy schedule.

Each source is shuffled and cut into blocks of equal word counts. The mix is a
sequence of slots, one block each. Positions 0, 1, 2, ... are dealt to the
sources by their cumulative slot counts, and a position's place in time is its
van der Corput point, its binary digits read backwards: any stretch of the
sequence then holds every source in nearly its share. The slots of a source
take its blocks in turn, starting over while its target is not reached.
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import free_name, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix per word of the sources
MOST = 2  # times that a source's words may be taken
BLOCK_WORDS = 4096
ROWS_PER_BUCKET = 10_000


def word_count(text: Column) -> Column:
    """Stretches without ASCII white space in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def _before(df: DataFrame, group: str, bucket: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over the rows of its group that precede each row.

    Buckets must sort as ``order`` does. Only their totals are summed over a
    whole group, so a group of any size is spread over many tasks.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    start = (
        df.groupBy(group, bucket)
        .agg(F.sum(amount).alias("total"))
        .select(group, bucket, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("bucket_start"))
    )
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(start, [group, bucket])
        .withColumn(name, F.col(name) + F.col("bucket_start"))
        .drop("bucket_start")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source: source, docs, source_size.

    Sources in code point order, null last, have the given weights in turn.
    They share ``share`` times all words by weight; none gets over ``most``
    times its own, and what it leaves goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight)
    # In order of cap over weight, the level at which the sources from here on would share what the earlier
    # ones leave rises until the first source below its cap, then falls: its maximum is the common level.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    everyone = Window.partitionBy()
    cap = F.lit(float(most)) * F.col("source_size")
    left = F.lit(float(share)) * F.sum("source_size").over(everyone) - (F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, 0)) - cap)
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", level)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everyone)))
        .select("source", "source_no", "docs", "source_size", "target")
    )


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: source_no, block, pass (0 the first time a block is taken) and place in time."""
    size = F.greatest("source_size", F.lit(1))
    rounds = F.floor(F.col("target") / size)
    slots = (rounds * F.ceil(size / block_words) + F.ceil((F.col("target") - rounds * size) / block_words)).cast("long")
    counted = targets.withColumn("slots", slots).withColumn(
        "first", F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slots")
    )
    digits = F.greatest(F.length(F.bin(F.sum("slots").over(Window.partitionBy()))), F.lit(1)).cast("int")
    counted = stored(counted.withColumn("digits", digits).where("slots > 0"), "mixing")
    each = (
        counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(slots - 1) div 65536"))))
        .repartition("source_no", "part")
        .withColumn("slot", F.explode(F.expr("sequence(part * 65536, least(slots, (part + 1) * 65536) - 1)")))
    )
    time = F.conv(F.reverse(F.lpad(F.bin(F.col("first") + F.col("slot")), F.col("digits"), F.lit("0"))), 2, 10).cast("long")
    timed = each.select("source_no", "source_size", time.alias("time")).withColumn("bucket", F.expr("time div 65536"))
    ranked = _before(timed, "source_no", "bucket", ["time"], F.lit(1).cast("long"), "turn")
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    return ranked.select(
        "source_no", (F.col("turn") % blocks).alias("block"), F.floor(F.col("turn") / blocks).alias("pass"), "time"
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block_words: int = BLOCK_WORDS,
    row: str | None = None,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size, source_size, target, copies, taken (words,
    repeats counted) and slots (places in time), besides the column ``row`` if
    named. Documents are taken whole: a source's words miss its target by half
    a document at most, usually a short one. Null and empty texts have size 0;
    null sources are one source. Reruns agree.
    """
    sized = stored(
        docs.select("doc_id", "source", *([row] if row else []), word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("h")),
        "mixing",
    )
    sizes = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "mixing")
    joined = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    # Shuffled order. The last round through a source ends somewhere in the middle; long documents are drawn for it
    # beforehand and put first or last, so that a short one stands at its end.
    drawn = F.col("target") / F.greatest("source_size", F.lit(1)) % 1
    chance = F.pmod(F.xxhash64("h"), F.lit(1_000_003)) / 1_000_003
    at = F.pmod("h", F.lit(1_000_000_007)) / 1_000_000_007
    long = F.col("size") * F.col("docs") > 2 * F.col("source_size")
    placed = joined.withColumn("at", F.when(~long, at + 1).when(chance < drawn, at).otherwise(at + 2)).withColumn(
        "bucket", F.floor(F.col("at") * F.ceil(F.col("docs") / ROWS_PER_BUCKET))
    )
    placed = _before(placed, "source_no", "bucket", ["at", "h", "size"], F.col("size"), "start")
    middle = F.col("start") + F.col("size") / 2
    placed = placed.withColumn("middle", middle).withColumn("block", F.floor(F.col("middle") / block_words))
    turns = schedule(targets, block_words).groupBy("source_no", "block").agg(F.collect_list(F.struct("time", "pass")).alias("turns"))
    taken = F.filter(
        F.coalesce("turns", F.array().cast("array<struct<time:bigint,pass:bigint>>")),
        lambda t: t["pass"] * F.col("source_size") + F.col("middle") < F.col("target"),
    )
    return (
        placed.join(turns, ["source_no", "block"], "left")
        .withColumn("slots", F.array_sort(F.transform(taken, lambda t: t["time"])))
        .withColumn("copies", F.size("slots"))
        .select(
            "doc_id", "source", *([row] if row else []), "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).cast("long").alias("taken"), "slots",
        )
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them, all columns as they were.

    Rows come in the order of the schedule, and lie so in files written from
    them: any stretch of the mix holds every source in nearly its share.
    """
    row, time, place = (free_name(docs, name) for name in ("row_of_doc", "time_of_doc", "place_of_doc"))
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mixing")
    plan = mix(numbered, row=row, **options).where("copies > 0").select(row, F.explode("slots").alias(time))
    # Rows of one slot, a block of their source, lie in shuffled order.
    timed = numbered.join(stored(plan, "mixing"), row).withColumn(place, F.xxhash64(row))
    return timed.repartitionByRange(time, place).sortWithinPartitions(time, place).drop(row, time, place)
