"""Mixes sources towards target weights by pivotal dependent rounding.

Each source gets a target number of words from its weight. All its documents are then to be
taken equally often: the target over the source's size, a whole number of copies and a
fraction. The fractions are made whole by pivotal rounding: two documents meet, and one's
probability moves to the other at random until one of them is 0 or 1; the other goes on with
what is left. So the number of documents taken stays exact, while each is taken with its own
probability. Documents meet others of about their length first, which keeps the number of
words near the target too. Blocks of documents are rounded side by side and each leaves 
document undecided; these are rounded in blocks again, up a tree, until one is left.

Randomness comes from hashes of the rows and a seed, so a second run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from motionframe.llm.common import GAP_CHARS, let, saved, words
from motionframe.llm.url_filter import cascade, is_listed

MOST_COPIES = 3.0
BLOCK = 128
WEIGHTS = (5.0, 2.0, 1.0)
#: Targets of more sources are not sent to every executor.
MOST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the size of
    all. A target stops at three times its source's size; the others share the excess by
    weight. Sorted by how soon they reach that stop, the sources that do come first, so 
    running sum finds the level that the others reach.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    turn = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights))
    by_stop = Window.orderBy("stop", "weight", F.col("source").isNull(), "source")
    before, rest = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        totals.withColumn("weight", weight)
        .withColumn("most", MOST_COPIES * F.col("source_size"))
        .withColumn("stop", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("reached", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(Window.partitionBy()))
    )
    target = F.least("most", F.col("weight") * F.coalesce("reached", F.col("stop")))
    return ranked.select("source", "source_size", target.alias("target"))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _round_block(members: Column, seed: int) -> Column:
    """Lets the members of an array of (near, unit, p) meet one after the other.

    Returns the last undecided one as ``open`` and the units that reached 1 as ``taken``.
    """

    def meet(state: Column, other: Column) -> Column:
        one = state["open"]
        both = one["p"] + other["p"]
        luck = _chance(one["unit"], other["unit"], F.lit(seed))
        low = both < 1.0
        # Under 1 together, one of the two gets all; else one gets 1 and the other the rest.
        first = luck < F.when(low, one["p"] / both).otherwise((1.0 - other["p"]) / (2.0 - both))
        stays = F.when(low == first, F.struct(one["near"], one["unit"])).otherwise(F.struct(other["near"], other["unit"]))
        won = F.when(first, one["unit"]).otherwise(other["unit"])
        return F.struct(
            F.struct(stays["near"].alias("near"), stays["unit"].alias("unit"), F.when(low, both).otherwise(both - 1.0).alias("p")).alias("open"),
            F.when(low, state["taken"]).otherwise(F.array_append(state["taken"], won)).alias("taken"),
        )

    return F.aggregate(
        F.slice(members, 2, F.greatest(F.size(members) - 1, F.lit(0))),
        F.struct(F.get(members, F.lit(0)).alias("open"), F.array().cast("array<bigint>").alias("taken")),
        meet,
    )


def rounded(units: DataFrame, seed: int = 0) -> DataFrame:
    """The units of ``units`` (group, near, unit, p with 0 < p < 1) that rounding takes.

    The number taken in each group differs from the sum of its p by less than 1. Units of
    equal ``near`` meet first, then those of neighbouring ones. Units must be distinct.
    """
    taken, level = None, 0
    keys = ["group", "near"]
    while True:
        counts = units.groupBy(*keys).agg(F.count("*").alias("n"))
        blocks = saved(counts.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.ceil(F.col("n") / BLOCK).alias("blocks")), "blocks")
        last = "near" not in keys and (blocks.agg(F.max("blocks")).first()[0] or 1) <= 1
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
        block = F.pmod(F.xxhash64("unit", F.lit(seed + level)), F.col("blocks"))
        met = saved(
            units.join(blocks, same)
            .groupBy("group", *([F.col("near").alias("of")] if "near" in keys else []), block.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("near", "unit", "p"))).alias("members"))
            .select("group", _round_block(F.col("members"), seed + level).alias("met")),
            "rounded",
        )
        part = met.select(F.explode("met.taken").alias("unit"))
        taken = part if taken is None else taken.union(part)
        units = met.select("group", "met.open.*")
        keys, level = ["group"], level + 1
        if last:
            return taken.union(units.where(_chance(F.col("unit"), F.lit(seed)) < F.col("p")).select("unit"))


def _planned(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with source_size, target and rate: how often each of the source's rows is to be taken."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = sized.join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.drop("of_source").withColumn("rate", rate)


def _in_part() -> Column:
    """Whether the rate is no whole number, so that rounding decides."""
    return (F.col("rate") - F.floor("rate")).between(1e-9, 1 - 1e-9)


def _units(planned: DataFrame) -> DataFrame:
    """The distinct units that ``rounded`` decides on."""
    return (
        planned.where(_in_part() & (F.col("size") > 0))
        .select(F.col("source").alias("group"), F.floor(F.log2("size") * 4).alias("near"), "unit", (F.col("rate") - F.floor("rate")).alias("p"))
        .dropDuplicates(["unit"])
    )


def _copies(extra: Column) -> Column:
    return F.floor(F.col("rate") + 1e-9).cast("int") + extra


def mix(sized: DataFrame, seed: int = 0) -> DataFrame:
    """``sized`` (source, size, unit and any others) with source_size, target and copies.

    ``unit`` is a number that stands for the row; rows that share one are taken equally often.
    """
    planned = _planned(sized, saved(source_targets(sized), "targets"))
    extra = saved(rounded(_units(planned), seed), "extra").withColumn("extra", F.lit(1))
    return planned.join(extra, "unit", "left").withColumn("copies", _copies(F.coalesce("extra", F.lit(0)))).drop("rate", "extra")


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("doc_id", "source", "text").alias("unit"),
        *more,
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words that the mix takes) per document.

    Null and empty texts have no words and give none.
    """
    sized = saved(_sized(docs, F.col("doc_id")), "sized")
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns they came with.

    Texts without words are left out.
    """
    sized = saved(_sized(docs), "sized")
    targets = saved(source_targets(sized), "targets")
    planned = _planned(sized, targets)
    units = saved(_units(planned), "units")
    extra = saved(rounded(units), "extra")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.where(F.btrim("text", F.lit(GAP_CHARS)) != "").select(F.xxhash64("doc_id", "source", "text").alias("unit"), "source", row)
    marked = units.select("unit").join(extra.withColumn("listed", F.lit(True)), "unit", "left")
    known = saved(marked.select(F.col("unit").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed")), "extra")
    # Filters that are exact for all units in question spare the texts a shuffle.
    filters = cascade(known, spare=6) if targets.count() <= MOST_SOURCES else None
    if filters is None:
        joined = planned.where("size > 0").join(extra.withColumn("extra", F.lit(1)), "unit", "left")
        taken = rows.join(joined.select("unit", _copies(F.coalesce("extra", F.lit(0))).alias("copies")).distinct(), "unit")
    else:
        more = F.when(_in_part() & is_listed(F.col("unit"), filters), 1).otherwise(0)
        taken = _planned(rows, F.broadcast(targets)).withColumn("copies", _copies(more))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
