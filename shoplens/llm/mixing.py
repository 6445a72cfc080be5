"""Mixes sources to target weights, to the word.

Every document gets a random but repeatable key. Its top bits put the documents of a source into ranges, the
ranges' word totals give each range its offset, and a running sum inside the range places each document in its
source's order. A source's budget then takes whole passes over the source and the first words of one more pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import WORD, stored

# A source is summed in so many ranges of keys (2 to this power), each ordered by a task of its own.
RANGE_BITS = 14


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, key, size, source_size, target, taken.

    Size is the text's number of words. Sources in code point order, null last, weigh ``weights`` in turn and
    share the words of all documents; a target stops at ``most`` times its source's size, and the others share the
    excess by weight. ``taken`` counts repeats; it adds up to the source's target, rounded to a whole word.
    Null, empty and blank texts have size 0 and give nothing. Rows that repeat a doc_id count each by itself.
    """
    sized = stored(documents.select("doc_id", "source", _key(seed).alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sized = sized.withColumn("range", F.shiftright("key", 63 - RANGE_BITS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    ordered = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("source", "range", F.coalesce(F.sum("words").over(ordered), F.lit(0)).alias("offset"))
    offsets = offsets.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    offsets = offsets.withColumnsRenamed({"source": "of", "range": "part"})
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("offset") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "key", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``sources`` (source, source_size), one row per source, with its ``target`` words."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # In order of cap by weight, each source that fills up leaves the rest to those after it; the first that
    # does not sets the share of a unit of weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    shared = weighed.withColumn("unit", left / open_weight)
    unit = F.min(F.when(F.col("cap") >= F.col("unit") * F.col("weight"), F.struct((F.col("cap") / F.col("weight")).alias("at"), "unit"))).over(every)
    return shared.withColumn("unit", unit["unit"]).select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("unit") * F.col("weight")).alias("target"))


def mixed_documents(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the column ``mix_pass`` (int, from 1).

    Where a source's budget ends within a document, that copy holds the document's first words up to there,
    parted by single blanks. Documents of which nothing is taken are gone. An own column ``mix_pass`` is replaced.
    """
    plan = mixing_plan(documents, seed=seed, **options)
    # One row per source says it all: whole passes, and the key up to which the last pass goes.
    whole = F.floor(F.col("taken") / F.col("size"))
    passes = plan.where("size > 0").groupBy("source").agg(
        F.min(whole).alias("passes"),
        F.max(F.when(F.col("taken") > 0, F.struct(whole.alias("times"), "key"))).alias("last"),
        F.max(F.when(F.col("taken") % F.col("size") > 0, F.struct("key", (F.col("taken") % F.col("size")).cast("int").alias("words")))).alias("cut"),
    )
    names = documents.columns
    held = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), _key(seed).alias("key"), F.col("source").alias("of"), F.rlike("text", F.lit(WORD)).alias("filled"))
    joined = held.where("filled").join(passes, F.col("of").eqNullSafe(F.col("source")))
    cut = F.coalesce(F.col("key") == F.col("cut.key"), F.lit(False))
    more = F.when(cut, 1).when((F.col("last.times") > F.col("passes")) & (F.col("key") <= F.col("last.key")), 1).otherwise(0)
    copies = joined.withColumn("mix_pass", F.explode(F.when(F.col("passes") + more > 0, F.sequence(F.lit(1), (F.col("passes") + more).cast("int")))))
    part = F.array_join(F.slice(F.filter(F.split("row.text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), F.lit(1), F.col("cut.words")), " ")
    text = F.when(cut & (F.col("mix_pass") > F.col("passes")), part).otherwise(F.col("row.text"))
    return copies.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names if c != "mix_pass"), "mix_pass")


def _key(seed: int) -> Column:
    """A random number of 63 bits, the same in every run."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(2**63 - 1)
