"""Mix the sources of a corpus to target weights, in words.

Every source gets a budget by its weight. A budget above the source's size first takes
whole epochs, all documents as often as they fit; the rest is a sample without replacement
after Efraimidis and Spirakis: each document draws an exponential key, divided by its
quality weight, and the smallest keys are taken until the budget is used up.

No source is sorted as a whole. Keys fall into slots in their order, sizes are summed per
slot, and only the documents of the one slot in which a budget ends are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimtrail.llm.tables import stored

#: A source's words are taken at most this often.
MOST_EPOCHS = 3
#: Slots of a source's keys. One task orders about this part of the largest source.
SLOTS = 4096
#: Quality weights of documents labelled good and bad; others weigh 1.
GOOD, BAD = 2.0, 0.5

WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add `target` to sources(source, source_size, weight).

    The targets add up to all sizes and stand in proportion to the weights, but none is
    above `most_epochs` times its source's size; what such a source can't take goes to the
    others by their weights. One short row per source is all that this works on.
    """
    # By the level at which they fill up, lowest first: if a source isn't full, none after it is.
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most_epochs * F.col("source_size")).over(before), F.lit(0))
    shared_by = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("__full", most_epochs * F.col("source_size").cast("double")).withColumn("__level", left / shared_by)
    level = F.first(F.when(F.col("__level") * F.col("weight") <= F.col("__full"), F.col("__level")), ignorenulls=True)
    levels = levels.withColumn("__level", level.over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return levels.withColumn("target", F.coalesce(F.least(F.col("__level") * F.col("weight"), "__full"), "__full")).drop("__full", "__level")


def mix(documents: DataFrame, weights: DataFrame, seed: int = 1, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of
    documents(doc_id, source, size, quality), with weights(source, weight) above 0.

    `taken` is the number of the document's words in the mix, repeats counted: whole copies,
    but for the one document of a source at which its budget ends. NULL is a source of its
    own; a NULL size is 0; a NULL quality, or one not above 0, weighs 1. Sources without a
    weight have no row. Keys follow from `seed` and doc_id, so reruns agree. Repeated rows
    are drawn one after the other.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    keyed = documents.select("doc_id", "source", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"), (-F.log(draw) / quality).alias("key"))
    keyed = stored(keyed.withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * SLOTS).cast("int")), "mix_keys")

    slots = keyed.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    slots = stored(slots, "mix_slots")
    same = weights.select(F.col("source").alias("__source"), F.col("weight").cast("double").alias("weight"))
    sizes = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = targets(sizes.join(same, F.col("source").eqNullSafe(F.col("__source"))).drop("__source"), most_epochs)
    budgets = budgets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    budgets = budgets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    # The slot in which the rest of a source's budget ends, and what is left of it there.
    own = budgets.select(F.col("source").alias("__source"), "rest")
    filled = slots.join(own, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    filled = filled.withColumn("before", F.sum("size").over(Window.partitionBy("source").orderBy("slot")) - F.col("size"))
    last = filled.where("before <= rest").groupBy("source").agg(F.max(F.struct("slot", (F.col("rest") - F.col("before")).alias("left"))).alias("last"))
    plan = stored(budgets.join(last.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source", "weight", "rest"), "mix_plan")

    placed = keyed.join(plan.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    whole = placed.where("slot != last.slot").withColumn("more", F.when(F.col("slot") < F.col("last.slot"), F.col("size")).otherwise(0))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_end = placed.where("slot = last.slot").withColumn("before", F.sum("size").over(in_order) - F.col("size"))
    at_end = at_end.withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("last.left") - F.col("before")))).drop("before")
    taken = (F.col("epochs") * F.col("size") + F.col("more")).cast("long").alias("taken")
    return whole.unionByName(at_end).select("doc_id", "source", "size", "source_size", "target", taken)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources in alphabetical order weigh 1, 2, 3, 1, 2, 3 and so on, and
    documents labelled good are drawn earlier than those labelled bad."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("label"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size")
    quality = F.when(F.col("label") == 1, GOOD).when(F.col("label") == 0, BAD).otherwise(1.0).alias("quality")
    sized = documents.select("doc_id", "source", size).join(labels, "doc_id", "left").select("doc_id", "source", "size", quality)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = documents.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)
    return mix(sized, weights).drop("source")
