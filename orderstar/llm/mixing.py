"""Mix sources to target weights by weighted fair queueing, in DataFrame functions only.

The documents of a source queue in a random order that every run repeats. A document's virtual
finish time is the number of its source's words up to its end, divided by the source's target.
Sorting all documents by that time lays the sources side by side in proportion to their
targets, wherever the mix is cut. It ends where it has as many words as the sources together.
A small source with a high weight starts again from its first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REPEATS = 3  # times that the mix takes a document at most


def words_before(rows: DataFrame, order: list[Column], words: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``words`` over all rows that come before in ``order``.

    The rows are cut into ranges, so that no task sees more than one range, and the sums of
    the ranges are added up in order. They are checkpointed between the two steps.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range").agg(F.sum(words).alias("_sum")).select(  # a row for each range
        "_range", F.sum("_sum").over(earlier.orderBy("_range")).alias("_ranges_before"))
    rows_before = F.sum(words).over(earlier.partitionBy("_range").orderBy("_row"))
    return (ranges.withColumn("_rows_before", rows_before).join(F.broadcast(sums), "_range")
            .withColumn(name, F.coalesce("_rows_before", F.lit(0)) + F.coalesce("_ranges_before", F.lit(0)))
            .drop("_range", "_row", "_rows_before", "_ranges_before"))


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` with ``target``: the words that the mix takes of each.

    The columns ``words`` and ``weight`` are needed. The targets add up to the words of all
    sources and are in proportion to the weights, except that none exceeds ``REPEATS`` times
    its source's words. What a source can't give is shared out among the others by weight.
    """
    most = F.col("words") * REPEATS
    total = sources.agg(F.sum("words")).first()[0] or 0
    full, share = F.lit(False), 0.0
    number_full = -1
    while True:  # sources only ever become full, so this ends
        state = sources.agg(F.count_if(full), F.sum(F.when(full, most)),
                            F.sum(F.when(~full, F.col("weight")))).first()
        if state[0] == number_full or not state[2]:
            return sources.withColumn("target", F.when(full, most).otherwise(
                F.col("weight") * share).cast("double"))
        number_full = state[0]
        share = (total - (state[1] or 0)) / state[2]
        full = F.col("weight") * share >= most


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The mix, a row for each time that it takes a document.

    ``documents`` has ``key``, ``source`` and ``words``, its length; ``weights`` has a positive
    ``weight`` for every ``source``. Null is a source like any other, and a null length is 0.
    The result has the columns of ``documents`` and

    * ``row``: a number that all rows of one row of ``documents`` share,
    * ``source_words`` and ``target``: the words of the source, and how many of them to take,
    * ``taken``: how many words of the document are taken this time, from its start. All are,
      unless its source's target or the mix ends inside the document,
    * ``mix_start``: the words of the mix that come before it.

    A document that the mix leaves out has one row with 0 ``taken``. Repeated rows count as
    documents of their own. The result is the same however the rows are spread.
    """
    docs = documents.select("key", F.struct(F.col("source").isNull().alias("none"), F.coalesce(
        "source", F.lit("")).alias("name")).alias("source"), F.coalesce("words", F.lit(0)).alias("words"))
    names = weights.select(F.struct(F.col("source").isNull().alias("none"), F.coalesce(
        "source", F.lit("")).alias("name")).alias("source"), "weight")
    sources = docs.groupBy("source").agg(F.sum("words").alias("words")).join(names, "source").checkpoint()
    sources = source_targets(sources)
    first = words_before(sources, [F.col("source")], "words", "source_start").select(
        "source", F.col("words").alias("source_words"), "target", "source_start").checkpoint()
    shuffled = [F.col("source"), F.xxhash64(F.lit(seed), "key", "words"), F.col("key"), F.col("words")]
    queued = (words_before(docs, shuffled, "words", "start").join(first, "source")
              .withColumn("start", F.col("start") - F.col("source_start"))
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    wanted = F.ceil("target")
    again = F.when(F.col("words") > 0, F.floor((wanted - 1 - F.col("start")) / F.col("source_words")))
    turns = F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(F.lit(REPEATS - 1), F.coalesce(
        again, F.lit(0)))).cast("int"))
    turn_start = F.col("start") + F.col("turn") * F.col("source_words")
    copies = queued.withColumn("turn", F.explode(turns)).withColumn("turn_start", turn_start).withColumn(
        "offered", F.greatest(F.lit(0), F.least("words", wanted - F.col("turn_start"))).cast("long"))
    finish = F.when(F.col("target") > 0, (F.col("turn_start") + F.col("offered")) / F.col("target"))
    budget = int(first.agg(F.coalesce(F.sum("source_words"), F.lit(0))).first()[0])
    mixed = words_before(copies, [finish, F.col("source"), F.col("turn_start")], "offered", "mix_start")
    taken = F.greatest(F.lit(0), F.least("offered", F.lit(budget) - F.col("mix_start")))
    return mixed.select("key", F.when(~F.col("source.none"), F.col("source.name")).alias("source"), "words",
                        "row", "source_words", "target", taken.cast("long").alias("taken"), "mix_start")
