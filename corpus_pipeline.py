"""From raw documents to packed training batches, stage by stage.

``STAGES`` names the stages in order. Each takes (spark, docs, folder), where ``docs`` is what
the stage before it kept and ``folder`` holds the other tables, such as the quality labels.
``run`` writes every stage's result as Parquet and reads it again for the next one, so a
lost executor never costs more than a stage.

Every stage takes an empty table and gives an empty one. Null, empty and wordless texts leave at
the first stage. Where rows share a doc_id, each different text is judged on its own, and rows that
repeat doc_id and text leave one. Columns of ``docs`` beyond those of the documents stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.languages import UNDETERMINED, identify_languages, learn_languages
from orderstar.llm.near_copies import near_copies
from orderstar.llm.packing import pack, token_count
from orderstar.llm.passages import repeated_passages, without_passages
from orderstar.llm.quality import learn_quality, score_quality
from orderstar.llm.queries import GOOD_QUALITY
from orderstar.llm.texts import read_table, small_side
from orderstar.session import checkpoint_root

SURE_OF_LANGUAGE = 0.5  # lowest probability of the language found
MOST_EXCESS = 2.5  # a text that costs so many times the language's usual bits is in another one


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, in no labelled language, or in doubt between two."""
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), learn_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED)
                       & (F.col("score") >= SURE_OF_LANGUAGE)
                       & (F.col("excess") <= MOST_EXCESS)).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose probability of good quality is below ``GOOD_QUALITY``."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    scored = score_quality(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("score") >= GOOD_QUALITY).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies."""
    row, twin = F.struct("*").alias("doc"), F.xxhash64("text").alias("twin")
    # Ids that stand in several rows: their smallest text hash keeps the id as its key, and the
    # other texts get keys of their own, behind all ids.
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(F.xxhash64("text")).alias("own")
                                        ).where("rows > 1").drop("rows").checkpoint()
    marked = docs.select("doc_id", "text", row, twin).join(small_side(shared), "doc_id", "left")
    other = F.xxhash64("doc_id", "twin").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = marked.withColumn("key", F.when(F.col("own") != F.col("twin"), other).otherwise(F.col("doc_id")))
    once = keyed.where("own is null").unionByName(keyed.where("own is not null").dropDuplicates(["key"]))
    removed = near_copies(once.select("key", "text"), "key").where("key <> group_id").select("key").checkpoint()
    return once.join(small_side(removed), "key", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without text go."""
    cut = without_passages(docs, repeated_passages(docs)).where(F.length(F.trim("text")) > 0)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and place of every document that is left."""
    return pack(docs.select("doc_id", token_count("text").alias("n_tokens")), "doc_id", "n_tokens")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept below the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
