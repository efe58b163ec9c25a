"""The training-data operators over whole tables: one ``fn(spark, folder)`` per query.

``folder`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. The
environment variable TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.alignment import align_tokens, with_link_counts
from orderstar.llm.byte_pairs import encode_and_decode
from orderstar.llm.fingerprints import fingerprint, likeness, with_next_text
from orderstar.llm.languages import identify_languages, learn_languages
from orderstar.llm.language_model import learn_language_model, score_texts
from orderstar.llm.mixing import mix_sources
from orderstar.llm.near_copies import near_copies
from orderstar.llm.packing import pack, token_count
from orderstar.llm.passages import repeated_passages
from orderstar.llm.quality import learn_quality, score_quality
from orderstar.llm.texts import hash_remainder, read_table, stored
from orderstar.llm.top_scores import top_scores
from orderstar.llm.whitening import whiten
from orderstar.operators.keys import global_positions

MIX_WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order of their names, over and over
GOOD_QUALITY = 0.7  # lowest score of a document that is predicted good


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(documents).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = (read_table(spark, folder, "documents").select("doc_id", "text", "lang")
                 .withColumn("held_out", hash_remainder("doc_id", 4) == 2))
    models = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.drop("lang"), models).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from three quarters
    of the labels; documents that reach ``GOOD_QUALITY`` are predicted good."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(hash_remainder("doc_id", 4) != 2)
    return score_quality(documents, learn_quality(documents, labels)).select(
        "doc_id", (hash_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every document when all are packed by their number of tokens."""
    documents = read_table(spark, folder, "documents")
    return pack(documents.select("doc_id", token_count("text").alias("n_tokens")),
                "doc_id", "n_tokens")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat passages that an earlier document already has."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("twin")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies, number of links and group of near copies of every document."""
    return near_copies(read_table(spark, folder, "documents"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced by the
    start of the next document, and how alike these and the next document look."""
    texts = with_next_text(read_table(spark, folder, "documents"), "doc_id", "text")
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut),
                      F.substring("next_start", F.lit(1), cut))
    marked = texts.select(
        F.col("key").alias("doc_id"), "next_key", size.cast("long").alias("n_chars"), "text",
        edited.alias("edited")).select(
        "doc_id", "next_key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint")).checkpoint()
    following = marked.select(F.col("doc_id").alias("next_key"),
                              F.col("fingerprint").alias("next_fingerprint"))
    return marked.join(following, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("key"), F.when(
            F.forall("embedding", lambda x: F.abs(x) < float("inf")),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
        .alias("vector"))
    found = top_scores(vectors, vectors.where("key % 50 = 0"), 5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a language model of six sevenths of
    them, and under the model's single words alone."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", (hash_remainder("doc_id", 7) == 2).alias("held_out"))
    model = learn_language_model(documents.where(~F.col("held_out")))
    return score_texts(documents, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix that is as large as all documents.

    Sources in order of their names, null last, weigh as ``MIX_WEIGHTS`` says.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    documents = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("key"), "source", words.alias("words")).checkpoint()
    names = global_positions(documents.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = names.select("source", F.get(F.array(*map(F.lit, MIX_WEIGHTS)), (
        (F.col("position") - 1) % len(MIX_WEIGHTS)).cast("int")).alias("weight"))
    return mix_sources(documents, weights).groupBy("row").agg(
        F.first("key").alias("doc_id"), F.first("words").alias("size"),
        F.first("source_words").alias("source_size"), F.first("target").alias("target"),
        F.sum("taken").alias("taken"), F.first("source").alias("source")).drop("row")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding on a grid of 64 steps.

    The mean is taken off, so it makes no difference where the grid begins.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("key"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnsRenamed({"key": "vec_id", "rows": "n"})


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model overlap in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    aligned = align_tokens(documents, os.path.join(tokenizers, "byte_bpe_50k.json"),
                           os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(stored(aligned.withColumn("groups", digest), "aligned-tokens")).select(
        F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
