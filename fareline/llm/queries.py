"""Ready-to-run jobs over a folder that holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.

Each function takes the session and the folder, applies one operator of this
package with its production settings to the whole table, and returns a row for
each row of the table unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (collocations, hard_negatives, language, mixing, packing, quality, quality_rules, simhash, top_k,
                          toxicity, url_filter, vector_dedup, warc)
from fareline.session import scratch_dir

#: Hosts and path prefixes on which the URL filter decides.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Number from 0 of the fold that a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the model never sees the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = language.fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of(model, docs).alias("language")).select(
        "doc_id", "held_out", "language.lang_pred", "language.score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences: a row for each piece of a document, with its sequence, position and text.

    No sequence holds two documents of one near-duplicate group.
    """
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, groups=simhash.near_duplicate_groups(docs))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of a fifth of them are held out."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    model = toxicity.fit_toxicity_model(docs, _table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(model, docs).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, by inner product of components in steps of 1/256."""
    found = top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5, scale=256.0)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of a third of them are held out."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    model = quality.fit_quality_model(docs, _table(spark, folder, "labels").where(~held_out), metadata=("n_chars",))
    score = quality.quality_of(model, docs, metadata=("n_chars",))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list what the archives hold."""
    manifest = warc.write_warc(_table(spark, folder, "pages"), scratch_dir(spark, "warc"))
    return warc.read_warc(manifest).select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                           "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates and near-duplicate group of every embedding."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def mixed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))[1].select(
        "doc_id", "size", "source_size", "target", "taken")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """The three hardest negatives for each of the five positives of every fiftieth embedding.

    Every seventh embedding counts under the next label, so that the labels are not those the vectors were made from.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, folder, "embeddings").withColumn("label", label),
                                         F.col("vec_id") % 50 == 0, positives=5, negatives=3)


def mined_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"), top=2000)


def rule_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the votes of all quality rules together keep it."""
    return quality_rules.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
