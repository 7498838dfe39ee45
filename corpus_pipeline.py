"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on everything that the stage
before it kept, and returns the columns of ``documents`` (the last one returns
the packed pieces).  ``run`` writes each result as Parquet in the shared
checkpoint folder before the next stage reads it, so a lost executor costs at
most the work of one stage.

Documents may have further columns of any name, which every stage but the last
keeps as they are.  Documents with a null text have no language and go first.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import language, mixing, packing, quality, simhash
from fareline.session import materialize

#: A document is rejected if no language is at least this probable, or if it is less likely good than this.
MIN_LANGUAGE_SCORE, MIN_QUALITY = 0.5, 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognizable language: null texts, texts without letters, or an unsure prediction."""
    model = language.fit_language_model(docs)
    sure = lambda found: (found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE)
    # Named once, so that each text is predicted once.
    return docs.where(F.exists(F.array(language.language_of(model, docs)), sure))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels of ``folder``, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality_model(docs, labels, metadata=("n_chars",))
    return docs.where(quality.quality_of(model, docs, metadata=("n_chars",)) >= MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; repeats of a document never share one."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
