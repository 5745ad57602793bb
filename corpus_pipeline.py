"""Turn raw documents into training sequences, stage by stage.

Low-quality documents go first, then near copies; secrets are masked, sources
mixed to their target weights, and the result is packed into sequences.  Each
stage is a function of the session, the documents kept so far and the folder
with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import mixing, packing, quality, secrets, similar
from cardlake.llm.common import staged
from cardlake.llm.jobs import documents
from cardlake.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.where(scored["quality_score"] >= quality.ACCEPTED).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return similar.without_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, each source in proportion to its target weight."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces, placed in sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
