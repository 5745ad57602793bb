"""Each operator applied to a whole table, with the settings used in production.

Every function takes a session and the folder that holds the tables, and
returns one row per document, piece, or query and result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import mixing, neighbours, packing, personal, quality, secrets, sharding, similar, tokens, topk, toxicity
from cardlake.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def span_texts(spans: Column) -> Column:
    """``kind:start:end`` of every span."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def digest(spans: Column) -> Column:
    """A checksum of spans, to compare results without their length."""
    return F.sha2(F.array_join(span_texts(spans), ",").cast("binary"), 256)


def of_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector.

    Null vectors, zero vectors and those with a component that is null or not
    finite take no part.
    """
    vectors = (spark.read.parquet(table_path(data_dir, "embeddings")).where(topk.usable("embedding"))
               .where(F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector")))
    return neighbours.near_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of its sources to target weights takes."""
    return mixing.mix_plan(documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return tokens.count_tokens(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, with counts by kind."""
    found = secrets.find_secrets(documents(spark, data_dir))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        digest(of_kind("assign", "access", "hex")).alias("base_sha256"), F.array_join(span_texts(F.col("spans")), ",").alias("spans"))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector, over components in steps of 1/256."""
    vectors = (spark.read.parquet(table_path(data_dir, "embeddings")).where(topk.usable("embedding"))
               .select("vec_id", topk.whole_components("embedding", 256).alias("vector")))
    return topk.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a quarter is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return similar.similar_documents(documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of each document lie where in training sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document when 32 shards become 40 of near equal bytes."""
    return sharding.reshard(documents(spark, data_dir), 32, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    found = personal.find_personal_data(documents(spark, data_dir))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal.PATTERNS],
        digest(of_kind(*personal.PATTERNS)).alias("base_sha256"), F.array_join(span_texts(F.col("spans")), ",").alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document and the places of its toxic words; a fifth is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= toxicity.TOXIC).cast("int").alias("predicted"), "toxic_spans")
