"""Queries that run each corpus operator on a dataset folder with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, sha2, trim

from vouchgraph.llm.exact_dedup import copy_groups
from vouchgraph.llm.mixing import mix_sources
from vouchgraph.llm.pieces import sample_pieces
from vouchgraph.llm.quality import apply_quality_rules
from vouchgraph.llm.rows import normalize_whitespace, text_or_empty
from vouchgraph.llm.sharding import assign_shards, write_shards
from vouchgraph.llm.simhash import near_duplicate_groups
from vouchgraph.llm.substrings import remove_repeats
from vouchgraph.llm.surrogates import replace_personal_data
from vouchgraph.llm.token_files import read_token_files, write_token_files
from vouchgraph.llm.toxicity import score_toxicity
from vouchgraph.llm.vocabularies import read_vocabulary
from vouchgraph.operators.skew import ensure_parallelism
from vouchgraph.sources.scratch import allocate_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Spark redacts configs with "secret" in their name. The default key is public, so for demos only.
SURROGATE_KEY_SETTING = "spark.vouchgraph.surrogates.secret"
_DEMO_KEY = "trial"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes."""
    return mix_sources(read_documents(spark, folder), size=octet_length("text"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token files; return each document's location and checksum."""
    output_path = allocate_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, folder), output_path, read_vocabulary(BYTE_VOCABULARY)
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_placement(
    spark: SparkSession, folder: str, *, n_shards: int = 256
) -> DataFrame:
    """Write the corpus as shards and read every document back with its slot and shard."""
    output_path = allocate_scratch_path(spark, "shards")
    sharded_docs = assign_shards(read_documents(spark, folder), n_shards)
    write_shards(sharded_docs, output_path)
    return spark.read.schema(sharded_docs.schema).parquet(output_path)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct segmentations of each document, with their scores."""
    return sample_pieces(_read_texts(spark, folder), read_vocabulary(PIECE_MODEL))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of the text left."""
    deduplicated = remove_repeats(_read_texts(spark, folder))
    kept_sha256 = sha2(trim(normalize_whitespace(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the personal data (PII) in each text with surrogate values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    return replace_personal_data(_read_texts(spark, folder), key)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and ``kept`` flag."""
    return apply_quality_rules(_read_texts(spark, folder, "source")).drop(
        "text", "source"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on ``labels.parquet`` with a 20% holdout."""
    train_labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~_is_holdout())
    scores = score_toxicity(_read_texts(spark, folder), train_labels)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's digest, its exact-duplicate group and the id kept from that group."""
    groups = copy_groups(read_documents(spark, folder))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _read_texts(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return ensure_parallelism(read_documents(spark, folder)).select(
        "doc_id", "text", *extra_columns
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
