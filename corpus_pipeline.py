"""Pipeline that cleans, deduplicates, mixes and encodes documents into sampled token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns only the columns of the documents table. Nulls, empty texts,
duplicate rows and empty tables are handled as documented by the operators in :mod:`vouchgraph.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from vouchgraph.llm.exact_dedup import drop_copies
from vouchgraph.llm.mixing import mix_sources
from vouchgraph.llm.pieces import sample_pieces
from vouchgraph.llm.quality import apply_quality_rules
from vouchgraph.llm.queries import PIECE_MODEL, read_documents
from vouchgraph.llm.rows import checkpoint_rows
from vouchgraph.llm.simhash import drop_near_duplicates
from vouchgraph.llm.vocabularies import read_vocabulary
from vouchgraph.operators.skew import ensure_parallelism
from vouchgraph.sources.scratch import release

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents.

    ``n_chars`` is recomputed for documents that had lines removed.
    """
    valid_df = apply_quality_rules(docs.select(COLUMNS)).filter("kept")
    n_chars = when(col("n_lines_removed") > 0, length("text")).otherwise(col("n_chars"))
    return valid_df.withColumn("n_chars", n_chars).select(COLUMNS)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return drop_copies(docs.select(COLUMNS))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes.

    A document may be sampled zero or more times. Every copy keeps the original ID.
    """
    return mix_sources(docs.select(COLUMNS), size=octet_length("text")).select(COLUMNS)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct segmentations per row (all if fewer exist) and verify they decode."""
    return sample_pieces(docs, read_vocabulary(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing between stages."""
    docs = ensure_parallelism(read_documents(spark, sf_dir))
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        previous_df = docs
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
        release(previous_df)
    return last_stage(spark, docs, sf_dir)
