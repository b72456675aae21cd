"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the document schema. Handling of null, empty, long and duplicate rows and extra columns is
documented on each stage's operator. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from outagelens.llm import exact_dedup, mixing, near_dedup, packing, quality
from outagelens.llm.queries import BPE_FILE, END_ID, read_table, get_tokenizer_path
from outagelens.plans.reuse import release, materialize_with_cleanup


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, downweighting large sources. Repeated documents keep their id."""
    return mixing.mix_sources(docs, numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences; one row per chunk, with its token ids."""
    chunks = packing.pack_documents(docs, get_tokenizer_path(BPE_FILE), END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage.

    A stage's intermediate tables are deleted when it finishes. Its result is deleted once the next
    stage has been materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous is not None:
            release(previous)
        previous = docs
    return docs
