"""Entry points that run the corpus operators on a data directory with production settings.

The directory holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as
``<name>.parquet``. The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from outagelens.llm import (
    alignment,
    exact_dedup,
    extraction,
    lexical_search,
    lm_scoring,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    sharding,
    toxicity,
    warc,
    word_model,
)
from outagelens.llm.lattice import PieceModel
from outagelens.llm.page_layouts import generate_labelled_layouts
from outagelens.llm.rows import bounded_sample, utf8_bytes, row_key
from outagelens.llm.token_groups import TokenizerPair
from outagelens.plans.reuse import materialize, new_scratch_path

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_ID = 1
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
FOLDS, HELD_OUT_FOLD = 7, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT_FOLD = 3, 1
TOXICITY_THRESHOLD = 0.7
TOP_K_DOCUMENTS = 10
MAX_SELF_LABELLED_PAGES = 200
# Pages have no capture timestamp. A fixed default keeps results independent of the system clock.
DEFAULT_CAPTURE_TIME = datetime(2024, 4, 15)

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_page THEN 'revisit' ELSE 'response' END
           AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_page THEN last_page END AS refers_to
FROM payloads
"""

BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS all_terms FROM postings
), impacts AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
        25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * docs // all_terms AS m
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def main_texts(
    spark: SparkSession,
    data_dir: str,
    labelled: DataFrame | None = None,
    max_self_labelled: int = MAX_SELF_LABELLED_PAGES,
) -> DataFrame:
    """Extract the main text of every page.

    The extractor is trained on the ``labelled`` pages (``html``, ``main_text``), which default to
    the output of ``generate_labelled_layouts``, plus any pages that mark up their article in a
    sample of at most ``max_self_labelled``.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    sample = bounded_sample(pages, col("page_id"), max_self_labelled)
    examples = extraction.label_by_markup(sample).select("html", "main_text")
    examples = examples.union(
        (labelled or generate_labelled_layouts(pages)).select(examples.columns)
    )
    model = extraction.train_extractor(materialize(examples))
    extracted = extraction.extract_main_text(pages, model)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), query_vectors, NUM_NEIGHBOURS
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id among its exact duplicates, and the SHA-256 of its text."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select(
        row_key().alias("row_key"), sha2(utf8_bytes(), 256).alias("text_sha256")
    )
    decisions = exact_dedup.find_exact_duplicates(docs).join(
        digests.distinct(), "row_key"
    )
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality set, and its keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.classify_quality(docs, labels).drop("row_key")


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read back and return the record metadata."""
    output_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir, captured_at)
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 24 shuffled shards of equal row counts, and return their locations."""
    docs = read_table(spark, data_dir, "documents")
    written = sharding.write_shards(
        docs, output or new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    return written.select(
        "doc_id",
        (length(utf8_bytes()).cast("long") + 8).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Two documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    groups = near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keep_id AS component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's location in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(BPE_FILE, tokenizer_dir), END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with a subword lattice model and a Laplace-smoothed word baseline (log10).

    Both models are trained on six of seven folds, so the held-out fold shows how well they
    generalize. Rows with a null id are held out.
    """
    held_out = _is_held_out(FOLDS, HELD_OUT_FOLD)
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    word_counts = word_model.count_words(docs.filter("NOT held_out"))
    vocabulary = PieceModel.from_file(get_tokenizer_path(PIECES_FILE, tokenizer_dir))
    scored = lm_scoring.add_lattice_scores(
        docs, lm_scoring.adapt_model(vocabulary, word_counts)
    )
    return word_model.score_with_laplace_smoothing(scored, word_counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the two tokenizations of each document and score how common its aligned pairs are."""
    tokenizer_paths = (
        get_tokenizer_path(name, tokenizer_dir) for name in (BPE_FILE, PIECES_FILE)
    )
    index = alignment.build_pair_index(
        read_table(spark, data_dir, "documents"), TokenizerPair(*tokenizer_paths)
    )
    return alignment.score_documents(index, alignment.count_pairs(index))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top ten documents for each benchmark item to detect benchmark contamination."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(
        index, read_table(spark, data_dir, "benchmark"), TOP_K_DOCUMENTS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels of two of three folds.

    Rows with a null id are held out.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT_FOLD)
    scored = toxicity.score_toxicity(
        docs, toxicity.learn_lexicon(docs, labels.filter(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "matches")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(fold == held_out_fold, lit(True)).alias("held_out")
