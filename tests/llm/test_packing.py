import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from outagelens.llm import bm25, placement, queries, retrieval, waves
from outagelens.llm.arrays import serialize_arrays, deserialize_arrays
from outagelens.llm.bm25 import CorpusStatistics, QueryBatch, ShardIndex
from outagelens.llm.packing import assemble_sequences, pack_documents
from outagelens.llm.queries import BPE_FILE, get_tokenizer_path
from outagelens.llm.token_ids import TokenEncoder
from outagelens.plans.reuse import get_materialized_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
)


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text, name=BPE_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(pieces, group_col, offset_col):
    """Group pieces in offset order, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def test_packs_each_token_once_into_full_sequences(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc in read_parquet_rows(sample_dir, "documents"):
        ids, doc_pieces = (
            np.array([*reference_token_ids(doc["text"]), 1], "<u4"),
            pieces_by_doc[doc["doc_id"]],
        )
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    lengths = sorted(sum(piece.length for piece in sequence) for sequence in sequences)
    assert lengths[0] <= 2048 and set(lengths[1:]) == {2048}


@pytest.mark.parametrize("name", [BPE_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_edge_cases(name):
    parts = [
        " ",
        " ",
        "\n",
        "\xa0",
        "　",
        "\x85",
        "\x1f",
        "'s",
        "'",
        "a",
        "é",
        "12",
        "<",
        ">",
    ]
    parts += [" < >", "<|endoftext|>", "\N{GRINNING FACE}", "\N{EN DASH}", "\0", "the"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    encoder = TokenEncoder(get_tokenizer_path(name))
    for batch in (texts, [""], [" "], ["a" * 50_000, " " * 1_200_000 + "b"]):
        ids, offsets = encoder.encode(pa.array(batch).cast(pa.binary()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [reference_token_ids(text, name) for text in batch]


def reference_bm25_scores(texts):
    """Compute pairwise BM25 scores without hashing, using each text's distinct words as a query."""
    bags = [Counter(text.split()) for text in texts]
    avg_length = sum(bag.total() for bag in bags) / len(bags)
    inverted_index = defaultdict(list)
    for row, bag in enumerate(bags):
        for word, tf in bag.items():
            inverted_index[word].append(
                (row, tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * bag.total() / avg_length)))
            )
    scores = np.zeros((len(texts), len(texts)))
    for rows, weights in (zip(*postings) for postings in inverted_index.values()):
        idf = math.log(1 + (len(bags) - len(rows) + 0.5) / (len(rows) + 0.5))
        scores[np.ix_(rows, rows)] += idf * np.array(weights)
    return scores


def assert_best_unused_text_selected(texts, pieces, sequence_length):
    """Assert that each seed is followed by its highest-scoring unused texts.

    Sequences are replayed in order until the remaining distinct texts cannot fill one.
    """
    scores, (unique_texts, text_ids) = reference_bm25_scores(texts), np.unique(
        texts, return_inverse=True
    )
    token_counts, remaining = np.zeros((2, len(unique_texts)), int)
    for piece in pieces:
        token_counts[text_ids[piece.doc_id]] = piece.doc_tokens
        remaining[text_ids[piece.doc_id]] += piece.length
    for _, sequence in sorted(
        group_contiguous_pieces(pieces, "sequence_id", "offset").items()
    ):
        if ((remaining - 1) % token_counts + 1)[remaining > 0].sum() < sequence_length:
            break
        doc_ids = [piece.doc_id for piece in sequence]
        assert len(set(text_ids[doc_ids])) == len(doc_ids)
        unselected_mask = (remaining[text_ids] > 0) & ~np.isin(
            text_ids, text_ids[doc_ids]
        )
        max_unselected_score = scores[doc_ids[0], unselected_mask].max(initial=0)
        assert (
            np.diff([*scores[doc_ids[0], doc_ids[1:]], max_unselected_score]) < 1e-4
        ).all()
        remaining[text_ids[doc_ids]] -= [piece.length for piece in sequence]


def test_shard_scores_match_reference_bm25_with_global_statistics():
    texts = [generate_text(i, 5 + i, vocabulary=1500) for i in range(300)]
    full_index = ShardIndex.of(pa.array(texts))
    corpus_stats = CorpusStatistics(
        300, full_index.texts["words"].mean(), full_index.lengths.astype(int)
    )
    partial_indexes = [
        ShardIndex.of(pa.array(batch)) for batch in (texts[:50], [""], texts[50:290])
    ]
    mask = np.arange(290) % 7 > 0
    shard = ShardIndex.merged(partial_indexes).only(np.insert(mask, 50, False))
    actual = np.concatenate(
        list(shard.search(QueryBatch(full_index.queries()), corpus_stats))
    )
    assert np.allclose(
        actual, reference_bm25_scores(texts)[:, :290][:, mask], rtol=1e-5, atol=1e-5
    )


def test_posting_lists_of_any_length_add_only_their_own_postings():
    texts = [" ".join(f"w{word}" for word in range(i)) for i in range(50)]
    texts += [f"other{i}" for i in range(750)]
    shard = ShardIndex.of(pa.array(texts))
    corpus_stats = CorpusStatistics(
        800, shard.texts["words"].mean(), shard.lengths.astype(int)
    )
    query_batch = QueryBatch(shard.queries())
    actual = np.concatenate(list(shard.search(query_batch, corpus_stats)))
    assert np.allclose(actual, reference_bm25_scores(texts), rtol=1e-5, atol=1e-5)
    assert not np.concatenate(
        list(ShardIndex.of(pa.array([""])).search(query_batch, corpus_stats))
    ).any()


def test_top_k_is_not_recomputed_per_shard(tmp_path, monkeypatch):
    texts = [generate_text(i, i % 40, vocabulary=1500) for i in range(1200)]
    full_index = ShardIndex.of(pa.array(texts))
    text_ids = np.arange(1200)
    random_keys = np.random.default_rng(0).permutation(text_ids)
    full_index.texts["number"], full_index.texts["draw"] = text_ids, random_keys
    tables = {
        "shards": {
            "index": [
                serialize_arrays(*full_index.only(text_ids // 10 == shard))
                for shard in range(120)
            ]
        },
        "holders": {
            "term": full_index.terms.view(np.int64),
            "holders": full_index.lengths.astype(int),
        },
    }
    for name, columns in tables.items():
        pq.write_to_dataset(pa.table(columns), tmp_path / name / "pool=0")
    seeds = pa.record_batch(
        {"number": text_ids, "draw": random_keys, "terms": full_index.queries()}
    )[:100]
    pool = {
        "pool": 0,
        "documents": 1200,
        "mean_words": full_index.texts["words"].mean(),
        "reach": 32,
    }
    monkeypatch.setattr(
        np, "argpartition", argpartition_spy := Mock(wraps=np.argpartition)
    )
    result = retrieval._search_pool(
        seeds, pool, *((tmp_path / name).as_uri() for name in tables)
    )

    candidates, _, _, matches = deserialize_arrays(result)
    ranked_ids = candidates["number"][matches]
    scores = reference_bm25_scores(texts)[:100]
    assert np.allclose(
        np.take_along_axis(scores, ranked_ids, 1), -np.sort(-scores)[:, :32], atol=1e-4
    )
    # Seed 40 is empty, so its matches are ranked only by the random tie-breaker.
    assert (
        ranked_ids[40].tolist()
        == np.argsort(-(random_keys ^ random_keys[40]))[:32].tolist()
    )
    assert argpartition_spy.call_count <= 15


def generate_multilingual_text(seed):
    """Generate synthetic text with frequent words from one of five vocabularies and shared rare words."""
    rng = random.Random(seed)
    frequent_words = [
        f"{'abcde'[seed % 5]}{rng.randrange(60)}" for _ in range(seed % 41)
    ]
    return " ".join(
        [*frequent_words, *(f"rare{rng.randrange(900)}" for _ in range(seed % 4))]
    )


def test_frequent_terms_of_each_language_skip_per_posting_accumulation(
    spark, tmp_path, monkeypatch
):
    texts = [generate_multilingual_text(i) for i in range(1600)]
    text_ids = np.arange(1600)
    full_index = ShardIndex.of(pa.array(texts))
    full_index.texts["number"], full_index.texts["draw"], full_index.texts["left"] = (
        text_ids,
        text_ids,
        1,
    )
    shard = spark.createDataFrame(pa.table({"index": [serialize_arrays(*full_index)]}))
    shard = shard.selectExpr("*", "0L AS pool", "0D AS share", "'' AS changes")
    shards = retrieval.compact_shards(shard, wave=0)
    doc_freqs = pa.table(
        {
            "term": full_index.terms.view(np.int64),
            "holders": full_index.lengths.astype(int),
        }
    )
    pq.write_to_dataset(doc_freqs, tmp_path / "pool=0")
    seeds = pa.record_batch(
        {"number": text_ids, "draw": text_ids, "terms": full_index.queries()}
    )[::-1]
    pool = {
        "pool": 0,
        "documents": 1600,
        "mean_words": full_index.texts["words"].mean(),
        "reach": 400,
    }
    posting_counts = []
    original_add_to = bm25._WeightedPostingLists.add_to

    def add_to_spy(posting_lists, sums, terms, offsets):
        posting_counts.append(
            posting_lists.lines[terms].sum() * posting_lists.rows.shape[1]
        )
        original_add_to(posting_lists, sums, terms, offsets)

    monkeypatch.setattr(bm25._WeightedPostingLists, "add_to", add_to_spy)
    result = retrieval._search_pool(
        seeds, pool, get_materialized_path(shards), tmp_path.as_uri()
    )

    candidates, _, _, matches = deserialize_arrays(result)
    ranked_ids = candidates["number"][matches]
    scores = reference_bm25_scores(texts)[::-1]
    assert np.allclose(
        np.take_along_axis(scores, ranked_ids, 1), -np.sort(-scores)[:, :400], atol=1e-4
    )
    assert sum(posting_counts) < (full_index.lengths.astype(int) ** 2).sum() / 10


@pytest.mark.parametrize(
    "text",
    [
        lambda n: generate_multilingual_text(n)
        + " "
        + (generate_multilingual_text(n + 1) if n % 9 == 0 else ""),
        lambda n: generate_text(n, n % 60, vocabulary=1500),
        lambda n: "the same words",
        lambda n: "",
    ],
    ids=["mixed languages", "one language", "equal", "empty"],
)
def test_grouped_queries_match_reference_bm25_across_groups(text):
    texts = [text(i) for i in range(1100)]
    full_index = ShardIndex.of(pa.array(texts))
    full_index.texts["number"] = np.arange(1100)
    corpus_stats = CorpusStatistics(
        1100, full_index.texts["words"].mean(), full_index.lengths.astype(int)
    )
    query_batch = QueryBatch(full_index.queries())
    expected = reference_bm25_scores(texts)[query_batch.sort_into_groups()]
    halves = [
        full_index.only(full_index.texts["number"] % 2 == half).grouped()
        for half in range(2)
    ]
    for shard in (
        full_index.grouped(),
        ShardIndex.merged(halves),
        ShardIndex.merged(halves).grouped(),
    ):
        actual = np.concatenate(list(shard.search(query_batch, corpus_stats)))
        assert np.allclose(
            actual[:, np.argsort(shard.texts["number"])], expected, atol=1e-4
        )


def test_packing_groups_related_documents_and_separates_duplicates(spark):
    rows = [
        (n, generate_text(n, 25, vocabulary=60, prefix="abcde"[n % 5]))
        for n in range(300)
    ]
    docs = create_df(spark, rows + rows[:40])
    packing_args = (get_tokenizer_path(BPE_FILE), 1, 256, 10_000)
    pieces = pack_documents(docs, *packing_args).collect()
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    assert (
        np.mean(
            [
                len({piece.doc_id % 5 for piece in sequence}) == 1
                for sequence in sequences
            ]
        )
        > 0.7
    )
    assert (
        np.mean(
            [
                len({piece.doc_id for piece in sequence}) == len(sequence)
                for sequence in sequences
            ]
        )
        > 0.95
    )
    assert sort_rows(
        pack_documents(docs.repartition(5), *packing_args).collect()
    ) == sort_rows(pieces)


def test_selects_best_unused_matches_across_shards_and_waves(spark, monkeypatch):
    def generate_topic_text(seed):
        return " ".join(
            [
                generate_text(seed, 10),
                generate_text(seed, 30, 12, prefix=f"t{seed % 500}x"),
            ]
        )

    monkeypatch.setattr(retrieval, "_SHARD_POSTINGS", 2000)
    for name, value in {
        "_MATCHES_PER_WAVE": 4000,
        "_FIRST_DEPTH": 4,
        "_MIN_SEEDS": 500,
    }.items():
        monkeypatch.setattr(waves, name, value)
    texts = [
        generate_topic_text(n) if n < 2000 else "the same text again"
        for n in range(3000)
    ]
    docs = create_df(spark, enumerate(texts))
    pieces = pack_documents(
        docs, get_tokenizer_path(BPE_FILE), 1, 2048, 20_000
    ).collect()
    assert len(group_contiguous_pieces(pieces, "doc_id", "start")) == 3000
    assert_best_unused_text_selected(texts, pieces, 2048)


def test_pools_are_packed_independently(spark):
    rows = [
        (n, generate_text(n % 200, 5 + n % 40), ["a", "b", None][n % 3])
        for n in range(900)
    ]
    docs = create_df(spark, rows)
    pieces = pack_documents(
        docs, get_tokenizer_path(BPE_FILE), 1, 128, pool=col("source")
    )
    pieces = pieces.withColumns(
        {"pool": col("doc_id") % 3, "doc_id": expr("doc_id div 3")}
    )
    sequences = group_contiguous_pieces(pieces.collect(), "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        sum(
            sum(piece.length for piece in sequence) < 128
            for sequence in sequences.values()
        )
        <= 3
    )
    for pool in range(3):
        pool_pieces = [
            piece
            for sequence in sequences.values()
            if sequence[0].pool == pool
            for piece in sequence
        ]
        assert {piece.pool for piece in pool_pieces} == {pool}
        assert_best_unused_text_selected(
            [row[1] for row in rows[pool::3]], pool_pieces, 128
        )


def test_seed_is_followed_by_best_match_across_shards(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "_SHARD_POSTINGS", 50)
    # Each text has 8 tokens, so two fill a sequence. Apart from the words common to all texts,
    # paired texts share two words and unpaired texts at most one.
    words = [
        word[1:] for word in sorted(tokenizer(BPE_FILE).get_vocab()) if word[0] == "Ġ"
    ]
    words = [
        word for word in words if word.isascii() and word.isalpha() and word.islower()
    ]
    words = [word for word in words[:1000] if len(reference_token_ids(f" {word}")) == 1]

    def build_text(n):
        word_indices = [
            n // 2,
            100 + n // 2,
            200 + n % 60,
            300 + (n + 1) // 2 % 60,
            400,
            401,
            402,
        ]
        return "".join(f" {words[i]}" for i in word_indices)

    docs = create_df(
        spark, [(n, build_text(n)) for n in sorted(range(120), key=lambda n: n % 2)]
    )
    pieces = pack_documents(docs, get_tokenizer_path(BPE_FILE), 1, 16, 300).collect()
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    actual = sorted(
        sorted(piece.doc_id for piece in sequence) for sequence in sequences
    )
    assert actual == [[n, n + 1] for n in range(0, 120, 2)]


@pytest.mark.parametrize("case", range(40))
def test_seeds_with_shared_candidates_fill_sequences_across_waves(monkeypatch, case):
    monkeypatch.setattr(placement, "_SPANS_PER_WAVE", 16)
    rng = np.random.default_rng(case)
    token_counts = rng.geometric(0.05, 1 + case)
    copy_counts = rng.geometric(0.2, 1 + case)
    packer = placement.SequencePacker(token_counts, token_counts * copy_counts, 32, 64)
    spans = []
    while packer.is_full or not spans and not packer.short:
        packer = placement.SequencePacker(
            token_counts, packer.left, 32, packer.position
        )
        for seed in range(len(token_counts)):
            packer.fill(seed, np.arange(len(token_counts)))
        spans += packer.spans

    packed_tokens, position = Counter(), 64
    for text_id, copy_number, start, length, span_position, _ in spans:
        assert (start, span_position) == (
            packed_tokens[text_id, copy_number],
            position,
        ) and 1 <= copy_number <= copy_counts[text_id]
        packed_tokens[text_id, copy_number] += length
        position += length
    assert all(
        length <= token_counts[text_id]
        for (text_id, _), length in packed_tokens.items()
    )
    assert (
        position % 32 == 0
        and packed_tokens.total() + packer.left.sum() == token_counts @ copy_counts
    )


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    rows = [*EDGE_CASE_ROWS, (9, generate_text(9, 100_000))]
    pieces = pack_documents(
        create_df(spark, rows, clashing=True), get_tokenizer_path(BPE_FILE), 50256
    )
    sequences = sorted(assemble_sequences(pieces, pad_id=60_000).collect())
    assert {len(sequence.ids) for sequence in sequences} == {4 * 2048}
    token_stream = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    )
    *documents, padding = np.split(
        token_stream, np.flatnonzero(token_stream == 50256) + 1
    )
    assert sorted(ids[:-1].tolist() for ids in documents) == sorted(
        reference_token_ids(r[1]) for r in rows
    )
    assert padding.tolist() == [60_000] * (2048 - sequences[-1].tokens)


def test_compacted_shards_are_written_in_small_row_groups(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "_SHARD_POSTINGS", 1)
    index = ShardIndex.of(pa.array([" ".join(map(str, range(200_000)))]))
    index.texts["left"] = 1
    shard = spark.createDataFrame(
        pa.table({"index": [serialize_arrays(*index)]})
    ).coalesce(1)
    shards = shard.selectExpr(
        "*",
        "explode(sequence(1, 24)) AS shard",
        "0L AS pool",
        "0D AS share",
        "'' AS changes",
    )
    (file,) = retrieval.compact_shards(shards, wave=0).inputFiles()
    metadata = pq.read_metadata(file)
    row_group_sizes = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) == 24 and max(row_group_sizes) <= 6
