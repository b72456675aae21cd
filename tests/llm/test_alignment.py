import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from outagelens.llm import alignment, bitmaps, queries
from outagelens.llm.alignment import build_pair_index, count_pairs, score_documents
from outagelens.llm.queries import BPE_FILE, PIECES_FILE, get_tokenizer_path
from outagelens.llm.token_groups import TokenizerPair
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
)

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(NON_PRINTABLE_BYTES)
}


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair(get_tokenizer_path(BPE_FILE), get_tokenizer_path(PIECES_FILE))


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECES_FILE)
    )


def reference_groups(text):
    """Return the A and B token IDs of each aligned group, encoding the whole text at once."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])

    def split_groups(ids, token_ends):
        stops = [i + 1 for i, end in enumerate(token_ends) if end in shared_boundaries]
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    return list(
        zip(
            split_groups(a_ids, end_offsets[0]),
            split_groups(b_ids, end_offsets[1]),
            strict=True,
        )
    )


def brute_force_alignment(rows):
    """Compute the expected document scores and token pair counts by brute force."""
    groups_by_doc = [reference_groups(row[1]) for row in rows]
    links_by_doc = []
    for groups in groups_by_doc:
        links_by_doc.append(Counter())
        for a_ids, b_ids in groups:
            for (a, a_count), (b, b_count) in product(
                Counter(a_ids).items(), Counter(b_ids).items()
            ):
                links_by_doc[-1][a, b] += a_count * b_count
    doc_freq = Counter()
    link_totals = Counter()
    max_doc_freq = defaultdict(int)
    for links in links_by_doc:
        doc_freq.update(links.keys())
        link_totals.update(links)
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)

    documents = []
    for row, groups, links in zip(rows, groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(
            n for pair, n in links.items() if doc_freq[pair] == max_doc_freq[pair[0]]
        )
        count_sum = sum(n * doc_freq[pair] for pair, n in links.items())
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        documents.append(
            (
                row[0],
                *token_counts,
                len(groups),
                links.total(),
                n_best,
                count_sum,
                digest,
            )
        )
    pairs = [
        (*pair, n, link_totals[pair], n == max_doc_freq[pair[0]])
        for pair, n in doc_freq.items()
    ]
    return sort_rows(documents), sort_rows(pairs)


def assert_equals_brute_force(index, rows):
    counts = count_pairs(index)
    expected_scores, expected_counts = brute_force_alignment(rows)
    assert sort_rows(score_documents(index, counts).collect()) == expected_scores
    assert sort_rows(counts.collect()) == expected_counts


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    ]
    assert (
        sort_rows(queries.aligned_tokens(spark, sample_dir).collect())
        == brute_force_alignment(rows)[0]
    )


def test_aligns_edge_case_texts_across_many_segments(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "_WORDS_PER_STEP", 50)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "　",
        "\x85",
        "'s",
        "a",
        "é",
        "12",
        ";",
        ".",
    ]
    fragments += [
        " < >",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "\N{GRINNING FACE}",
        "①",
        "\0",
        "the",
        "猫",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    rows = [
        *EDGE_CASE_ROWS,
        (5, "a \N{LOWER ONE EIGHTH BLOCK} b"),
        *enumerate(texts, 10),
    ]
    docs = create_df(spark, rows, clashing=True).withColumnRenamed("kept", "segment")
    assert_equals_brute_force(
        build_pair_index(docs, tokenizers, segment_bytes=5000), rows
    )


def test_aligns_long_texts_and_spans_without_shared_token_boundaries(spark, tokenizers):
    rows = [
        (1, generate_text(1, 140_000)),
        (2, "b" + "a" * 60_000),
        (3, "x" + " " * 5000 + "ha" * 9000),
    ]
    index = build_pair_index(create_df(spark, rows), tokenizers)
    assert_equals_brute_force(index, rows)


def test_scoring_with_counts_from_another_corpus_ignores_unseen_pairs(
    spark, tokenizers
):
    counts = count_pairs(
        build_pair_index(create_df(spark, [(1, "the"), (2, "the")]), tokenizers)
    )
    index = build_pair_index(
        create_df(spark, [(3, "the cat the"), (4, "dog"), (5, None)]), tokenizers
    )
    scores = score_documents(index, counts).select(
        "doc_id", "n_links", "n_best", "count_sum"
    )
    assert sort_rows(scores.collect()) == [(3, 3, 2, 4), (4, 1, 0, 0), (5, 0, 0, 0)]


def test_merged_bitmaps_count_distinct_rows_and_sum_multiplicities():
    rng = np.random.default_rng(0)
    shape = (3, 5, bitmaps.MAX_ROWS)
    partials = rng.integers(1 << 40, size=shape) >> rng.integers(60, size=shape)
    packed = [
        bitmaps.pack_keyed_entries(np.flatnonzero(part), part[part > 0])
        for part in partials
    ]
    merged = np.sort(np.concatenate(packed))
    entries_and_offsets = merged.astype(bitmaps.ENTRY_DTYPE), np.searchsorted(
        merged >> 32, range(6)
    )
    totals = partials.sum(axis=0)
    weights = np.arange(5)
    row_counts, multiplicities = bitmaps.popcounts(*entries_and_offsets)
    assert (row_counts == (totals > 0).sum(axis=1)).all() and (
        multiplicities == totals.sum(axis=1)
    ).all()
    assert (
        bitmaps.weighted_sums(*entries_and_offsets, weights) == weights @ totals
    ).all()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            get_tokenizer_path("word_bpe_49k.json"), get_tokenizer_path(PIECES_FILE)
        )
