import math
import random
import re
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outagelens.llm import queries
from outagelens.llm.folding import fold
from outagelens.llm.lexicon import ScoreCurve, Lexicon
from outagelens.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    get_executed_plan,
    generate_text,
    read_parquet_rows,
)

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])

# All insults and obfuscated variants in this file are synthetic test data.
WEIGHTS = {"dolt": 2.0, "nitwit*": 1.0, "pig": 0.5, "utter pig": 3.0}
LEXICON = Lexicon(WEIGHTS, ["guinea pig", "pig iron"], ScoreCurve(background=0.01))


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return queries.toxicity_scores(spark, sample_dir).collect()


def test_held_out_recall_and_false_positive_rate(scores, sample_dir):
    scores_by_id = {row.doc_id: row for row in scores}
    assert len(scores_by_id) == len(read_parquet_rows(sample_dir, "documents"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out_labels = [
        label
        for label in read_parquet_rows(sample_dir, "labels")
        if scores_by_id[label["doc_id"]].held_out
    ]
    clean_preds = [
        scores_by_id[label["doc_id"]].predicted
        for label in held_out_labels
        if not label["toxic"]
    ]
    toxic_preds = [
        scores_by_id[label["doc_id"]].predicted
        for label in held_out_labels
        if label["toxic"]
    ]
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)


def test_held_out_labels_do_not_affect_scores(spark, scores, sample_dir, tmp_path):
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    labels = read_parquet_rows(sample_dir, "labels")
    flipped_labels = [
        label | {"toxic": label["toxic"] ^ (label["doc_id"] in held_out_ids)}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert sort_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect()
    ) == sort_rows(scores)


@pytest.mark.parametrize(
    "disguise",
    [
        "DOLT!",
        "d01t",
        "do|7",
        "ԁоlт",
        "dοIt",
        "ｄｏｌｔ",
        "𝐝𝐨𝐥𝐭",
        "dólt",
        "do\u200blt",
        "(dolt)",
    ],
)
def test_fold_normalizes_obfuscated_terms(disguise):
    assert fold(f"a {disguise}\n") == fold("a dolt")


def test_numbers_and_partial_words_do_not_match():
    assert fold("455, $7! 0|1") == " 455 7 0 1 "
    assert LEXICON.score("pigment, adolt, a guinea-pig and PIG  iron") == (0.01, [])


def test_weights_are_summed_and_normalized_by_length():
    text = "You utter pig, nitwitted d0lt of a guinea pig"
    for padding in (0, 591):
        rate = (3 + 1 + 2) / math.sqrt(1 + (9 + padding) / 200)
        score, matches = LEXICON.score(text + " word" * padding)
        assert score == pytest.approx(0.01 + 0.99 * rate**4 / (1 + rate**4))
        assert matches == ["utter pig", "dolt", "nitwit*"]


def test_automaton_matches_reference_regex_search():
    lexicon = Lexicon(
        dict.fromkeys(["a", "ab*", "b a", "a b ab"], 1.0), ["abc", "c a", "a a b*"]
    )

    def find_spans(phrase, text):
        pattern = f"(?=( {phrase.replace('*', '[a-z]*')}) )"
        return [match.span(1) for match in re.finditer(pattern, text)]

    rng = random.Random(0)
    for _ in range(2000):
        text = fold(" ".join(rng.choices(["a", "b", "c", "ab", "abc", "ba"], k=12)))
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, text)
        ]
        expected = [
            (start, end, entry)
            for entry in lexicon.weights
            for start, end in find_spans(entry, text)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        ]
        assert sorted(lexicon.hits(text)) == sorted(expected)


def test_learns_words_stems_and_exceptions_but_ignores_duplicated_text(spark):
    def add_context(n, phrase):
        return f"{generate_text(n, 30)} {phrase} {generate_text(1000 + n, 30)}"

    toxic_texts = [add_context(n, "p1g" if n % 2 else "Pig") for n in range(40)]
    toxic_texts += [
        add_context(n, f"nitwit{chr(97 + n % 26)}{chr(97 + n // 26)}")
        for n in range(40, 70)
    ]
    toxic_texts += [f"{n} pig and then the quiet zebra went home" for n in range(30)]
    clean_texts = [
        add_context(n, "guinea pig" if n % 30 == 0 else "and then")
        for n in range(100, 700)
    ]
    labels = [(n, n < len(toxic_texts)) for n in range(len(toxic_texts + clean_texts))]
    labels = [(n, int(is_toxic)) for n, is_toxic in labels] + [
        (None, 1),
        (0, 0),
        (200, None),
        (9999, 1),
    ]
    docs = create_df(
        spark,
        [*enumerate(toxic_texts + clean_texts), (None, "zebra"), (300, None)],
        clashing=True,
    )
    lexicon = learn_lexicon(docs, create_df(spark, labels, LABEL_SCHEMA, clashing=True))
    assert "pig" in lexicon.weights and lexicon.exceptions == {"guinea pig"}
    assert (
        lexicon.score("what a pig")[0] > 0.9
        and lexicon.score("such nitwittery")[0] > 0.9
    )
    assert lexicon.score("the quiet zebra went home with a guinea pig")[0] < 0.01


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(4, 0)], [(1, 1), (2, 0)], [(4, 1), (9, 0)]]
)
def test_insufficient_labels_produce_empty_lexicon(spark, labels):
    docs = create_df(spark, [*EDGE_CASE_ROWS, (9, "one more")])
    assert learn_lexicon(docs, create_df(spark, labels, LABEL_SCHEMA)).weights == {}


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark):
    docs = create_df(
        spark, [*EDGE_CASE_ROWS, (9, "word " * 500_000 + "dolt " * 60)], clashing=True
    )
    scored_df = score_toxicity(docs.withColumnRenamed("kept", "Score"), LEXICON)
    assert scored_df.columns == [*docs.drop("kept").columns, "score", "matches"]
    assert "Exchange" not in get_executed_plan(scored_df)
    *edge_case_results, long_doc_result = scored_df.select("score", "matches").collect()
    assert list(map(tuple, edge_case_results)) == [(0.01, [])] * len(EDGE_CASE_ROWS)
    assert long_doc_result.score > 0.9 and long_doc_result.matches == ["dolt"]
