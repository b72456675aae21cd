"""Score texts for toxicity with a weighted lexicon, and learn such a lexicon from labels.

Training takes four steps over all labelled texts:

1. Select candidate words and stems that are strongly overrepresented in toxic texts.
2. Match the candidates to find exceptions, the phrases in which they are harmless.
3. Weight the remaining entries by their log odds ratio.
4. Fit the calibration curve that maps match rates to scores.

In steps 2 and 3, each text votes for an entry with the surrounding words as context, and identical
votes are deduplicated. This keeps a heavily duplicated toxic text from adding its ordinary words
to the lexicon.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    log,
    log2,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from outagelens.llm.arrays import rebatch
from outagelens.llm.folding import fold
from outagelens.llm.lexicon import STEM_WILDCARD, ScoreCurve, LexiconMatch, Lexicon
from outagelens.llm.rows import broadcast_if_small, utf8_bytes
from outagelens.llm.totals import broadcast_model
from outagelens.llm.word_model import SLICE_BYTES, split_words
from outagelens.plans.reuse import materialize, temporary_steps

# The learned lexicon is broadcast, so cap the number and length of its entries and exceptions.
MAX_ENTRIES = 50_000
MAX_ENTRY_LENGTH = 60
STEM_LENGTHS = (4, 5, 6)
# An entry needs both a statistically significant and a sufficiently high toxic share.
MIN_LOG_LIKELIHOOD_RATIO = 10.0
MIN_TOXIC_SHARE = 0.5

# Candidates have a lower threshold because their harmless uses haven't been excluded yet.
_MIN_CANDIDATE_SHARE = 0.25
_MIN_EXCEPTION_VOTES = 3
_MIN_STEM_WORDS = 3
# Pseudocount that smooths each toxic share towards the base rate.
_PRIOR_VOTES = 0.25
# Rates are binned on a log scale, and the curve is fitted by a maximum likelihood grid search.
_BINS_PER_DOUBLING = 8
_MIDPOINTS = 2 ** np.arange(-2, 7, 1 / _BINS_PER_DOUBLING)
_STEEPNESSES = (2.0, 4.0, 8.0)
# Rates of a clean and a toxic pseudo-example that anchor the midpoint when the labels don't.
_PRIOR_RATES = (1.0, 4.0)
_ROWS_PER_SLICE = 1 << 16
_VOTES_TYPE = pa.list_(pa.struct([("phrase", pa.string()), ("context", pa.int64())]))

PhraseExtractor = Callable[
    [str, list[LexiconMatch]], Iterator[tuple[str, LexiconMatch]]
]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full ``text``, and its lexicon ``matches``.

    Null or empty texts get the lexicon's background score. Rows are scored independently, without
    a shuffle, so identical texts get identical scores. Existing ``score`` and ``matches`` columns
    are replaced; all others are preserved, including nulls. Empty input yields empty output.
    """
    broadcast_lexicon = broadcast_model(docs.sparkSession, lexicon)
    result_type = pa.struct(
        [("score", pa.float64()), ("matches", pa.list_(pa.string()))]
    )

    @arrow_udf("score double, matches array<string>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_lexicon.value.score(text) for text in _decode_texts(texts)],
            result_type,
        )

    scored = docs.drop("score", "matches").withColumn(
        "score", score_texts(utf8_bytes())
    )
    return scored.withColumns(
        {"score": col("score.score"), "matches": col("score.matches")}
    )


@temporary_steps()
def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_entries: int = MAX_ENTRIES
) -> Lexicon:
    """Learn entries, weights and exceptions from all ``docs`` that have ``labels``.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``toxic``. Null ids and
    labels are ignored, and conflicting labels resolve to toxic. Duplicate texts count once. The
    lexicon is empty unless both classes are present. At most ``max_entries`` entries are kept,
    ranked by evidence with ties broken lexicographically. Other columns are ignored.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(col("toxic") != 0).alias("toxic")).dropna()
    )
    texts = docs.select("doc_id", utf8_bytes().alias("bytes"))
    labelled = texts.join(broadcast_if_small(materialize(doc_labels)), "doc_id")

    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(fold, _decode_texts(texts)), pa.string())

    examples = materialize(
        labelled.select("toxic", normalize_texts("bytes").alias("text"))
    )
    doc_frequencies = materialize(_count_document_frequencies(examples))
    toxic_total, clean_total = doc_frequencies.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return Lexicon({})
    base_rate = toxic_total / (toxic_total + clean_total)

    def collect_top_phrases(
        counts: DataFrame, rank_by: Column, value: Column
    ) -> dict[str, float]:
        short_phrases = counts.where(length("phrase") <= MAX_ENTRY_LENGTH)
        top_phrases = short_phrases.orderBy(rank_by.desc(), "phrase").limit(max_entries)
        return dict(top_phrases.select("phrase", value).collect())

    llr = _log_likelihood_ratio(base_rate)
    toxic_share = _smoothed_toxic_share(base_rate)
    is_significant = (llr >= MIN_LOG_LIKELIHOOD_RATIO) & (toxic_share > base_rate)
    candidate_counts = doc_frequencies.where(
        is_significant & (toxic_share >= _MIN_CANDIDATE_SHARE)
    )
    candidates = collect_top_phrases(candidate_counts, llr, lit(1.0))

    exception_votes = _count_phrase_votes(
        examples, Lexicon(candidates), _extract_exception_candidates
    )
    harmless_phrases = exception_votes.where(
        (col("clean") >= _MIN_EXCEPTION_VOTES) & (toxic_share <= base_rate)
    )
    exceptions = collect_top_phrases(harmless_phrases, col("clean"), lit(0.0))

    entry_votes = _count_phrase_votes(
        examples, Lexicon(candidates, exceptions), _extract_entry_phrases
    )
    accepted_entries = entry_votes.where(
        is_significant & (toxic_share >= MIN_TOXIC_SHARE)
    )
    odds_ratio = toxic_share / (1 - toxic_share) * (1 - base_rate) / base_rate
    weights = collect_top_phrases(accepted_entries, llr, log(odds_ratio))
    base_lexicon = Lexicon(weights)
    used_exceptions = [
        phrase for phrase in exceptions if base_lexicon.hits(fold(phrase))
    ]
    return Lexicon(
        weights,
        used_exceptions,
        _fit_curve(examples, Lexicon(weights, used_exceptions), base_rate),
    )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


def _smoothed_toxic_share(base_rate: float) -> Column:
    return (col("toxic") + _PRIOR_VOTES * base_rate) / (
        expr("toxic + clean") + _PRIOR_VOTES
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log likelihood ratio of a phrase's toxic share against ``base_rate``."""

    def class_term(observed: Column, share: float) -> Column:
        expected = expr("toxic + clean") * share
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    return class_term(col("toxic"), base_rate) + class_term(col("clean"), 1 - base_rate)


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` texts per word, and sum them per stem shared by several words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", SLICE_BYTES, _ROWS_PER_SLICE):
            words, word_ids, text_ids = split_words(batch["text"])
            pairs = np.unique(
                word_ids.astype(np.int64) << 32 | text_ids, return_counts=True
            )[0]
            is_toxic = np.asarray(batch["toxic"])[pairs & 0xFFFFFFFF]
            class_counts = (
                np.bincount(pairs[mask] >> 32, None, len(words))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [words.cast(pa.string()), *class_counts], ["phrase", "toxic", "clean"]
            )

    class_sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    partial_counts = examples.mapInArrow(
        count_partition, "phrase string, toxic long, clean long"
    )
    word_counts = materialize(partial_counts.groupBy("phrase").agg(*class_sums))
    stem_length = explode(lit(list(STEM_LENGTHS))).alias("letters")
    stem = concat(left("phrase", "letters"), lit(STEM_WILDCARD)).alias("phrase")
    stem_counts = (
        word_counts.select("*", stem_length)
        .where("length(phrase) >= letters")
        .groupBy(stem)
        .agg(*class_sums, count("*").alias("words"))
        .where(col("words") >= _MIN_STEM_WORDS)
    )
    return word_counts.union(stem_counts.drop("words"))


def _count_phrase_votes(
    examples: DataFrame, lexicon: Lexicon, extract_phrases: PhraseExtractor
) -> DataFrame:
    """Count distinct ``toxic`` and ``clean`` votes for each ``phrase`` from ``extract_phrases``.

    A text votes once per (phrase, matched word) pair, keyed by the minimum hash of its contexts.
    """
    broadcast_lexicon = broadcast_model(examples.sparkSession, lexicon)

    def get_text_votes(text: str) -> list[tuple[str, int]]:
        context_hashes = defaultdict(list)
        for phrase, hit in extract_phrases(text, broadcast_lexicon.value.hits(text)):
            before, word, after = _get_hit_context(text, hit)
            context_hashes[phrase, word].append(
                xxh64_intdigest(f"{before} {word} {after}".encode()) >> 1
            )
        return [(phrase, min(hashes)) for (phrase, _), hashes in context_hashes.items()]

    @arrow_udf(from_arrow_type(_VOTES_TYPE))
    def extract_votes(texts: pa.Array) -> pa.Array:
        return pa.array([get_text_votes(text.as_py()) for text in texts], _VOTES_TYPE)

    votes = examples.select("toxic", inline(extract_votes("text"))).distinct()
    class_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    return votes.groupBy("phrase").agg(*class_counts)


def _get_hit_context(text: str, hit: LexiconMatch) -> tuple[str, str, str]:
    """Return the previous, matched and next word. Neighbours are empty at the text boundaries."""
    before = text[text.rfind(" ", 0, hit.start) + 1 : hit.start]
    after = text[hit.end + 1 : text.find(" ", hit.end + 1)]
    return before, text[hit.start + 1 : hit.end], after


def _extract_exception_candidates(
    text: str, hits: list[LexiconMatch]
) -> Iterator[tuple[str, LexiconMatch]]:
    """Yield candidate exceptions: each matched word (for stem matches) and its two bigrams."""
    for hit in hits:
        before, word, after = _get_hit_context(text, hit)
        yield from (
            (phrase.strip(), hit)
            for phrase in (word, f"{before} {word}", f"{word} {after}")
        )


def _extract_entry_phrases(
    text: str, hits: list[LexiconMatch]
) -> Iterator[tuple[str, LexiconMatch]]:
    """Yield each hit's entry. Stems only get votes from words that aren't candidates themselves."""
    exact_match_starts = {
        hit.start for hit in hits if not hit.entry.endswith(STEM_WILDCARD)
    }
    for hit in hits:
        if hit.start not in exact_match_starts or not hit.entry.endswith(STEM_WILDCARD):
            yield hit.entry, hit


def _fit_curve(examples: DataFrame, lexicon: Lexicon, base_rate: float) -> ScoreCurve:
    """Fit the maximum likelihood curve on distinct texts, collecting only a histogram of rates."""
    broadcast_lexicon = broadcast_model(examples.sparkSession, lexicon)

    @arrow_udf("double")
    def compute_rates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_lexicon.value.rate(text.as_py())[0] for text in texts],
            pa.float64(),
        )

    binned_rate = F.pow(
        2,
        F.round(log2(compute_rates("text")) * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING,
    )
    distinct_texts = (
        examples.select(binned_rate.alias("rate"), "toxic", xxhash64("text"))
        .fillna(0)
        .distinct()
    )
    histogram = (
        distinct_texts.groupBy("rate")
        .agg(count_if("toxic"), count_if(~col("toxic")))
        .collect()
    )
    rates, toxic_counts, clean_counts = np.array(
        [*sorted(histogram), *zip(_PRIOR_RATES, (0, 1), (1, 0))]
    ).T
    unmatched_count = (toxic_counts + clean_counts)[rates == 0].sum() + _PRIOR_VOTES
    background = float(
        (toxic_counts[rates == 0].sum() + _PRIOR_VOTES * base_rate) / unmatched_count
    )

    def log_likelihood(curve: ScoreCurve) -> float:
        probabilities = np.minimum(curve.chance(rates), 1 - 1e-9)
        return toxic_counts @ np.log(probabilities) + clean_counts @ np.log1p(
            -probabilities
        )

    param_grid = product(_MIDPOINTS.tolist(), _STEEPNESSES)
    return max(
        (ScoreCurve(background, *params) for params in param_grid), key=log_likelihood
    )
