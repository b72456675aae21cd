"""Search the archive without a full scan, using a trigram index to prune exports.

An export can only match a search text if its displayed cells contain all of that text's trigrams.
The index also holds unigrams and bigrams, for shorter texts. The candidate exports are then
searched normally, so the result is identical to that of a full scan.

Per-file overhead outweighs the cost of a typical export's rows, so the exports of a busy day are
bucketed into a few folders. The index still tracks each export individually.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    ntile,
    regexp_extract_all,
    xxhash64,
)

from outagelens.functions.text import is_non_empty
from outagelens.jobs.archive import report_dates
from outagelens.operators.drilldown import (
    prepare_archive_records,
    drill_down,
    search_rows,
)
from outagelens.operators.prepare import union_reports
from outagelens.plans.joins import filter_by_keys, filter_by_values
from outagelens.plans.reuse import materialize
from outagelens.reports import ARCHIVE_ROW_KEY, FILTER_COLUMNS
from outagelens.sources.store import Edition, Store

FOLDERS_PER_DAY = 8

_BYTES_PER_STEP = 1 << 20
_CODE_POINT_BITS = 21


def open_search_store(spark: SparkSession, output: str) -> Store:
    """Open the store of searchable ``records``, with their ``export_id``, and the ``trigrams`` index.

    A folder's ``export`` partition value is the lowest export ID that it contains.
    """
    return Store(spark, output, ["report_date"], {"records": ["report_date", "export"]})


def index_archive(raw_permits: DataFrame, raw_trips: DataFrame, output: str) -> Store:
    """Overwrite the report dates in the raw input, committing records and trigrams atomically."""
    store = open_search_store(raw_permits.sparkSession, output)
    update = store.begin()
    export_id = xxhash64("report", "source_file").alias("export_id")
    records = prepare_archive_records(raw_permits, raw_trips).select(
        *ARCHIVE_ROW_KEY,
        *FILTER_COLUMNS,
        "is_live",
        "permit_cells",
        "trip_cells",
        "report_date",
        export_id
    )
    exports = (
        union_reports(raw_permits, raw_trips)
        .select("report_date", export_id)
        .distinct()
    )
    join_condition = expr(
        "report_date <=> day AND export_id BETWEEN export AND last_export"
    )
    bucketed_records = (
        records.join(
            broadcast(materialize(_assign_export_folders(exports))), join_condition
        )
        .drop("day", "last_export")
        .hint("rebalance", "report_date", "export")
        .sortWithinPartitions("report_date", "export", "export_id")
    )
    update.write({"records": bucketed_records}, clustered=True)
    update.write(
        {"trigrams": _build_trigram_index(update.written("records"))}, clustered=True
    )
    update.replace(report_dates(raw_permits, raw_trips))
    return store


def search_archive(edition: Edition, views: DataFrame) -> DataFrame:
    """Return the ``search_rows`` results for the given views from an indexed archive.

    A view without a search text returns all its records, so it reads every export.
    """
    records = edition.read("records")
    has_text = is_non_empty("search_text")
    search_views = views.filter(has_text)
    list_views = views.filter(~has_text)
    candidates = find_candidate_exports(
        edition.read("trigrams"), search_views, keep=["folder"]
    )
    candidate_keys = materialize(
        candidates.selectExpr("export AS export_id", "folder AS export").distinct()
    )
    candidate_records = filter_by_keys(
        filter_by_values(records, candidate_keys, "export"), candidate_keys, "export_id"
    )
    matches = search_rows(drill_down(candidate_records, search_views))
    if list_views.isEmpty():
        return matches
    return matches.unionByName(
        drill_down(records, list_views), allowMissingColumns=True
    )


def find_candidate_exports(
    trigrams: DataFrame, views: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """For each ``view_id``, return every ``export`` that contains all trigrams of its search text.

    ``keep`` can add the export's ``report_date`` and ``folder`` columns to the result.
    """
    text = lower("search_text")
    query_grams = (
        views.select("view_id", length(text).alias("letters"), _explode_trigrams(text))
        .filter("length(gram) = least(letters, 3)")
        .distinct()
        .withColumn("needed", count("*").over(Window.partitionBy("view_id")))
    )
    postings = filter_by_values(trigrams, query_grams, "gram").join(query_grams, "gram")
    match_counts = (
        postings.withColumn("export", explode("exports"))
        .groupBy("view_id", "needed", "report_date", "folder", "export")
        .agg(count_distinct("gram").alias("count"))
    )
    return (
        match_counts.filter("count = needed")
        .select("view_id", "export", *keep)
        .distinct()
    )


def _assign_export_folders(exports: DataFrame) -> DataFrame:
    """Bucket each ``day``'s exports evenly into ID ranges, from ``export`` to ``last_export``."""
    window = Window.partitionBy("report_date").orderBy("export_id")
    return (
        exports.withColumn("range", ntile(FOLDERS_PER_DAY).over(window))
        .groupBy(col("report_date").alias("day"), "range")
        .agg(
            F.min("export_id").alias("export"), F.max("export_id").alias("last_export")
        )
        .drop("range")
    )


def _build_trigram_index(records: DataFrame) -> DataFrame:
    """Build an inverted index from each ``gram`` to the ``exports`` per ``folder`` that contain it.

    The index is sorted so that lookups can skip pages. One row per character would be too much to
    shuffle. Records are clustered by export, so each task deduplicates within a chunk of them. An
    export that spans several chunks is listed once per chunk.
    """

    def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(values).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
            np.int64
        )

    def build_posting_lists(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [text.decode(errors="replace") for text in chunk["text"].to_pylist()]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        exports, export_indices = dictionary_encode(chunk["export_id"].to_numpy())
        export_indices = export_indices.repeat([len(text) for text in texts])[:-2]
        grams = (
            code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
        ) << _CODE_POINT_BITS | code_points[2:]
        for gram_size in (3, 2, 1):
            unique_grams, gram_indices = dictionary_encode(grams)
            pairs = np.sort(
                pa.array(gram_indices * len(exports) + export_indices)
                .unique()
                .to_numpy()
            )
            gram_indices, export_indices = np.divmod(pairs, len(exports))
            offsets = np.searchsorted(gram_indices, np.arange(len(unique_grams) + 1))
            shifted = (
                unique_grams[:, None] >> _CODE_POINT_BITS * np.arange(gram_size)[::-1]
            )
            decoded = (
                (shifted % (1 << _CODE_POINT_BITS))
                .astype("<u4")
                .tobytes()
                .decode("utf-32-le")
            )
            yield pa.record_batch(
                {
                    "report_date": pa.repeat(
                        chunk["report_date"][0], len(unique_grams)
                    ),
                    "folder": pa.repeat(chunk["export"][0], len(unique_grams)),
                    "gram": [
                        decoded[i : i + gram_size]
                        for i in range(0, len(decoded), gram_size)
                    ],
                    "exports": pa.ListArray.from_arrays(
                        offsets, exports[export_indices]
                    ),
                }
            )
            grams = unique_grams[gram_indices] >> _CODE_POINT_BITS

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_STEP
            )
            day_indices = batch["report_date"].dictionary_encode("encode").indices
            is_boundary = np.diff(
                [chunk_ids, day_indices.to_numpy(), batch["export"].to_numpy()]
            ).any(axis=0)
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            ):
                yield from build_posting_lists(batch[start:end])

    # Pad with two trailing newlines so that a trigram starts at every character of the cells.
    text = expr(
        r"binary(lower(concat_ws('\n', permit_cells, trip_cells, '', ''))) AS text"
    )
    texts = records.select("report_date", "export", "export_id", text)
    schema = "report_date date, folder long, gram string, exports array<long>"
    return texts.mapInArrow(index_batches, schema).sortWithinPartitions("gram")


def _explode_trigrams(text: Column) -> Column:
    """Explode a text into one trigram per position, with shorter n-grams for the last two."""
    grams = regexp_extract_all(text, lit("(?s)(?=(.{1,3}))."), 1)
    return explode(grams).alias("gram")
