"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Each block is labelled as main text, or as boilerplate before, inside or after it. Separate
boilerplate labels let the CRF learn that an advert interrupts an article, whereas comments end it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from outagelens.llm.arrays import iter_text_chunks
from outagelens.llm.block_features import block_features
from outagelens.llm.crf import LinearChainCRF, decode, fit
from outagelens.llm.html_blocks import Block, Box, parse_leaf_blocks
from outagelens.llm.rows import bounded_sample, utf8_bytes

MAX_TRAINING_PAGES = 1200

_BEFORE, _MAIN, _INSIDE, _AFTER = _LABELS = range(4)
_BLOCK_SEPARATOR = "\n\n"
_BLOCKS_PER_EXAMPLE = 256


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the main blocks of the full ``html``, separated by blank lines.

    Entities are decoded and whitespace within a block is collapsed. Null or empty HTML, or a page
    with no main text, produces an empty string. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, without a shuffle. An existing ``text`` column is replaced,
    and all other columns are preserved. Empty input produces empty output.
    """

    def iter_main_texts(htmls: pa.Array) -> Iterator[str]:
        for chunk in iter_text_chunks(htmls):
            parsed = [_parse_blocks(html) for html in chunk]
            for blocks, labels in zip(
                parsed, decode(model, list(map(block_features, parsed)))
            ):
                yield _BLOCK_SEPARATOR.join(
                    blocks[i].text for i in np.flatnonzero(labels == _MAIN)
                )

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(iter_main_texts(htmls), pa.string())

    return pages.withColumn("text", extract(utf8_bytes("html")))


def train_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCRF:
    """Fit the model on a sample of at most ``max_pages`` pages with ``html`` and ``main_text``.

    A block is labelled as main text if it matches a blank-line-separated paragraph of
    ``main_text``. Long pages are split into several examples that each count toward ``max_pages``,
    which also bounds the number of blocks sampled. Rows with a null in either column are dropped.
    If there are no training examples, the returned model keeps all blocks.
    """

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, main_text in zip(*batch.columns):
                blocks = _parse_blocks(html)
                features = block_features(blocks)
                labels = _label_blocks(blocks, main_text.as_py())
                for start in range(0, len(blocks), _BLOCKS_PER_EXAMPLE):
                    chunk = slice(start, start + _BLOCKS_PER_EXAMPLE)
                    yield pa.record_batch(
                        {"chain": [features[chunk]], "labels": [labels[chunk]]}
                    )

    valid_pages = labelled.select("html", "main_text").dropna()
    sample = (
        bounded_sample(valid_pages, col("html"), max_pages)
        .select(utf8_bytes("html").alias("html"), "main_text")
        .mapInArrow(iter_examples, "chain array<array<string>>, labels array<long>")
        .withColumn("draw", xxhash64("chain", "labels"))
        .orderBy("draw")
        .limit(max_pages)
        .toArrow()
    )
    if not len(sample):
        return _build_keep_all_model()
    return fit(sample["chain"].to_pylist(), sample["labels"].to_pylist(), len(_LABELS))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` from the ``article`` element, or null unless the page has exactly one.

    This provides weak labels when no hand-labelled data is available. A page also gets null if an
    ``id`` inside its article suggests boilerplate, since that could equally be a heading anchor.
    """

    def extract_article_text(html: pa.Scalar) -> str | None:
        if html.as_py().lower().count(b"<article") != 1:
            return None
        blocks = [block for block in _parse_blocks(html) if "article" in block.box.tags]
        boilerplate_boxes = [_find_boilerplate_in_article(block) for block in blocks]
        if any(box and box.name.source.endswith("id") for box in boilerplate_boxes):
            return None
        paragraphs = (
            block.text for block, box in zip(blocks, boilerplate_boxes) if box is None
        )
        return _BLOCK_SEPARATOR.join(paragraphs) or None

    @arrow_udf("string")
    def label(htmls: pa.Array) -> pa.Array:
        return pa.array(map(extract_article_text, htmls), pa.string())

    return pages.withColumn("main_text", label(utf8_bytes("html")))


def _parse_blocks(html: pa.Scalar) -> list[Block]:
    return parse_leaf_blocks(html.as_py().decode(errors="replace"))


def _find_boilerplate_in_article(block: Block) -> Box | None:
    boilerplate = block.box.furniture
    return boilerplate if boilerplate and "article" in boilerplate.parent.tags else None


def _label_blocks(blocks: Sequence[Block], main_text: str) -> np.ndarray:
    paragraphs = {" ".join(part.split()) for part in main_text.split(_BLOCK_SEPARATOR)}
    main_idx = np.flatnonzero([block.text in paragraphs for block in blocks])
    labels = np.full(len(blocks), _BEFORE)
    if len(main_idx):
        labels[main_idx[0] :], labels[main_idx[-1] :], labels[main_idx] = (
            _INSIDE,
            _AFTER,
            _MAIN,
        )
    return labels


def _build_keep_all_model() -> LinearChainCRF:
    weights = np.eye(len(_LABELS))[[_MAIN]]
    return LinearChainCRF({"block": 0}, weights, np.zeros((len(_LABELS), len(_LABELS))))
