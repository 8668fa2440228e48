"""Extract the main text of web pages with a linear-chain conditional random field over their leaf blocks.

Each block is labelled as before the article, main content, an inset, or after the article. Using three boilerplate
states lets the model learn that a page has one article, so a long reader comment after it isn't taken as main content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hubtally.llm.block_features import extract_block_features
from hubtally.llm.crf import LinearChainCRF, fit_crf
from hubtally.llm.dom import Page
from hubtally.llm.tasks import with_computed_columns, record_batch, broadcast_model

STATES = BEFORE, MAIN, INSET, AFTER = range(4)

# Maximum number of training pages, and of blocks per training page.
MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_BLOCKS = 1_000

_EXAMPLE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "features": pa.list_(pa.list_(pa.string())),
        "states": pa.list_(pa.int32()),
    }
)


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCRF:
    """Fit a CRF on up to `max_pages` pages, sampled by hash, using their `html` and expected `main_text`.

    Pages are skipped if either column is null or the main text doesn't consist of whole blocks. Raises `ValueError` if
    no pages remain.
    """
    valid_pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .withColumn("draw", xxhash64("html", "main_text"))
    )
    examples = valid_pages.mapInArrow(
        _build_training_examples,
        "draw bigint, features array<array<string>>, states array<int>",
    )
    sample = examples.orderBy("draw").limit(max_pages).toArrow()
    if not sample.num_rows:
        raise ValueError("no labelled page has a main text that is made of its blocks")
    return fit_crf(
        sample["features"].to_pylist(), sample["states"].to_pylist(), len(STATES)
    )


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, html_col: str = "html"
) -> DataFrame:
    """Add `text`, the full page's main blocks joined in order with spaces, and `n_chars`, its length in code points.

    Null or empty HTML, or a page with no main blocks, yields an empty string. Rows are processed independently, with no
    deduplication or shuffle. Existing columns with the output names are replaced, and all others pass through.
    """
    model_broadcast = broadcast_model(pages.sparkSession, model)

    def extract_chunk(chunk: list[bytes]) -> tuple:
        parsed_pages = [Page(markup.decode(errors="replace")) for markup in chunk]
        state_paths = model_broadcast.value.decode(
            [extract_block_features(page) for page in parsed_pages]
        )
        texts = [
            " ".join(
                block.text for block, state in zip(page.blocks, path) if state == MAIN
            )
            for page, path in zip(parsed_pages, state_paths)
        ]
        return texts, list(map(len, texts))

    return with_computed_columns(
        pages, html_col, extract_chunk, "text string, n_chars bigint"
    )


def label_blocks(blocks: Sequence[str], main_text: str) -> list[int] | None:
    """Return each block's state, or None if no subsequence of blocks forms `main_text`. Prefer later duplicates."""
    target_text = "".join(f"{word} " for word in main_text.split())
    matches_by_offset: dict[int, tuple[int, ...]] = {0: ()}
    for index, block in enumerate(blocks):
        for offset, matched_indices in list(matches_by_offset.items()):
            if target_text.startswith(f"{block} ", offset):
                matches_by_offset[offset + len(block) + 1] = (*matched_indices, index)
    if (main_indices := matches_by_offset.get(len(target_text))) is None:
        return None
    first = min(main_indices, default=len(blocks))
    last = max(main_indices, default=0)
    return [
        (
            MAIN
            if index in main_indices
            else BEFORE if index < first else INSET if index < last else AFTER
        )
        for index in range(len(blocks))
    ]


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for markup, main_text, sample_key in zip(*batch.columns):
            page = Page(markup.as_py())
            texts = [block.text for block in page.blocks]
            if len(texts) <= MAX_TRAINING_BLOCKS and (
                states := label_blocks(texts, main_text.as_py())
            ):
                yield record_batch(
                    [[sample_key.as_py()], [extract_block_features(page)], [states]],
                    _EXAMPLE_SCHEMA,
                )
