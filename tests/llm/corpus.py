"""Helpers for building synthetic text and small test corpora."""

from __future__ import annotations

import os
from collections.abc import Hashable, Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha wh ly".split(),
    "de": "ch ei ung zu sch keit ü ß pf ie ver ge".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate a line of random words, so that texts from different seeds share no long n-grams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Return `text` with the words at `positions` replaced by `word`."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(
        dict.fromkeys(
            [*column_names, "_derived", "_row", "_salt", "text_hash", "odd.name"],
            lit("theirs"),
        )
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(
    texts: Iterable[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def find_reference_clusters(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
