"""Tests for byte-pair encoding against a naive implementation and the tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tokenizers

from hubtally.llm.bpe import ID_TYPE, Tokenizer, decode, document_token_digests, encode
from hubtally.llm.merging import MergeTable, merge_words
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    generate_text,
    read_parquet_rows,
    make_texts_df,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Fragments for random texts: contractions, unusual whitespace, accents, special casing, and recent Unicode additions.
TEXT_FRAGMENTS = [
    *"ab sStrevmld'12.,!\n\t\x00\x1c\x85\xa0 ééİΣß中😀",
    "<|endoftext|>",
    "<|",
    "\U00016d63\U00016d67",
    "Ɤ",
]


def reference_bpe_merge(word, merges):
    while candidates := [
        (merges[pair], position)
        for position, pair in enumerate(zip(word, word[1:]))
        if pair in merges
    ]:
        (_, merged), position = min(candidates)
        word = [*word[:position], merged, *word[position + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(
    "leaves_per_step", [1, 64, 1 << 16], ids=["single trees", "both", "forests"]
)
def test_merges_leftmost_lowest_rank_pair_first(seed, leaves_per_step):
    rng = Random(seed)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merges = {pair: (rank, rng.randrange(6)) for rank, pair in enumerate(pairs)}
    words = [
        rng.choices(range(rng.randint(1, 6)), k=length)
        for length in [*range(1, 40), 64, 300] * 9
    ]
    merge_table = MergeTable(
        *np.array([(*pair, merged) for pair, (_, merged) in merges.items()]).T
    )
    symbols, lengths = merge_words(
        np.concatenate(words),
        np.array(list(map(len, words))),
        merge_table,
        leaves_per_step,
    )
    merged = [word.tolist() for word in np.split(symbols, np.cumsum(lengths)[:-1])]
    assert merged == [reference_bpe_merge(word, merges) for word in words]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(name):
    rng = Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(10_000)
    ] + ["a" * 100_001]
    tokenizer = Tokenizer(get_tokenizer_path(name))
    expected = encode_with_reference_tokenizer(texts, name)
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected
    reference_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    assert tokenizer.decode(encoded) == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_lossless_vocabulary_round_trips_exactly(spark):
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "Ünï<|endoftext|>😀",
        generate_text(1, 200_000),
    ]
    tokenizer = Tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    df = add_conflicting_columns(
        make_texts_df(spark, texts), "ids", "N_TOKENS", "decoded"
    )
    result_df = decode(encode(df, tokenizer), tokenizer)
    assert collect_sorted_rows(result_df, "doc_id", "decoded", "`odd.name`") == [
        (doc_id, text or "", "theirs") for doc_id, text in enumerate(texts)
    ]
    assert decode(encode(df.limit(0), tokenizer), tokenizer).count() == 0


def test_digests_match_reference_tokenizer(spark, medium_tables):
    documents = read_parquet_rows(medium_tables, "documents")
    reference_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(np.array(ids, ID_TYPE)).hexdigest(),
            sha256(
                reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            documents, encode_with_reference_tokenizer(row["text"] for row in documents)
        )
    ]
    result_df = document_token_digests(spark, medium_tables)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(get_tokenizer_path()).read_text("utf-8")) | {
        "normalizer": {"type": "NFKC"},
        "pre_tokenizer": None,
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer, pre_tokenizer"):
        Tokenizer(tmp_path / "other.json")
