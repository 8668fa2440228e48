"""Encode text to token ids and decode it back using a byte-level BPE vocabulary.

Output matches the `tokenizers` library for the same JSON file, without adding special tokens, truncation or padding.
Merges are applied in this package (see `merging`), once per distinct word in each chunk of texts.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from hubtally.llm.arrays import lengths_to_offsets, to_list_array
from hubtally.llm.merging import MergeTable, merge_words
from hubtally.llm.tasks import with_computed_columns, broadcast_model
from hubtally.sources.warehouse import Source, read_table

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Token ids are packed into a binary column, in the format that training jobs read.
ID_TYPE = np.dtype("<u4")

# The two supported pre-tokenization patterns for splitting text into words.
SPACE_KEEPING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Larger chunks contain more duplicate words, so fewer words need merging overall.
_ENCODING_CHUNK_BYTES = 4 << 20

_NON_LATIN_PATTERN = re.compile(r"[^\x00-˿]")
_ASCII_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_WHITESPACE_LEAD_BYTES = {
    chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_MASK = bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file. Other tokenizer types are rejected."""

    def __init__(self, path: str | None = None) -> None:
        spec_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        spec = json.loads(spec_json)
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()

        self._splitter = _PreTokenizer(
            spec, tokenizers.Tokenizer.from_str(spec_json), alphabet
        )
        self._added_ids = {
            token.encode(): np.array(id_, ID_TYPE).tobytes()
            for token, id_ in added_tokens.items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merge_pairs
        ]
        self._merges = MergeTable(*np.array(merge_rules, np.int64).reshape(-1, 3).T)

        # Without a decoder, tokens are emitted as they appear in the vocabulary, separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = self._splitter.to_bytes if spec["decoder"] else str.encode
        id_to_bytes = {id_: to_bytes(token) for token, id_ in vocabulary.items()}
        id_to_bytes |= {id_: token.encode() for token, id_ in added_tokens.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each text."""
        # Each split alternates between ordinary text and added tokens.
        split_texts = [self._added.split(text) for text in texts]
        ordinary_ids = iter(
            self._encode_ordinary(
                [part for parts in split_texts for part in parts[::2]]
            )
        )
        return [
            b"".join(
                self._added_ids[part] if index % 2 else next(ordinary_ids)
                for index, part in enumerate(parts)
            )
            for parts in split_texts
        ]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Decode each id sequence to text. Out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        in_vocab = ids < len(self._spellings)
        counts = np.diff(
            lengths_to_offsets(in_vocab)[
                lengths_to_offsets([len(seq) // ID_TYPE.itemsize for seq in encoded])
            ]
        )
        tokens = to_list_array(self._spellings.take(ids[in_vocab]), counts)
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_ordinary(self, texts: list[bytes]) -> list[bytes]:
        fragments, counts = _split_fragments(
            [self._splitter.normalise(text) for text in texts]
        )
        dict_array = fragments.dictionary_encode()
        encoded = self._encode_fragments(dict_array.dictionary.to_pylist()).take(
            dict_array.indices
        )
        return pc.binary_join(
            to_list_array(encoded, counts), pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        words, counts = self._splitter.split(fragments)
        lengths = pc.binary_length(pa.array(words, pa.large_string())).to_numpy()
        word_bytes = np.frombuffer("".join(words).encode(), np.uint8)
        symbols = self._inner_ids[word_bytes]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_ids[word_bytes[last_indices]]
        ids, lengths = merge_words(symbols, lengths, self._merges)
        offsets = (
            lengths_to_offsets(lengths)[lengths_to_offsets(counts)] * ID_TYPE.itemsize
        )
        return _array_from_buffers(ids.astype(ID_TYPE), offsets, pa.large_binary())


def encode(df: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add `ids`, the full text's token ids as little-endian unsigned 32-bit integers, and `n_tokens`.

    Null text is treated as empty and has no tokens. Rows are encoded independently, with no deduplication or shuffle.
    Existing columns with the output names are replaced, and all others pass through.
    """
    tokenizer_broadcast = broadcast_model(df.sparkSession, tokenizer)

    def encode_chunk(texts: list[bytes]) -> tuple:
        encoded = tokenizer_broadcast.value.encode(texts)
        return encoded, [len(ids) // ID_TYPE.itemsize for ids in encoded]

    return with_computed_columns(
        df, text_col, encode_chunk, "ids binary, n_tokens bigint", _ENCODING_CHUNK_BYTES
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded`, the decoded text including special tokens. Null ids decode to an empty string."""
    tokenizer_broadcast = broadcast_model(df.sparkSession, tokenizer)
    return with_computed_columns(
        df,
        ids_col,
        lambda chunk: [tokenizer_broadcast.value.decode(chunk)],
        "decoded string",
    )


def document_token_digests(
    spark: SparkSession, source: Source, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer(vocabulary)
    documents = read_table(spark, source, "documents", as_stored=True).select(
        "doc_id", "text"
    )
    return decode(encode(documents, tokenizer), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


class _PreTokenizer:
    """Normalises text and splits it into words.

    Python's string functions are several times faster than the `tokenizers` normaliser and pre-tokenizer, which track
    offsets. The two may use different Unicode versions, so text that could be affected falls back to the library.
    """

    def __init__(
        self, spec: dict, hf_tokenizer: tokenizers.Tokenizer, alphabet: str
    ) -> None:
        normalizer_types = [
            step["type"]
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(_word_pattern(spec))
        self._lowers = "Lowercase" in normalizer_types
        self._squeezes = (
            "Replace" in normalizer_types
            and self._pattern.pattern == SPACE_KEEPING_PATTERN
        )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._byte_of_letter = {ord(char): byte for byte, char in enumerate(alphabet)}

    def normalise(self, raw: bytes) -> bytes:
        text = raw.decode(errors="replace")
        if self._normalizer is None:
            return text.encode()
        if (
            self._squeezes
            or not unicodedata.is_normalized("NFC", text)
            or _has_unassigned_code_points(text)
        ):
            return self._normalizer.normalize_str(text).encode()
        # The library lowercases one character at a time, so a capital sigma never becomes a final sigma.
        return (text.replace("Σ", "σ").lower() if self._lowers else text).encode()

    def split(self, fragments: list[str]) -> tuple[list[str], list[int]]:
        """Return a flat list of words and the word count of each fragment."""
        find_words = (
            self._find_carefully
            if _has_unassigned_code_points("".join(fragments))
            else self._pattern.findall
        )
        words, counts = [], []
        for fragment_words in map(find_words, fragments):
            words += fragment_words
            counts.append(len(fragment_words))
        return words, counts

    def to_bytes(self, token: str) -> bytes:
        return token.translate(self._byte_of_letter).encode("latin-1")

    def _find_carefully(self, fragment: str) -> list[str]:
        if not _has_unassigned_code_points(fragment):
            return self._pattern.findall(fragment)
        return [
            self.to_bytes(word).decode()
            for word, _ in self._pre_tokenizer.pre_tokenize_str(fragment)
        ]


def _split_fragments(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries common to both patterns. Return the fragments and the fragment count per text."""
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    is_letter, is_non_space = (
        np.frombuffer(joined.translate(table), bool)
        for table in (_ASCII_LETTERS, _NON_WHITESPACE_MASK)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _array_from_buffers(data, offsets, pa.large_string()), np.diff(
        np.searchsorted(offsets, text_offsets)
    )


def _array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _has_unassigned_code_points(text: str) -> bool:
    return not text.isascii() and "Cn" in map(
        unicodedata.category, set(_NON_LATIN_PATTERN.findall(text))
    )


def _byte_alphabet() -> str:
    """Return the byte-to-character table. Visible Latin-1 bytes map to themselves, and the rest to U+0100 onwards."""
    non_printing = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + non_printing.index(byte) if byte in non_printing else byte)
        for byte in range(256)
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _word_pattern(spec: dict) -> str | None:
    match _get_component_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return SPACE_KEEPING_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    return None


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    allowed_steps = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": normalizers
        == [step for step in allowed_steps if step in normalizers],
        "pre_tokenizer": _word_pattern(spec)
        in (SPACE_KEEPING_PATTERN, SPACE_DROPPING_PATTERN),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"this tokenizer file has unsupported settings in: {', '.join(unsupported)}"
        )
