"""End-to-end tests that each stage's output feeds the next, using a synthetic corpus with injected defects."""

import zlib

import pytest

import corpus_pipeline
from hubtally.llm.frames import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, run_concurrently

QUOTED_PASSAGE = " ".join(generate_text(0, 150).split()[20:80])
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 150, lang), lang, "site", 1)
    for n, lang in enumerate(["en", "de"] * 30)
]
CLEAN_DOCUMENTS += [
    (60, generate_text(60, 20_000), "en", None, None),
    (61, generate_text(61, 150, "de"), None, "site", None),
]
INVALID_DOCUMENTS_BY_STAGE = {
    "language_id": [
        (100, None),
        (101, ""),
        (102, "12345 " * 20),
        (103, "Это совсем другой язык. " * 5),
    ],
    "quality_rules": [
        (110, generate_text(110, 5)),
        (111, generate_text(111, 150).replace(" ", "### ")),
    ],
    "simhash_near_dedup": [
        (120, generate_text(0, 150)),
        (121, replace_words(generate_text(60, 20_000), 7)),
        (None, generate_text(2, 150)),
    ],
    "substring_dedup": [(130, QUOTED_PASSAGE)],
}
CORPORA = {
    "planted": [
        *CLEAN_DOCUMENTS,
        CLEAN_DOCUMENTS[5],
        (140, f"{generate_text(140, 70)} {QUOTED_PASSAGE}", "de", "site", 1),
        *[
            (*row, None, "site", 1)
            for rows in INVALID_DOCUMENTS_BY_STAGE.values()
            for row in rows
        ],
    ],
    "unlabelled": [
        (1, generate_text(1, 30), None, None, None),
        (None, None, None, None, None),
    ],
    "empty": [],
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpora")

    def run_pipeline(name):
        documents_df = add_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, CORPORA[name]),
            "kept",
            "language",
            "ids",
            "spans",
        )
        documents_df.write.parquet(f"{root}/{name}/documents.parquet")
        corpus_pipeline.run(spark, f"{root}/{name}", f"{root}/{name}/out")
        stage_outputs = {
            stage: spark.read.parquet(f"{root}/{name}/out/{stage}")
            for stage, _ in corpus_pipeline.STAGES
        }
        return stage_outputs | {
            "sequences": corpus_pipeline.load_training_sequences(
                spark, f"{root}/{name}/out"
            )
        }

    yield from run_concurrently(request, run_pipeline)


@pytest.mark.parametrize("name", ["planted"])
def test_each_stage_removes_only_its_invalid_documents(runs, name):
    stage_outputs = runs[name].result()
    remaining_ids = {row[0] for row in CORPORA[name]}
    for stage, invalid_documents in INVALID_DOCUMENTS_BY_STAGE.items():
        remaining_ids -= {doc_id for doc_id, _ in invalid_documents}
        assert tuple(stage_outputs[stage].columns) == DOCUMENT_COLUMNS
        assert {
            doc_id for doc_id, in collect_sorted_rows(stage_outputs[stage], "doc_id")
        } == remaining_ids, stage

    final_rows = collect_sorted_rows(stage_outputs["substring_dedup"])
    assert final_rows[:-2] == CLEAN_DOCUMENTS[:-1]
    assert final_rows[-2:] == [
        (61, CLEAN_DOCUMENTS[-1][1], "de", "site", None),
        (140, generate_text(140, 70), "en", "site", len(generate_text(140, 70))),
    ]
    token_counts = collect_sorted_rows(
        stage_outputs["best_fit_packing"].groupBy("doc_id").sum("length")
    )
    assert token_counts == [
        (row[0], len(ids) + 1)
        for row, ids in zip(
            final_rows, encode_with_reference_tokenizer(row[1] for row in final_rows)
        )
    ]


@pytest.mark.parametrize("name", CORPORA)
def test_sequences_contain_each_piece_at_its_packed_offset(runs, name):
    stage_outputs = runs[name].result()
    token_bytes = dict(
        collect_sorted_rows(stage_outputs["sequences"], "sequence_id", "ids")
    )
    pieces = collect_sorted_rows(
        stage_outputs["best_fit_packing"],
        "sequence_id",
        "offset",
        "length",
        "ids_crc32",
    )
    for sequence_id, offset, length, checksum in pieces:
        assert (
            zlib.crc32(token_bytes[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )
    assert sum(map(len, token_bytes.values())) == 4 * sum(
        length for _, _, length, _ in pieces
    )


@pytest.mark.parametrize(("name", "packed"), [("unlabelled", [(1,)]), ("empty", [])])
def test_pipeline_handles_unlabelled_and_empty_corpora(runs, name, packed):
    assert (
        collect_sorted_rows(runs[name].result()["best_fit_packing"], "doc_id") == packed
    )
