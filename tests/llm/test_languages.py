"""Tests for each language identification signal and for held-out accuracy. All hosts and URLs are fictitious."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from hubtally.llm import languages
from hubtally.llm.languages import (
    corpus_languages,
    fit_language_model,
    identify_languages,
    extract_language_signals,
    score_languages,
)
from tests.llm.corpus import (
    generate_text,
    read_parquet_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LANGUAGES = ("de", "en", "und")
GERMAN = [90.0, 40.0, 0.0]
ENGLISH = [40.0, 90.0, 0.0]
EITHER = [40.0, 40.0, 0.0]


def run_language_id(spark, rows):
    scored_df = make_df(
        spark,
        "name string, address string, claim string, text_evidence array<double>",
        rows,
    )
    scored_df = add_conflicting_columns(
        scored_df.withColumn("has_letters", lit(True)),
        "host",
        "site",
        "votes",
        "language",
    )
    result_df = identify_languages(
        scored_df, LANGUAGES, host=col("address"), declared=col("claim")
    )
    return {
        name: prediction
        for name, *prediction in collect_sorted_rows(
            result_df, "name", "language", "kept", "confidence"
        )
        if name
    }


def test_metadata_determines_language_only_for_ambiguous_text(spark):
    rows = [
        (None, "a.alpha.test", "de", GERMAN),
        (None, "b.beta.test", "en", ENGLISH),
    ] * 100
    rows += [
        (None, "news.beta.test", None, GERMAN),
        (None, "news.alpha.test", None, ENGLISH),
    ] * 20
    cases = {
        "nothing": (None, "xx", EITHER, None),
        "declared": ("lone", "en", EITHER, "en"),
        "suffix": ("example.de", None, EITHER, "de"),
        "domain": ("NEW.beta.test", None, EITHER, "en"),
        "host over domain": ("news.beta.test", None, EITHER, "de"),
        "text over all": ("b.beta.test", "en", GERMAN, "de"),
        "foreign": ("b.beta.test", "en", [-50.0, -50.0, 0.0], None),
    }
    predictions = run_language_id(
        spark, rows + [(name, *case[:3]) for name, case in cases.items()]
    )
    assert {
        name: language if is_accepted else None
        for name, (language, is_accepted, _) in predictions.items()
    } == {name: case[3] for name, case in cases.items()}
    assert predictions["foreign"][0] == "und"


def test_posterior_matches_manual_calculation(spark):
    rows = [("probe", "x.one.test", None, EITHER), (None, "x.one.test", None, GERMAN)]
    rows += [(None, "y.one.test", None, ENGLISH)] * 2 + [
        (None, "two.test", None, ENGLISH)
    ] * 3
    prior = np.array([2.5, 6.5, 1]) / 10
    for votes in ([1, 5, 0], [1, 2, 0], [1, 0, 0]):
        prior = (votes + languages.PSEUDO_VOTES * prior) / (
            sum(votes) + languages.PSEUDO_VOTES
        )
    assert run_language_id(spark, rows)["probe"] == [
        "en",
        False,
        pytest.approx(prior[1] / prior[:2].sum(), abs=1e-3),
    ]


def test_handles_edge_case_texts(spark):
    examples = [
        (generate_text(seed, 200, lang), lang)
        for seed in range(20)
        for lang in ("en", "de")
    ]
    labelled_df = make_df(
        spark,
        "text string, lang string",
        [*examples, (None, "en"), ("text", None), ("text", "")],
    )
    model = fit_language_model(labelled_df, max_examples=15)
    texts = [
        None,
        "",
        "12 + 34",
        "Это совсем другой язык",
        generate_text(99, 100_000, "de"),
        *[generate_text(99, 20).upper()] * 2,
    ]
    result_df = identify_languages(
        score_languages(make_texts_df(spark, texts), model), model.languages
    )
    predictions = [
        row[1:] for row in collect_sorted_rows(result_df, "doc_id", "language", "kept")
    ]
    assert predictions == [
        *[("und", False)] * 4,
        ("de", True),
        ("en", True),
        ("en", True),
    ]


def test_extracts_host_declared_language_and_text_from_pages(spark):
    pages = [
        (
            1,
            "https://example.org:80",
            "<HTML dir=ltr LANG='de-AT'><nav>m</nav><script>a<b</script><p>Wort&amp;<!-- x",
        ),
        (2, "no address", '<meta http-equiv="Content-Language" content="fr">mot'),
        (3, None, None),
    ]
    signals = collect_sorted_rows(
        extract_language_signals(
            make_df(spark, "page_id bigint, url string, html string", pages)
        )
    )
    assert [(*row[1:3], row[3] and row[3].split()) for row in signals] == [
        ("example.org", "de", ["Wort"]),
        (None, "fr", ["mot"]),
        (None, None, None),
    ]


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    tables = {
        name: spark.read.parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "pages")
    }
    tables["documents"] = tables["documents"].withColumn(
        "lang", expr("IF(doc_id % 2 = 0, lang, NULL)")
    )
    rows = corpus_languages(spark, tables).collect()
    predictions = {row.doc_id: row.language for row in rows if row.kept}
    held_out_rows = read_parquet_rows(medium_tables, "documents")[1::2]
    assert (
        np.mean(
            [predictions.get(row["doc_id"]) == row["lang"] for row in held_out_rows]
        )
        > 0.99
    )
    assert (
        np.mean(
            [row.language == row.declared for row in rows if row.page_id is not None]
        )
        > 0.98
    )
    assert len(rows) == sum(df.count() for df in tables.values())
