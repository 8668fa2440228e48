"""Tests for joining per-group lookup tables to corpus rows."""

import pytest

from hubtally.llm import frames
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("limit", "is_shuffled"), [(frames.MAX_BROADCAST_BYTES, False), (10, True)]
)
def test_shuffles_only_when_lookup_exceeds_broadcast_limit(
    spark, settings, monkeypatch, limit, is_shuffled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    sources = ["hot", None, "unlisted"]
    documents_df = add_conflicting_columns(
        make_df(
            spark,
            "doc_id bigint, source string",
            [(n, sources[n % 3]) for n in range(300)],
        ),
        "norm",
    )
    lookup_df = make_df(
        spark, "site string, norm double", [("hot", 1.0), (None, 2.0), ("unused", 3.0)]
    )
    joined_df = frames.join_lookup_by_size(
        documents_df, lookup_df, {"site": documents_df.source}
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(joined_df)) == is_shuffled
    assert collect_sorted_rows(joined_df, "doc_id", "norm", "_salt") == [
        (n, [1.0, 2.0, None][n % 3], "theirs") for n in range(300)
    ]
