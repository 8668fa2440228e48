"""Similarity self-join that finds all text pairs within edit distance 2 without comparing unrelated texts.

Two such texts can always be aligned so that the first edit directly follows their common prefix and the
last directly precedes their common suffix. Edits therefore only need to be considered at *branch points*:
positions where a text diverges from another in a prefix or suffix trie. A text typically has few branch points,
regardless of its length. Its signatures are built by masking up to two characters at those points, and texts
that share a signature are within two edits by construction, so the join produces no false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    posexplode,
    reverse,
    when,
)

from hubtally.operators.joins import lookup
from hubtally.operators.skew import get_shuffle_partitions
from hubtally.sources.scratch import materialise

MAX_EDITS = 2

_BLOCK = 128


def find_edit_distance_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return pairs of rows whose texts are at edit distance 1 or 2. Values in `text_col` must be distinct.

    The result has the `distance` and each input column twice: `<name>_a` from the row whose text sorts
    first and `<name>_b` from the other.
    """
    indexed_df = materialise(df.withColumn("_id", monotonically_increasing_id()))
    texts = indexed_df.select("_id", col(text_col).alias("text"))
    texts = texts.repartition(get_shuffle_partitions(df.sparkSession), "_id")
    # Force a sort-merge join: Spark estimates an exploded table's size from its input and might broadcast it.
    signatures = _gap_signatures(
        texts.join(_find_branch_points(texts).hint("merge"), "_id")
    ).hint("merge")
    left, right = (
        signatures.toDF(f"_id_{side}", "signature", f"first_{side}", f"second_{side}")
        for side in "ab"
    )
    # Each pair of aligned gaps costs as many edits as the wider gap's length. The minimum cost over shared
    # signatures is therefore the edit distance, and computing it doesn't depend on text length.
    edit_cost = greatest("first_a", "first_b") + greatest("second_a", "second_b")
    matches = left.join(right, "signature").filter("_id_a <> _id_b")
    pairs = matches.groupBy("_id_a", "_id_b").agg(F.min(edit_cost).alias("distance"))

    for side in "ab":
        side_df = indexed_df.toDF(*[f"{name}_{side}" for name in indexed_df.columns])
        pairs = lookup(pairs, side_df, [f"_id_{side}"], "inner")
    return pairs.filter(col(f"{text_col}_a") < col(f"{text_col}_b")).drop(
        "_id_a", "_id_b"
    )


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return the prefix lengths (`heads`) and suffix lengths (`tails`) at which each text diverges from another."""
    oriented_texts = texts.select(
        "_id", posexplode(array("text", reverse("text"))).alias("backwards", "text")
    )
    # Hash the prefix before each block once per block instead of once per character.
    blocks = oriented_texts.withColumn(
        "start", expr(f"explode(sequence(0, length(text), {_BLOCK}))")
    ).withColumns(
        {
            "stem": expr("xxhash64(backwards, left(text, start))"),
            "block": expr(f"substr(text, start + 1, {_BLOCK})"),
        }
    )
    prefixes = blocks.withColumn(
        "step", expr(f"explode(sequence(0, least(length(block), {_BLOCK - 1})))")
    ).selectExpr(
        "_id",
        "backwards",
        "start + step AS depth",
        "xxhash64(stem, left(block, step)) AS path",
        "IF(step = length(block), -1, ascii(substr(block, step + 1, 1))) AS turn",
    )
    trie_nodes = prefixes.groupBy("path").agg(expr("min(turn) < max(turn) AS forks"))
    branch_points = lookup(
        prefixes,
        trie_nodes.filter("forks").select("path").hint("merge"),
        ["path"],
        "left_semi",
    )
    # The collected lists are bounded: at most one entry per character of the text.
    return branch_points.groupBy("_id").agg(
        collect_list(when(col("backwards") == 0, col("depth"))).alias("heads"),
        collect_list(when(col("backwards") == 1, col("depth"))).alias("tails"),
    )


def _gap_signatures(texts_with_branches: DataFrame) -> DataFrame:
    """Return signature hashes and gap widths, masking one gap of 0-2 characters or two of 0-1 at branch points."""
    # A null tail means there is no second gap. `start` and `end` delimit the substring after the first gap.
    return (
        texts_with_branches.withColumn("head", explode("heads"))
        .withColumn("tail", expr("explode(array_append(tails, NULL))"))
        .withColumn(
            "start", expr("explode(sequence(head, head + IF(tail IS NULL, 2, 1)))")
        )
        .withColumn(
            "second_gap", expr("explode(IF(tail IS NULL, array(0), array(0, 1)))")
        )
        .withColumn("end", expr("length(text) - coalesce(tail, 0) - second_gap"))
        .filter("start < end OR (start = end AND tail IS NULL)")
        .selectExpr(
            "_id",
            "xxhash64(left(text, head), substr(text, start + 1, end - start), right(text, tail))",
            "start - head",
            "second_gap",
        )
    )
