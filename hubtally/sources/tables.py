"""Publish results as plain Parquet directories or catalog tables, preserving existing data if a job fails.

New files are written under `_staged`, which readers ignore, and are then committed by renaming:

    <path>/[<partition column>=<value>/]part-*.parquet    current data only
    <path>/_replaced/<write_id>/                          files from earlier runs that a write replaced

A table supports one writer at a time. An interrupted commit is completed the next time the table is accessed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hubtally.sources.catalog import CatalogEntry
from hubtally.sources.files import Folder
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.warehouse import CATALOG_PREFIX

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ABOUT = "_about.json"
_PENDING_SWAP = "_swap.json"

# Partition values, as dates or ISO date strings.
PartitionValues = Sequence[date | str | None]


class OutputTable:
    """A writable table at `target`, which is a path or `catalog:<database>.<name>`.

    The table can be partitioned by the date column `slice_by`, so that partitions can be overwritten individually.
    Writes can include `notes`: custom metadata, such as job progress, that is committed together with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        slice_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.slice_by = slice_by
        self.sort_by = sort_by
        self._entry = (
            CatalogEntry(spark, target)
            if str(target).startswith(CATALOG_PREFIX)
            else None
        )
        self._folder = Folder(spark, self._entry.location if self._entry else target)
        self._made: set[str] = set()

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return "schema" in self._about()

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata accumulated since the last full overwrite."""
        return self._about()["notes"]

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the whole table or only `partitions`, preserving the column order it was written with."""
        metadata = self._about()
        if "schema" not in metadata:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        schema = StructType.fromJson(metadata["schema"])
        subdirs = (
            [""]
            if partitions is None
            else sorted(self._slice_folders(partitions) & set(self._folder.names("")))
        )
        if not subdirs:
            return self.spark.range(0).select(
                *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        df = reader.parquet(*[f"{self._folder.path}/{subdir}" for subdir in subdirs])
        return df.selectExpr(*[f"`{name}`" for name in schema.names])

    def slices_of(self, df: DataFrame) -> PartitionValues:
        """Collect the distinct partition values in `df`, at most one per calendar day."""
        return [
            row[0]
            for row in df.select(col(self.slice_by).cast("string")).distinct().collect()
        ]

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Create or overwrite the table with `df`. Raise `ValueError` if its directory contains unrelated files."""
        self._finish_swap()
        visible = {
            name for name in self._folder.names("") if not name.startswith(("_", "."))
        }
        if unexpected := sorted(
            name for name in visible if not name.startswith("part-") and "=" not in name
        ):
            raise ValueError(
                f"{self._folder.path} holds {unexpected[0]}, which is no part of a table"
            )
        self._write(self._arrange(df), visible, notes)

    def replace_slices(
        self, df: DataFrame, partitions: PartitionValues, **notes: Any
    ) -> None:
        """Overwrite `partitions` with `df`, clearing any that receive no rows. Other partitions are unchanged."""
        self._write_slices(self._arrange(df), partitions, notes)

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append `df`. Set `arranged` to skip the shuffle if it is already range-partitioned by `slice_by`."""
        self._write_slices(df if arranged else self._arrange(df), [], {})

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        return df.hint("rebalance", self.slice_by) if self.slice_by else df

    def _write_slices(
        self, df: DataFrame, partitions: PartitionValues, notes: dict[str, Any]
    ) -> None:
        metadata = self._about()
        if metadata["slice_by"] != self.slice_by:
            raise ValueError(
                f"the table at {self._folder.path} isn't sliced by {self.slice_by}"
            )
        self._write(df, self._slice_folders(partitions), {**metadata["notes"], **notes})

    def _slice_folders(self, partitions: PartitionValues) -> set[str]:
        return {
            f"{self.slice_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }

    def _about(self) -> dict[str, Any]:
        self._finish_swap()
        if not self._folder.holds(_ABOUT):
            return {"slice_by": self.slice_by, "notes": {}}
        return json.loads(self._folder.read_text(_ABOUT))

    def _write(
        self, df: DataFrame, to_replace: set[str], notes: dict[str, Any]
    ) -> None:
        write_id = uuid.uuid4().hex
        staging = f"_staged/{write_id}"
        backup = f"_replaced/{write_id}"
        metadata = {
            "slice_by": self.slice_by,
            "notes": notes,
            "schema": df.schema.jsonValue(),
        }
        self._write_files(df, f"{self._folder.path}/{staging}")
        self._folder.create_text(f"{staging}/{_ABOUT}", json.dumps(metadata))

        existing = set(self._folder.names(""))
        to_replace = (to_replace | {_ABOUT}) & existing
        to_add = []
        for name in set(self._folder.names(staging)) - {"_SUCCESS"}:
            is_append = name in existing - to_replace
            to_add += (
                [f"{name}/{file}" for file in self._folder.names(f"{staging}/{name}")]
                if is_append
                else [name]
            )
        moves = [(name, f"{backup}/{name}") for name in to_replace] + [
            (f"{staging}/{name}", name) for name in to_add
        ]
        self._folder.create_text(
            _PENDING_SWAP, json.dumps({"moves": moves, "replaced": backup})
        )
        self._finish_swap()

        # Delete only files written by this instance, so that backups don't accumulate in a long-running stream.
        to_delete = (
            [backup]
            if to_replace <= self._made
            else [f"{backup}/{name}" for name in to_replace & self._made]
        )
        for name in [staging, *to_delete]:
            self._folder.remove(name)
        self._made = {
            name for name in self._made - to_replace | set(to_add) if "/" not in name
        }

    def _write_files(self, df: DataFrame, path: str) -> None:
        if not self.slice_by:
            df.write.parquet(path)
            return
        df.sortWithinPartitions(self.slice_by, *self.sort_by).write.partitionBy(
            self.slice_by
        ).parquet(path)

    def _finish_swap(self) -> None:
        """Apply the renames of a pending commit. Each has a unique destination, so retrying is idempotent."""
        if not self._folder.holds(_PENDING_SWAP):
            return
        manifest = json.loads(self._folder.read_text(_PENDING_SWAP))
        self._folder.create(manifest["replaced"])
        for src, dst in manifest["moves"]:
            if not self._folder.holds(dst):
                self._folder.move(src, dst)
        if self._entry:
            metadata = json.loads(self._folder.read_text(_ABOUT))
            self._entry.register(
                StructType.fromJson(metadata["schema"]), metadata["slice_by"]
            )
        self._folder.move(_PENDING_SWAP, f"{manifest['replaced']}/{_PENDING_SWAP}")


def publish(df: DataFrame, target: str | None, prefix: str = "table") -> DataFrame:
    """Overwrite the table at `target` with `df` and return the written data.

    Without a target, write to a unique path named with `prefix` under the checkpoint directory.
    """
    table = OutputTable(
        df.sparkSession, resolve_target(df.sparkSession, target, prefix)
    )
    table.replace(df)
    return table.read()


def resolve_target(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return `target` (a path or catalog table), defaulting to a unique path under the checkpoint directory."""
    return str(target) if target else resolve_output_path(spark, None, prefix)


def build_table_target(location: str, table_name: str) -> str:
    """Build the target for `table_name` under `location`, which is a directory or `catalog:<database>`."""
    return (
        f"{location}.{table_name}"
        if location.startswith(CATALOG_PREFIX)
        else f"{location}/{table_name}"
    )
