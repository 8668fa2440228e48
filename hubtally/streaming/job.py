"""Base class for streaming jobs: feed ingestion, checkpointing, and historical replay."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from hubtally.functions.flags import flag
from hubtally.sources.files import Folder
from hubtally.sources.schemas import get_schema_ddl
from hubtally.sources.scratch import (
    resolve_output_path,
    self_contained,
    write_partitioned,
)
from hubtally.sources.warehouse import Source, Tables, Warehouse

REPLAY_BATCHES = 3
FILES_PER_BATCH = 10_000

# Numeric SQL expression that orders each feed's rows by arrival time.
ARRIVAL_ORDER_EXPRS = {
    "tracking_log": "bigint(ingest_time - TIMESTAMP_NTZ '1970-01-01')",
    "driver_days": "unix_date(status_date)",
    "marketplace_facts": "unix_date(grass_date)",
    "digital_orders": "unix_date(grass_date)",
}


class StreamJob(ABC):
    """A job that writes micro-batches from `feeds` to tables under `target`; `source` provides the static tables.

    Spark reprocesses a batch if the job stopped before committing it. This creates no duplicates, because
    `absorb` is idempotent. For the same reason, a job can first replay historical data and then consume
    a live feed that overlaps it.
    """

    feeds: tuple[str, ...] = ("tracking_log",)
    # Large columns that the job doesn't read, so they can be dropped from replay batches.
    unused_columns: tuple[str, ...] = ("operator", "order_path", "content")

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        self.spark = spark
        self.source = source
        self.folder = resolve_output_path(spark, target, type(self).__name__)

    @property
    def tables(self) -> Tables:
        """The current source tables. A long-running job must reload them for each batch."""
        return Warehouse(self.spark, self.source)

    @abstractmethod
    def select(self, streams: Tables) -> DataFrame:
        """Select the rows and columns that the job needs from the feeds."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Update the output tables with one micro-batch of selected rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(
        self,
        landing: str,
        *,
        every: str | None = None,
        max_files: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Stream the Parquet files that arrive in `<landing>/<feed>`, resuming from the checkpoint.

        `every` is the trigger interval, such as "5 minutes". Without it, the query processes available files and stops.
        """
        return self._follow(
            {feed: f"{landing}/{feed}" for feed in self.feeds}, max_files, every
        )

    def run(self, landing: str | None = None) -> DataFrame:
        """Process the available files in `landing`, or replay the source if it isn't given, and return the result."""
        if landing:
            self.start(landing).awaitTermination()
        else:
            self.replay()
        return self.result()

    def replay(self, num_batches: int = REPLAY_BATCHES) -> None:
        """Replay the source tables as `num_batches` micro-batches, in arrival order.

        Batches are staged once under `<target>/replay`, so a restart resumes from the interrupted batch. A
        completed replay isn't repeated unless rows have been added to the source.
        """
        source_fingerprint = _hash_text(
            str([self._extent(feed) for feed in self.feeds])
        )
        replay_dir = Folder(self.spark, f"{self.folder}/replay/{source_fingerprint}")
        if replay_dir.holds("finished"):
            return
        if newly_staged := not replay_dir.holds("batches"):
            self._lay_out(replay_dir, num_batches)
        paths = {feed: f"{replay_dir.path}/batches/{feed}/*" for feed in self.feeds}
        # Batches published by an earlier run are no longer pending, and the stream skips those it has committed.
        for batch_index in range(int(replay_dir.read_text("batches/count"))):
            for feed in self.feeds:
                if replay_dir.holds(
                    pending_path := f"batches/waiting/{feed}/delivery={batch_index}"
                ):
                    replay_dir.move(pending_path, f"batches/{feed}/{batch_index}")
            self._follow(paths).awaitTermination()
        replay_dir.create_text("finished", "")
        if newly_staged:
            replay_dir.remove("batches")

    def _extent(self, feed: str) -> tuple:
        return tuple(
            self.tables[feed]
            .select(count("*"), F.max(expr(ARRIVAL_ORDER_EXPRS[feed])))
            .first()
        )

    def _lay_out(self, replay_dir: Folder, num_batches: int) -> None:
        """Partition the tables by arrival time and publish them atomically as the `batches` directory."""
        staging_dir = f"draft-{uuid.uuid4().hex}"
        for feed in self.feeds:
            df = _assign_replay_batches(
                self.tables[feed].drop(*self.unused_columns),
                ARRIVAL_ORDER_EXPRS[feed],
                num_batches,
            )
            write_partitioned(
                df, "delivery", f"{replay_dir.path}/{staging_dir}/waiting/{feed}"
            )
            # Seed the feed with an empty file, so that even an empty source triggers a batch and creates the tables.
            df.drop("delivery").limit(0).write.parquet(
                f"{replay_dir.path}/{staging_dir}/{feed}/opening"
            )
        replay_dir.create_text(f"{staging_dir}/count", str(num_batches))
        replay_dir.move(staging_dir, "batches")

    def _follow(
        self,
        paths: Mapping[str, str],
        max_files: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        streams = {
            feed: self.spark.readStream.load(
                path, "parquet", get_schema_ddl(feed), maxFilesPerTrigger=max_files
            )
            for feed, path in paths.items()
        }
        writer = self.select(Warehouse(self.spark, streams)).writeStream.foreachBatch(
            self._absorb_staged
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # A checkpoint tracks the files already processed, so each set of input paths needs its own.
        checkpoint_id = _hash_text(" ".join(paths.values()))
        return writer.option(
            "checkpointLocation", f"{self.folder}/progress/{checkpoint_id}"
        ).start()

    def _absorb_staged(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, as it is read several times. This also gives Spark size statistics for join planning.
        with self_contained(self.spark) as scratch:
            self.absorb(scratch.save(batch_df))


def _hash_text(text: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, text).hex


def _assign_replay_batches(
    df: DataFrame, arrival_expr: str, num_batches: int
) -> DataFrame:
    """Add a `delivery` batch index that splits `df` into `num_batches` ranges of `arrival_expr` of similar size."""
    arrival_col = expr(arrival_expr)
    boundaries = df.select(arrival_col.alias("moment")).approxQuantile(
        "moment", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    return df.withColumn(
        "delivery",
        sum((flag(arrival_col > boundary) for boundary in boundaries), lit(0)),
    )
