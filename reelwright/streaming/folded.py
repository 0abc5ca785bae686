"""Tables that a stream keeps current by adding small updates, which are folded together now and then.

Each micro-batch writes one update, named by the batch, so a batch that runs
again after a failure replaces what it wrote. Every few batches all updates so
far become a base, and readers take the newest base and the updates after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwright.sources.sinks import list_names, path_exists, remove_folder


class FoldedTable:
    """``fold`` makes current rows of any mix of updates and folded rows, in whatever order they came.

    Updates and bases that a newer base replaces are removed one base later, so
    that readers who began before it can finish. Only folders that this object
    wrote are removed; those of an earlier run stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 fold_every: int = 16) -> None:
        self.spark, self.path, self.schema, self.fold, self.fold_every = spark, path, schema, fold, fold_every
        self.written: list[tuple[int, str]] = []

    def complete(self, kind: str) -> list[tuple[int, str]]:
        """Number and path of all folders of a kind that were written to their end."""
        folders = [(int(name.split("=")[1]), f"{self.path}/{kind}/{name}")
                   for name in list_names(self.spark, f"{self.path}/{kind}") if "=" in name]
        return [(n, path) for n, path in folders if path_exists(self.spark, f"{path}/_SUCCESS")]

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add the update of one batch, and fold if it is time."""
        self.save(rows, batch, f"{self.path}/updates/batch={batch:09d}")
        if (batch + 1) % self.fold_every == 0:
            before = max((n for n, _ in self.complete("bases") if n <= batch), default=0)
            self.save(self.read(batch + 1), batch + 1, f"{self.path}/bases/upto={batch + 1:09d}")
            for old in [w for w in self.written if w[0] < before]:
                remove_folder(self.spark, old[1])
                self.written.remove(old)

    def save(self, rows: DataFrame, number: int, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        if (number, path) not in self.written:
            self.written.append((number, path))

    def read(self, upto: int | None = None) -> DataFrame:
        """The current rows, or those after the batches before ``upto``."""
        bases = [b for b in self.complete("bases") if upto is None or b[0] < upto]
        start, base = max(bases, default=(0, None))
        paths = [path for n, path in self.complete("updates") if start <= n and (upto is None or n < upto)]
        paths += [base] if base else []
        rows = self.spark.read.schema(self.schema)
        return self.fold(rows.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema))


def run(writer: DataStreamWriter, available_now: bool, processing_time: str) -> StreamingQuery:
    """Start a stream; with ``available_now`` it takes all that has arrived and stops, or else runs on a timer."""
    if not available_now:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def keep_current(table: FoldedTable, arriving: DataFrame, update: Callable[[DataFrame], DataFrame], checkpoint: str,
                 available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Run a stream whose batches ``update`` turns into rows of ``table``; progress lies in ``checkpoint``."""
    writer = arriving.writeStream.foreachBatch(lambda batch, n: table.write(update(batch), n)) \
        .option("checkpointLocation", checkpoint)
    return run(writer, available_now, processing_time)
