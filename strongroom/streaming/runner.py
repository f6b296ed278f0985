"""Read landed files as streams and run a handler on each micro-batch.

Spark may replay a batch after a failure, so every job here makes its writes idempotent. The jobs
keep their state in tables rather than using a watermark, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strongroom.model import Source, to_ddl
from strongroom.operators.frames import union_all
from strongroom.operators.merging import Transform
from strongroom.sources.landing import check_files, landing_path
from strongroom.sources.tables import TableStore

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Landing:
    """A landing folder for source files, and the trigger settings used to ingest them.

    Attributes:
        interval: the processing-time trigger interval, such as ``"1 minute"``. By default a stream
            processes all available files and then stops, which suits scheduled runs.
        max_files: the maximum number of files per micro-batch.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    max_files: int | None = None

    def start(
        self,
        sources: Source | Mapping[Source, Transform],
        store: TableStore,
        name: str,
        handler: BatchHandler,
    ) -> StreamingQuery:
        """Start a stream that runs ``handler`` on each micro-batch, resuming from the checkpoint for ``name``.

        Multiple sources, each mapped to its filter and projection, are unioned into one stream. Every file is
        validated against its declared schema before the handler receives its batch. The checkpoint is stored
        like a table, so resetting a vault also resets its streams.
        """
        transforms = (
            sources if isinstance(sources, Mapping) else {sources: lambda df: df}
        )
        stream_df = union_all(
            transform(self._read(source)).selectExpr(
                "*", f"'{source.name}' AS _source", "_metadata.file_path AS _file"
            )
            for source, transform in transforms.items()
        )

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            source_files = batch_df.select("_source", "_file").distinct().collect()
            for source in transforms:
                check_files(
                    self.spark,
                    source,
                    [
                        unquote(path)
                        for source_name, path in source_files
                        if source_name == source.name
                    ],
                )
            handler(batch_df.drop("_source", "_file"), batch_id)

        checkpoint_name = f"stream_{name}"
        store.create(checkpoint_name, {})
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(validate_and_process).option(
            "checkpointLocation", store.location(checkpoint_name)
        )
        return writer.trigger(**trigger).start()

    def _read(self, source: Source) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(source.landed_columns))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        # Use a glob pattern so that the path can be either a single file or a folder.
        return reader.parquet(landing_path(self.folder, f"{{{source.name}}}"))


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
