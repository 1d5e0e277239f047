"""A layer that a stream appends to in small files, and that can be merged into few large ones while the stream runs.

Each micro-batch has a folder of its own. A compaction writes the rows of many such folders into one that names the range of
micro-batches it holds. It counts from the moment Spark marks it as complete, and from then on readers pass over the folders
it replaces. One that breaks off is never seen, and the next compaction does its work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaylake.sinks.layers import path_exists
from delaylake.sources.layers import BATCHES, BatchFolder, batch_folders, current_folders, read_layer

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Compaction:
    num_events: int
    files_before: int
    files_after: int


class CompactedLayer:
    """Appends to and compacts the layer at ``path``; ``read_layer`` reads it.

    Use the same object for both, since it removes only folders that it wrote itself. ``replaced_folders`` names those that
    earlier runs left, for the storage's own clean-up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: set[BatchFolder] = set()

    def append(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Append a stream, resuming from ``checkpoint``; a micro-batch repeated after a failure is written once."""
        if path_exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(f"{self.path} holds the output of a plain Parquet stream; write to a new folder")
        if current_folders(self.spark, self.path) and not path_exists(self.spark, f"{checkpoint.rstrip('/')}/offsets"):
            raise ValueError(f"{self.path} already holds streamed rows but checkpoint {checkpoint} is new; resume with the layer's own")
        return (
            stream.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start()
        )

    def _write_batch(self, rows: DataFrame, batch: int) -> None:
        if not any(f.first <= batch <= f.last for f in current_folders(self.spark, self.path)):
            self._write(rows, batch, batch)

    def _write(self, rows: DataFrame, first: int, last: int) -> BatchFolder:
        """A new folder each time, so that what an attempt left behind when it broke off stays apart."""
        taken = [f.version for f in batch_folders(self.spark, self.path, complete=False) if (f.first, f.last) == (first, last)]
        folder = BatchFolder(first, last, max(taken, default=-1) + 1)
        rows.write.parquet(self._location(folder))
        self._made.add(folder)
        return folder

    def _location(self, folder: BatchFolder) -> str:
        return f"{self.path}/{BATCHES}/{folder}"

    def _size(self, folder: BatchFolder) -> tuple[int, int]:
        """Data files and bytes; besides these a folder holds only Spark's mark of completion, which is empty."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._location(folder))
        summary = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
        return summary.getFileCount() - 1, summary.getLength()

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> Compaction:
        """Merge small files, so that at most one more remains than the layer has multiples of ``target_file_bytes``.

        Folders at the start whose files have that size on average stay as they are, so old rows are not written again and
        again. Folders replaced by this compaction are removed by the next, which leaves readers that long to finish.
        """
        self.remove_replaced()
        sizes = {f: self._size(f) for f in current_folders(self.spark, self.path)}
        before, small = sum(files for files, _ in sizes.values()), list(sizes)
        while small and sizes[small[0]][0] * target_file_bytes <= sizes[small[0]][1]:
            small.pop(0)
        files, size = (sum(sizes[f][k] for f in small) for k in (0, 1))
        after = before - files
        while files > 1 + size // target_file_bytes:
            # Aim above the target: rows that lie together compress better than apart.
            rows = self.spark.read.parquet(*map(self._location, small)).coalesce(max(1, int(size / (1.5 * target_file_bytes))))
            small = [self._write(rows, small[0].first, small[-1].last)]
            files, size = self._size(small[0])
        return Compaction(read_layer(self.spark, self.path).count() if sizes else 0, before, after + files)

    def replaced_folders(self) -> list[str]:
        """Complete folders that new readers pass over, whoever wrote them."""
        current = set(current_folders(self.spark, self.path))
        return [self._location(f) for f in batch_folders(self.spark, self.path) if f not in current]

    def remove_replaced(self) -> None:
        """Remove the replaced folders that this object wrote. A reader that began before they were replaced would fail."""
        current = set(current_folders(self.spark, self.path))
        for folder in sorted(self._made - current):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._location(folder))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(folder)
