"""Where the stream jobs keep their output and checkpoints, and when they start anew.

A feed is a Parquet file or a folder of them.  Files that arrive later continue
a stream; a file that was processed and then replaced or removed makes its
output wrong, so the job starts a new generation of its folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """The files of one feed, with the folder and the name pattern that a stream reads them by."""

    folder: str
    file_glob: str
    files: frozenset[tuple[str, int, str]]

    @classmethod
    def find(cls, spark: SparkSession, source_dir: str, name: str) -> Feed:
        """List the feed ``name`` of ``source_dir``; only sizes and times of its files are read."""
        path = f"{source_dir.rstrip('/')}/{name}.parquet"
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        rows = listed.selectExpr("path", "length", "cast(modificationTime AS string) AS time").collect()
        files = frozenset((r["path"], r["length"], r["time"]) for r in rows)
        if len(files) == 1 and next(iter(files))[0].endswith(f"/{name}.parquet"):
            return cls(source_dir, f"{name}.parquet", files)
        return cls(path, "*", files)

    def address(self) -> str:
        """The feed's full address, whatever folder the session was started in."""
        if not self.files:
            return self.folder
        path = min(self.files)[0]
        marker = ".parquet"
        return path[: path.index(marker) + len(marker)]


def _recorded(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema("generation int, path string, length long, time string").parquet(folder)
    except AnalysisException:  # no run has recorded its files yet
        return None


def stream_folder(spark: SparkSession, root: str, feed: Feed) -> str:
    """Folder under ``root`` where a stream over ``feed`` resumes, or starts if its files were replaced."""
    base = f"{root}/{hashlib.sha1(feed.address().encode('utf-8')).hexdigest()[:16]}"
    seen = _recorded(spark, f"{base}/files")
    rows = seen.collect() if seen is not None else []
    generation = max((r["generation"] for r in rows), default=0)
    known = {(r["path"], r["length"], r["time"]) for r in rows if r["generation"] == generation}
    if not known <= feed.files:
        generation, known = generation + 1, set()
    if new := [(generation, *f) for f in sorted(feed.files - known)]:
        record = spark.createDataFrame(new, "generation int, path string, length long, time string")
        record.coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/g{generation}"
