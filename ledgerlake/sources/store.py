"""Parquet tables that jobs append to, rewrite and empty.

Plain Parquet folders cannot be updated in place, and overwriting a folder
that the same plan reads destroys the input before it is read. Each table is
therefore a folder of numbered *generations*, each written once by one Spark
job and never modified:

* ``g000007-base``   – the table's full contents at that point;
* ``g000008-append`` – rows added since the latest base;
* ``g000009-part``   – whole buckets of a table spread over buckets of its key,
  in place of the same buckets written before.

A name may end in a label (``g000010-append-batch.7``) that tells a job which of
its writes are in the table already.

A generation counts once Spark's commit protocol has written its
``_SUCCESS`` marker, so a job stopped mid-write leaves nothing visible and
can simply run again. Reading a table unions the latest base with the
appends after it; rewriting (new delivery statuses, a new dimension) writes
a new base beside the old one, which is what makes reading and rewriting the
same table in one plan safe. Emptying writes an empty base, and generated
keys restart because they are derived from the largest stored key.

Folder listing goes through Hadoop's FileSystem API, so the store works on
any file system the cluster mounts (HDFS, object stores, local disk).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import TABLES

_GEN = re.compile(r"^g(\d{6,})-(base|append|part)(?:-([\w.]+))?$")
BUCKET = "_bucket"
# What one data file of a merged table holds at most, about.
FILE_BYTES = 256 << 20


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row in a table spread over ``buckets`` of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class TableStore:
    """A folder of generation-structured Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self._written: set[str] = set()

    # ------------------------------------------------------------ listing
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _folders(self, path: str) -> list[str]:
        fs, folder = self._fs_path(path)
        return [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()] if fs.exists(folder) else []

    def _generations(self, name: str) -> list[tuple[int, str, str | None, str, bool]]:
        """(number, kind, label, folder name, committed) of every generation, oldest first."""
        found = []
        for folder in self._folders(f"{self.root}/{name}"):
            match = _GEN.match(folder)
            if match:
                fs, marker = self._fs_path(f"{self.root}/{name}/{folder}/_SUCCESS")
                found.append((int(match[1]), match[2], match[3], folder, bool(fs.exists(marker))))
        return sorted(found, key=lambda g: g[0])

    def _current(self, name: str) -> list[str]:
        """Folders of the latest base and what came after it."""
        committed = [g for g in self._generations(name) if g[4]]
        start = max((i for i, g in enumerate(committed) if g[1] == "base"), default=0)
        return [f"{self.root}/{name}/{g[3]}" for g in committed[start:]]

    def _buckets(self, name: str) -> dict[int, str]:
        """The newest folder of every bucket; empty for a table that is not spread over buckets."""
        found = {}
        for path in self._current(name):
            found |= {int(f.split("=")[1]): f"{path}/{f}" for f in self._folders(path) if f.startswith(f"{BUCKET}=")}
        return found

    def live(self, name: str) -> list[str]:
        """Folders that together hold the current contents of ``name``."""
        return [path for _, path in sorted(self._buckets(name).items())] or self._current(name)

    def holds(self, name: str, label: str) -> bool:
        """Whether a write with this label is in the table."""
        return any(g[2] == label and g[4] for g in self._generations(name))

    def exists(self, name: str) -> bool:
        return bool(self.live(name))

    def schema(self, name: str) -> T.StructType:
        """The declared schema, widened by columns added later with :meth:`add_column`."""
        if name in self._schemas:
            return self._schemas[name]
        declared = TABLES[name].schema if name in TABLES else None
        paths = self.live(name)
        if not paths:
            if declared is None:
                raise KeyError(f"table {name!r} does not exist in {self.root}")
            return declared
        found = self.spark.read.option("mergeSchema", True).parquet(*paths).schema
        if declared is not None:
            extra = [f for f in found.fields if f.name not in declared.fieldNames()]
            found = T.StructType(declared.fields + extra)
        # Every later change of the schema goes through this instance, so it can be kept.
        self._schemas[name] = found
        return found

    # ------------------------------------------------------------ reading
    def read(self, name: str) -> DataFrame:
        """Current contents of ``name`` (empty with the declared schema if never written)."""
        schema = self.schema(name)
        paths = self.live(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    # ------------------------------------------------------------ writing
    def new_generation(self, name: str, kind: str = "base", label: str | None = None) -> str:
        """The folder that the next write of ``name`` fills."""
        gens = self._generations(name)
        ending = f"-{label}" if label else ""
        return f"{self.root}/{name}/g{gens[-1][0] + 1 if gens else 1:06d}-{kind}{ending}"

    def _write(self, name: str, df: DataFrame, kind: str, label: str | None = None, bucket: Column | None = None) -> str:
        known = name in TABLES or name in self._schemas or self.exists(name)
        schema = self.schema(name) if known else df.schema
        present = set(df.columns)
        ordered = df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in schema.fields])
        path = self.new_generation(name, kind, label)
        if bucket is None:
            ordered.write.mode("errorifexists").parquet(path)
        else:
            ordered.withColumn(BUCKET, bucket).repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        self._written.add(path)
        return path

    def create(self, name: str, schema: T.StructType | None = None) -> bool:
        """Create ``name`` empty unless it exists; True if it was created."""
        if schema is not None:
            self._schemas[name] = schema
        if self.exists(name):
            return False
        self._write(name, self.spark.createDataFrame([], self.schema(name)), "base")
        return True

    def append(self, name: str, df: DataFrame, label: str | None = None) -> str:
        """Add rows to ``name`` as one committed generation; see :meth:`holds` for ``label``."""
        if self._buckets(name):
            raise ValueError(f"{name} is spread over buckets, which are replaced whole")
        if not self.exists(name) and name not in TABLES and name not in self._schemas:
            self._schemas[name] = df.schema
        return self._write(name, df, "append", label)

    def replace(self, name: str, df: DataFrame) -> str:
        """Make ``df`` the whole contents of ``name``; ``df`` may read ``name`` itself."""
        if name not in TABLES and name not in self._schemas:
            self._schemas[name] = df.schema
        return self._write(name, df, "base")

    # ------------------------------------------------------------ buckets
    def spread(self, name: str, key: str, buckets: int) -> None:
        """Write ``name`` anew in buckets of ``key``, unless it is spread already or empty."""
        if not self._buckets(name) and self.exists(name):
            self._write(name, self.read(name), "base", bucket=bucket_of(key, buckets))

    def read_buckets(self, name: str, wanted: list[int]) -> DataFrame:
        """The rows of some buckets; no other file is opened."""
        found = self._buckets(name)
        paths = [found[b] for b in wanted if b in found]
        return self.spark.read.schema(self.schema(name)).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema(name))

    def replace_buckets(self, name: str, df: DataFrame, key: str, buckets: int) -> None:
        """Put ``df`` in place of the buckets its rows fall into; the others stay as they are."""
        kind = "part" if self._buckets(name) else "base"
        self._write(name, df, kind, bucket=bucket_of(key, buckets))

    # --------------------------------------------------------- compaction
    def data_files(self, name: str) -> int:
        """How many files a reader of the whole table opens."""
        return len(self.read(name).inputFiles())

    def compact(self, name: str, file_bytes: int = FILE_BYTES) -> bool:
        """Merge what many small writes left into few files; False if there is nothing to merge.

        The merged table is one new base, which counts once it is complete, so
        a stop at any point leaves the table as it was, and readers that began
        earlier go on with the old files (see :meth:`expire`). The last label
        moves on to the base, so that a job still knows its last write.
        """
        current = self._current(name)
        size = 0
        for path in current:
            fs, folder = self._fs_path(path)
            size += fs.getContentSummary(folder).getLength()
        files = max(1, -(-size // file_bytes))
        if self._buckets(name) or not current or (len(current) == 1 and self.data_files(name) <= files):
            return False
        label = next((g[2] for g in reversed(self._generations(name)) if g[2] and g[4]), None)
        self._write(name, self.read(name).coalesce(files), "base", label)
        return True

    def expire(self, name: str) -> int:
        """Delete generations of ``name`` that this store wrote and later ones replaced; returns how many.

        Call it when no reader that began before the last replacement is still running.
        """
        current = self._current(name)
        old = [path for path in sorted(self._written) if path.startswith(f"{self.root}/{name}/") and path < min(current, default="")]
        for path in old:
            fs, folder = self._fs_path(path)
            fs.delete(folder, True)
            self._written.discard(path)
        return len(old)

    def empty(self, name: str) -> int:
        """Remove all rows of ``name``; returns how many it held."""
        held = self.count(name)
        self._write(name, self.spark.createDataFrame([], self.schema(name)), "base")
        return held

    def add_column(self, name: str, column: str, data_type: T.DataType) -> bool:
        """Add a nullable column; stored rows read it as NULL. False if already present."""
        schema = self.schema(name)
        if column in schema.fieldNames():
            return False
        self._schemas[name] = T.StructType(schema.fields + [T.StructField(column, data_type, True)])
        self._write(name, self.spark.createDataFrame([], self._schemas[name]), "append")
        return True

    def max_key(self, name: str, key: str) -> int:
        """The largest stored key, 0 for an empty table (so generated keys start at 1)."""
        value = self.read(name).agg(F.max(key)).first()[0]
        return int(value or 0)

    def last_key(self, name: str, key: str) -> int:
        """The largest stored key of a table whose keys grow from write to write; reads the newest write that has rows."""
        for path in reversed(self._current(name)):
            value = self.spark.read.schema(self.schema(name)).parquet(path).agg(F.max(key)).first()[0]
            if value is not None:
                return int(value)
        return 0
