"""Where the job keeps what it writes: stage tables, stored features, models.

All of it lives under the shared folder the session names in
``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``), never on
a machine-local path, so a lost executor or a restarted job finds it again.

Nothing here deletes anything: every write goes to a new folder, and a stored
result is reused only when its write finished (Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import tempfile
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PACKAGE_FOLDER = "claimscope"

# Signatures of the contents that this process has read, by the files that held them.
_signatures: dict[tuple, str] = {}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; empty if absent."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_checksums(spark: SparkSession, path: str) -> list[str] | None:
    """Checksums of the data files below ``path`` in order of their names, if the store keeps them."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    found, files = {}, fs.listFiles(p, True)
    while files.hasNext():
        f = files.next().getPath()
        if not f.getName().startswith(("_", ".")):
            checksum = fs.getFileChecksum(f)
            if checksum is None:
                return None
            found[f.toString()] = checksum.toString()
    return [found[name] for name in sorted(found)]


def content_signature(df: DataFrame) -> str:
    """Row count and sum of row hashes: depends on every value and on repeats, not on the order of rows."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return str(tuple(df.agg(F.count(F.lit(1)), F.sum(row_hash)).first()))


def listed_files(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, length and time of change of every file below ``path``."""
    p, fs = _hadoop_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's writes, from the session's settings.

    A local session without the setting gets a new temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application folder; keep the shared parent.
            base = posixpath.dirname(current.rstrip("/"))
    if not base and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        # One process does all the work, so a folder of this machine is shared by all of it.
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return posixpath.join(base.rstrip("/"), _PACKAGE_FOLDER)


def fingerprint(spark: SparkSession, paths: dict[str, str], salt: str, fmt: str = "parquet") -> str:
    """Hash of what the inputs hold, plus ``salt``.

    Where the store keeps no checksums of its files, one distributed pass
    hashes all rows (of CSV files: lines).  A process does that once, unless a
    file's length or time of change differs.
    """

    def signature(path: str) -> str:
        checksums = file_checksums(spark, path)
        if checksums is not None:
            return str(checksums)
        files = listed_files(spark, path)
        if files not in _signatures:
            _signatures[files] = content_signature(spark.read.format("text" if fmt == "csv" else fmt).load(path))
        return _signatures[files]

    doc = {name: signature(path) for name, path in sorted(paths.items())}
    doc["__salt__"] = salt
    return hashlib.sha256(json.dumps(doc, sort_keys=True).encode()).hexdigest()[:24]


def new_attempt_name() -> str:
    return f"{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:12]}"


class RunFolder:
    """A fresh folder for the stage tables of one run; each stage gets its own name."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.path = posixpath.join(root or work_root(spark), "runs", new_attempt_name())

    def stage_path(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def materialize(self, df: DataFrame, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
        """Write ``df`` as Parquet and read it back: cuts lineage, survives lost executors."""
        path = self.stage_path(name)
        writer = df.write.mode("errorifexists")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path) if not cols else self.spark.read.parquet(path)


class KeyedStore:
    """Results stored under a key; an unfinished write is never returned.

    Layout: ``<root>/<kind>/<key>/<attempt>/``; an attempt counts only once its
    ``_SUCCESS`` marker exists, so a run stopped while writing is ignored and
    the next run writes a new attempt beside it.
    """

    def __init__(self, spark: SparkSession, kind: str, root: str | None = None):
        self.spark = spark
        self.base = posixpath.join(root or work_root(spark), kind)

    def key_folder(self, key: str) -> str:
        return posixpath.join(self.base, key)

    def complete_attempt(self, key: str, marker: str = "_SUCCESS") -> str | None:
        folder = self.key_folder(key)
        for name in reversed(child_folders(self.spark, folder)):  # names begin with their time: newest first
            candidate = posixpath.join(folder, name)
            if path_exists(self.spark, posixpath.join(candidate, marker)):
                return candidate
        return None

    def new_attempt(self, key: str) -> str:
        return posixpath.join(self.key_folder(key), new_attempt_name())


def write_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small marker file; used after a write that leaves no marker itself."""
    p, fs = _hadoop_path(spark, posixpath.join(folder, name))
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
