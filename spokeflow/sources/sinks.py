"""Writers: Parquet tables, temporary views and atomically published table versions."""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (overwrite by default, append on request) and
    return the table read back."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view; it stays a lazy plan over its inputs."""
    df.createOrReplaceTempView(name)
    return df


class _Commit:
    """One commit record: version, the parts it publishes, an optional tag and the
    table schema (so parts with no rows still read back with their columns)."""

    def __init__(self, version: int, parts: list[str], tag: str | None, committed_at: float,
                 schema: str | None = None):
        self.version = version
        self.parts = parts
        self.tag = tag
        self.committed_at = committed_at
        self.schema = schema

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "parts": self.parts, "tag": self.tag,
                           "committed_at": self.committed_at, "schema": self.schema})

    def asDict(self) -> dict:
        return json.loads(self.to_json())

    @classmethod
    def from_json(cls, text: str) -> "_Commit":
        d = json.loads(text)
        return cls(int(d["version"]), list(d["parts"]), d.get("tag"), float(d["committed_at"]), d.get("schema"))


class VersionedTable:
    """A Parquet table whose every write is published atomically.

    Each write goes to a folder ``<path>/_part=<id>`` that no other write uses; only
    afterwards is a small commit record ``<path>/_commits/<n>.json`` created
    (create-if-absent, so of two writers racing for one version only one wins and the
    other fails without touching published rows). Readers see the parts named by the
    latest commit, so a job stopped mid-write leaves the previous version in place and a
    rerun simply writes a new part. Commits may carry a tag (an input fingerprint, a
    batch id, a file name); ``<path>/_tags/<hash>`` marks it, so a restarted job can
    ask in one lookup whether it already published that work. A job stopped between the
    two leaves its tag in the latest commit record, which counts too. Records are a few
    bytes of metadata, read and written on the driver through the Hadoop file system.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._head: _Commit | None = None
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
        finally:
            stream.close()

    def _write_new(self, path, text: str) -> None:
        out = self._fs.create(path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _versions(self) -> list[int]:
        folder = self._p("_commits")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def latest(self) -> _Commit | None:
        """The latest commit record, or None before the first commit."""
        versions = self._versions()
        if not versions:
            return None
        return _Commit.from_json(self._read_text(self._p("_commits", f"{versions[-1]:020d}.json")))

    @staticmethod
    def _tag_name(tag: str) -> str:
        return hashlib.sha1(tag.encode("utf-8")).hexdigest()

    def has_tag(self, tag: str) -> bool:
        if self._fs.exists(self._p("_tags", self._tag_name(tag))):
            return True
        head = self.latest()
        return head is not None and head.tag == tag

    def holds(self, tag: str) -> bool:
        """Whether the latest version is the one committed with ``tag``."""
        head = self.latest()
        return head is not None and head.tag == tag

    def _mark(self, tag: str | None) -> None:
        if tag is not None and not self._fs.exists(self._p("_tags", self._tag_name(tag))):
            self._write_new(self._p("_tags", self._tag_name(tag)), tag)

    def tags(self) -> set[str]:
        """Tags of all commits."""
        folder, head = self._p("_tags"), self.latest()
        last = set() if head is None or head.tag is None else {head.tag}
        if not self._fs.exists(folder):
            return last
        return last | {self._read_text(st.getPath()) for st in self._fs.listStatus(folder)}

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        head = self._head or self.latest()
        if head is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/_part={p}" for p in head.parts]
        schema = schema or T.StructType.fromJson(json.loads(head.schema))
        # To Spark, parts are partitions of one table, so any number of them is one scan.
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.fieldNames())

    def last_added(self) -> DataFrame:
        """The rows that the latest commit added."""
        head = self._head or self.latest()
        return self.spark.read.schema(T.StructType.fromJson(json.loads(head.schema))).parquet(f"{self.path}/_part={head.parts[-1]}")

    def commit(self, df: DataFrame, mode: str = "overwrite", tag: str | None = None,
               partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new part and publish it: alone (overwrite) or added to the
        current parts (append). ``partition_by`` splits the part into folders by those
        columns, so readers filtering on them skip the rest. Returns the new version."""
        if mode not in ("overwrite", "append"):
            raise ValueError("mode must be 'overwrite' or 'append'")
        head = self.latest()
        version = 0 if head is None else head.version + 1
        part = uuid.uuid4().hex
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/_part={part}")
        parts = [part] if mode == "overwrite" or head is None else [*head.parts, part]
        record = _Commit(version, parts, tag, time.time(), df.schema.json())
        if head is not None:
            self._mark(head.tag)  # in case that writer was stopped before it could
        self._write_new(self._p("_commits", f"{version:020d}.json"), record.to_json())
        self._mark(tag)
        self._head = record
        return version


def describe_commit(row) -> str:
    return json.dumps(row.asDict()) if row is not None else "{}"
