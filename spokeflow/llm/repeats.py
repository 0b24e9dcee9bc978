"""Shared steps of the searches for repeated passages inside documents.

Both searches cut every text into content-defined segments (see ``anchors``), keep those
whose anchor recurs, and look at texts again only where a segment is shared in part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.tables import id_and_text, stored

SEGMENT = "mark binary, anchor bigint, start bigint, runs bigint, digest bigint, size bigint, sha256 string"
NAMES = ["mark", "anchor", "start", "runs", "digest", "size", "sha256", "id"]


def marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``body`` and ``mark``, a 128-bit digest that stands for the key and text of a row:
    unlike one of 64 bits, it tells tens of billions of documents apart. Rows that repeat both
    share it, but each has segments of its own."""
    rows = id_and_text(docs, id_col, text_col)
    key = F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit(""))
    return rows.select(F.unhex(F.md5(F.concat(F.length(key).cast("string"), key, "body"))).alias("mark"), "id", "body")


def scanned(rows: DataFrame, cut: Callable[[str], tuple[int, str, Iterable[tuple]]], label: str) -> DataFrame:
    """Write the segments of all texts, and one row without an anchor per document with its
    size and digest. ``cut`` gives these: size, digest, and arrays of the segments' anchors,
    starts, runs, digests and sizes."""
    id_type = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            marks, ids = batch.column("mark"), batch.column("id")
            cuts = [cut(body.as_py()) for body in batch.column("body")]
            none = pa.nulls(len(cuts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [marks, none, none, none, none, pa.array([c[0] for c in cuts], pa.int64()), pa.array([c[1] for c in cuts]), ids], NAMES)
            found = [(place, *arrays) for place, c in enumerate(cuts) for arrays in c[2]]
            if found:
                place = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                columns = [pa.array(np.concatenate([f[k] for f in found])) for k in (1, 2, 3, 4, 5)]
                yield pa.RecordBatch.from_arrays(
                    [marks.take(pa.array(place)), *columns, pa.nulls(len(place), pa.string()),
                     ids.take(pa.array(place))], NAMES)

    return stored(rows.select("mark", "id", "body").mapInArrow(scan, f"{SEGMENT}, id {id_type}"), label)


def finished(scan: DataFrame, changed: DataFrame, unchanged: dict[str, object], id_col: str) -> DataFrame:
    """One row per document: its values in ``changed`` (by ``mark``), or ``unchanged`` ones and
    the digest of the whole text where nothing was found."""
    results = changed.withColumnRenamed("mark", "of").withColumnRenamed("kept_sha256", "new_sha256")
    rows = scan.where("anchor IS NULL").join(results, F.col("mark") == F.col("of"), "left")
    return rows.select(
        F.col("id").alias(id_col), "size", *[F.coalesce(name, F.lit(value)).cast("long").alias(name) for name, value in unchanged.items()],
        F.coalesce("new_sha256", "sha256").alias("kept_sha256"))
