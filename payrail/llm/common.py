"""What the text operators share: reading texts in Arrow batches, and staging.

Texts reach Python as UTF-8 bytes.  On bytes, ``split()`` and ``strip()`` know
exactly the ASCII white space (space and the characters 9 to 13), and
``translate`` lower-cases A-Z without touching other letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from payrail.config import new_work_dir

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Remove a query's shuffle files at its end, for work whose queries are not run again.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run what is inside with other session settings, then put the earlier ones back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that later
    uses and retries after a lost executor start from the written rows."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from the key's text."""
    return F.crc32(key.cast("string")) % folds


def map_texts(rows: DataFrame, fields: str, compute: Callable[[list], dict],
              text: str = "text") -> DataFrame:
    """Append the columns ``fields`` (DDL), computed from the texts of one Arrow batch.

    ``compute`` gets the batch's texts as bytes (null: empty) and returns one
    sequence per new column.  The text column itself is not returned.
    """
    added = T._parse_datatype_string(fields)
    kept = [c for c in rows.columns if c != text]
    schema = T.StructType([rows.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(kept)).to_pylist()]
            new = compute(texts)
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            columns += [pa.array(new[f.name], arrow.field(f.name).type) for f in added.fields]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.select(*kept, F.col(text).cast("binary")).mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", documents: int = 4000,
                    max_chars: int = 20_000) -> list[tuple[bytes, int]]:
    """(text, label) of at most ``documents`` labelled documents of at most
    ``max_chars`` characters, for fitting a classifier; chosen by the hash of their key.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(documents))
    rows = (docs.select(key, "text").where(F.length("text") <= max_chars).join(F.broadcast(chosen), key)
            .select(F.xxhash64(key).alias("_order"), key, F.col("text").cast("binary"), "_label").collect())
    return [(bytes(r.text), r._label) for r in sorted(rows, key=lambda r: (r._order, r[1]))]


def best_cut(values: np.ndarray, labels: np.ndarray) -> float:
    """The value that separates label 0 (below) from 1 with the fewest errors; the middle
    of the gap there.  With one label only, the middle of 0 and 1."""
    order = np.argsort(values, kind="stable")
    values, labels = np.asarray(values)[order], np.asarray(labels)[order]
    if not len(labels) or labels.min() == labels.max():
        return 0.5
    right = np.cumsum(1 - 2 * labels)
    right[:-1][np.diff(values) == 0] = -len(labels)
    best = int(np.argmax(right))
    return float(values[best:best + 2].mean())


def centred(values: np.ndarray, cut: float) -> np.ndarray:
    """Values from 0 to 1, bent so that ``cut`` becomes one half."""
    return np.where(values < cut, values / (2 * cut), 1 - (1 - values) / (2 * (1 - cut)))
