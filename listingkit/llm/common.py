"""What the text operators share: words, folds, labelled samples and Python batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of anything but ASCII white space.  ``bytes.split()`` cuts
# UTF-8 text at exactly these characters, and ``bytes.lower()`` lowers A-Z only.
WORD = r"[^\x20\x09-\x0D]+"

_shipped: set[str] = set()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id's decimal text, modulo ``parts``: a split that never moves a document."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def all_finite(vector: str) -> Column:
    """True for a vector with entries, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python workers then import it wherever they run, and keep what its
    modules cache from one task to the next.
    """
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = Path(__file__).resolve().parents[1]
        target = os.path.join(tempfile.mkdtemp(prefix="package-"), package.name)
        spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", package.parent, package.name))
        _shipped.add(app)


def add_text_columns(
    df: DataFrame,
    start: Callable[[], Callable[[list[bytes]], Sequence]],
    fields: Sequence[tuple[str, T.DataType]],
    text: str = "text",
) -> DataFrame:
    """``df`` with columns that Python computes from each whole text.

    ``start()`` runs once per task and returns a function from a list of
    UTF-8 texts (NULL as empty) to one array per new field.  Columns of ``df``
    that carry a new field's name are replaced.
    """
    ship_package(df.sparkSession)
    df = df.drop(*[name for name, _ in fields])
    schema = T.StructType(df.schema.fields + [T.StructField(name, kind) for name, kind in fields])
    at, names = df.columns.index(text), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of = start()
        for batch in batches:
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            new = [pa.array(values) for values in columns_of(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return df.mapInArrow(run, schema)


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those with the smallest hashes of ``key``: the same ones on every run.

    Only hashes up to a bound, set from the number of rows so that about half
    more than needed pass, are ordered.  So the task that takes the last step
    gets no more rows from a large table than from a small one.
    """
    place = F.xxhash64(key)
    share = (1.5 * rows + 100) / max(df.count(), 1)
    return df.where(place <= min(int(share * 2**64), 2**64 - 1) - 2**63).orderBy(place, key).limit(rows)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, the same ones on every run.

    ``learn`` says which ids may be learned from.  NULL labels and texts are
    left out.  Only the chosen ids (``rows`` of them at most, hence the
    broadcast) meet the documents, so no text is shuffled.
    """
    known = labels.where(learn & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = sample_rows(known, "doc_id", rows)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
