"""Exact duplicates: one row of all documents with the same text stays.

Texts are equal when they agree in everything but ASCII white space.
Documents are grouped by a 128-bit hash of what remains *and* by its bytes, so
two texts whose hashes collide never share a group.  Tasks merge their own
copies before anything is shuffled, so a text that a third of all documents
share reaches its group as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.llm.common import read_table
from listingkit.plans.storage import shared_folder


def _bare(text: str = "text"):
    """What is compared: the text without ASCII white space."""
    bare = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\f\r":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def _points(text: str = "text"):
    return F.coalesce(F.char_length(text), F.lit(0))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    The longest original text of a group stays, then the smallest doc_id.  A
    NULL text counts as empty, so all empty texts form one group.  Repeated
    rows each count and each get a row.
    """
    texts = documents.select(
        "doc_id",
        _bare().alias("bare"),
        _points().alias("points"),
    ).withColumn("hash", F.unhex(F.md5("bare")))
    shared_folder(documents.sparkSession)
    digest = F.sha2("bare", 256).alias("text_sha256")
    members = texts.select("doc_id", "hash", "points", digest).checkpoint()
    groups = texts.groupBy("hash", "bare").agg(F.count(F.lit(1)).alias("group_size")).select("hash", digest, "group_size")
    keepers = members.groupBy("hash", "text_sha256").agg(
        F.min(F.struct(-F.col("points"), "doc_id"))["doc_id"].alias("keep_id")
    )
    keepers = groups.join(keepers, ["hash", "text_sha256"])
    return members.join(keepers, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay: one for each text, chosen as above, with all its columns.

    Of repeated rows one stays, and of all NULL and blank texts too.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), _bare().alias("bare"), _points().alias("points"))
    groups = rows.groupBy(F.unhex(F.md5("bare")).alias("hash"), "bare")
    return groups.agg(F.min_by("row", F.struct(-F.col("points"), "row.doc_id")).alias("row")).select("row.*")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
