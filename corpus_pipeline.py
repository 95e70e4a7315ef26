"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns
documents again, with the columns they came with.  The last one returns where
each piece of each document lies in the packed sequences.  Between stages the
documents are stored in the shared folder, so a lost executor never costs more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.llm.common import read_table
from listingkit.llm.exact import without_exact_duplicates
from listingkit.llm.mixing import plan_mix, with_repeats, word_count
from listingkit.llm.neardup import near_duplicates
from listingkit.llm.packing import pack_documents
from listingkit.llm.rules import judge, learn_rules
from listingkit.llm.tokens import default_tokenizer
from listingkit.plans.storage import forget_finished_plans, new_location, shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the stored labels."""
    model = learn_rules(docs, read_table(spark, tables_dir, "labels"))
    # The other columns travel in one, so that none can clash with the verdict's.
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    judged = judge(docs.select(rest, "text"), model).where("kept")
    return judged.select(*[F.col(c if c == "text" else f"rest.{c}") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; white space makes no difference."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The smallest doc_id of each group of near copies; repeated rows of it all stay."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix takes it, not at all included."""
    shared_folder(spark)
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    taken = with_repeats(docs, plan_mix(sizes), word_count()).where("__repeats > 0")
    repeated = taken.select("d.*", F.explode(F.sequence(F.lit(1), F.col("__repeats"))).alias("__time"))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece's place in sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces as stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        forget_finished_plans()
        docs = spark.read.parquet(folder)
    return docs
