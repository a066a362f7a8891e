"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result as Parquet in the shared folder and reads it again for
the next, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from lakeshore.llm.vocabulary import vocabulary_file
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on ``labels`` doesn't find toxic."""
    labelled = read_input(spark, sf_dir, "labels").select("doc_id", "toxic")
    return toxicity.clean_texts(docs, toxicity.train(*toxicity.sample_labelled(docs, labelled)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, also where a row is repeated with its id or no copy has one."""
    copies = exact_duplicates.exact_duplicates(docs).filter("NOT kept").select(
        F.col("doc_id").alias("copy_id"), F.unhex("text_sha256").alias("copy_text")).distinct()
    each = docs.select(
        F.struct("*").alias("row"), "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_text"))
    return each.join(copies, same, "left_anti").dropDuplicates(["doc_id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles; those without an id stay."""
    copies = near_duplicates.near_duplicates(docs).filter("NOT kept").select(
        F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_text")).distinct()
    same = (F.col("doc_id") == F.col("copy_id")) & (F.xxhash64("text") == F.col("copy_text"))
    return docs.join(copies, same, "left_anti")


def mix_qualities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and as many good ones again as bring good text to 90 % of all words.

    A rate of 1.3 repeats three documents in ten, chosen by a hash of the id.
    """
    labelled = read_input(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("domain"))
    rates = mixing.mixing_rates(docs, labelled, {0: 0.1, 1: 0.9}, lowest=1.0)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    times = rates.select("doc_id", F.floor(F.col("rate") + chance).cast("int").alias("times"))
    again = times.filter("times > 1").groupBy("doc_id").agg(F.max("times").alias("times"))
    each = docs.select(F.struct("*").alias("row"), "doc_id").join(again, "doc_id", "left")
    return each.select("row", F.explode(F.sequence(F.lit(1), F.coalesce("times", F.lit(1))))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of 2048."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_qualities),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = new_workspace(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
