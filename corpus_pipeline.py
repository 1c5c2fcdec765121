"""Training corpus preparation: from raw documents to token ids.

STAGES lists the steps in order. Each takes ``(spark, docs, source_dir)`` and
returns the documents for the next step, with the columns of the documents
table; the last returns ids. ``run`` applies them one after another and keeps
each result in the shared folder, so that a later step never repeats an earlier
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm import decontamination, personal_data, pieces, quality_model, simhash
from ridestar.llm.bpe import default_tokenizer
from ridestar.llm.tables import read_table
from ridestar.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    labels = read_table(spark, source_dir, "labels").where(~quality_model.held_out("doc_id"))
    weights = quality_model.fit(docs, labels)
    scored = quality_model.scored(docs.select(F.struct("*").alias("doc"), "text"), weights)
    return scored.where(F.col("score") >= 0.3).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Among several rows with that id the text's hash decides, as it does in a
    group without any id. Groups that share an id stay apart.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = groups.groupBy("head").agg(F.min(order).alias("first"))
    keys = first.select(F.xxhash64("first.doc_id", "first.text_hash").alias("key"))
    keyed = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("key"), F.struct("*").alias("doc"))
    # Rows that are equal in id and text meet in one partition already, so this adds no shuffle.
    return keyed.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontamination.with_items(docs.select(F.struct("*").alias("doc"), "text"), read_table(spark, source_dir, "benchmark"))
    return found.where(F.size("items") == 0).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs.select(F.struct("*").alias("doc"), "text"))
    text = F.when(F.col("text").isNotNull(), F.col("found.masked"))
    changed = {"text": text, "n_chars": F.when(text.isNotNull(), F.length(text))}
    kinds = dict(docs.dtypes)
    return found.select(*[changed[c].cast(kinds[c]).alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    ids = pieces.encode_texts(docs.select("doc_id", "text"), default_tokenizer("piece_bpe_32k.model"))
    return ids.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, source_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
