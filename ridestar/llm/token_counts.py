"""Tokens per document by a two-tier lookup, without shuffling the corpus's words.

The first tier is a table of the commonest words and their numbers of tokens,
made once and broadcast. Its words are counted in a sample of SAMPLED documents
drawn from the whole table; which words it holds decides only how fast texts
are counted. Words outside it are encoded by the worker that meets them, which
remembers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestar.llm.bpe import LONGEST, default_tokenizer, read_vocabulary, worker_encoder
from ridestar.llm.tables import read_table


#: Documents in which common words are counted (about), and words that are broadcast (at most).
SAMPLED, FREQUENT = 10_000, 50_000


def frequent_lengths(docs: DataFrame, vocabulary: bytes, text_col: str = "text", sampled: int = SAMPLED,
                     frequent: int = FREQUENT) -> dict[str, int]:
    """Number of tokens of each of the commonest words, the space before it included.

    A word is what stands between two spaces, with its punctuation. Words
    longer than LONGEST characters or found once aren't listed.
    """
    share = min(1.0, sampled / max(docs.count(), 1))
    word = F.explode(F.split(text_col, " ")).alias("word")
    counts = docs.select(text_col).sample(share, seed=42).select(word).where(
        F.length("word").between(1, LONGEST)).groupBy("word").count().where("count > 1")
    # At most ``frequent`` short strings reach the driver.
    common = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(frequent).collect()]
    words = [w for w in common if not w[0].isspace()]
    encoded = Tokenizer.from_buffer(vocabulary).encode_batch_fast([" " + w for w in words], add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(words, encoded)}


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """The same rows with the number of tokens of ``text_col`` as column ``name``.

    Counts are those of the tokenizers library without begin, end or padding
    tokens; null and empty texts have 0. A column called ``name`` is replaced;
    all other columns, of any name and type, stay as they are. ``docs`` is read
    twice, first for the sample of its words.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = read_vocabulary(tokenizer_path)
    shared = sc.broadcast((vocabulary, frequent_lengths(docs, vocabulary, text_col)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(shared.value[0], len)
        if not encoder.words.known:
            encoder.words.known = shared.value[1]
            encoder.words.update(shared.value[1])
        for texts in batches:
            yield pd.Series([sum(encoder.parts(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(name, counted(F.col(text_col)))


def token_count_table(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None,
                      limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    One row per row of the documents table; a null text counts as empty.
    """
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = count_tokens(docs, tokenizer_path or default_tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
