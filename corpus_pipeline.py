"""From raw documents to token ids for training, in five stages.

Each stage gets the documents its predecessor kept, as a table, and decides over all of
them. All stages but the last return the columns of `documents`. A NULL text is kept as a
document without text: it is never toxic, a copy or a leak, and becomes empty when personal
data is removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm import byte_bpe, decontamination, minhash, personal_data, toxicity
from dimtrail.llm.tables import stored


#: Documents that Spark hands to a Python worker at once. Its default of 10,000 rows suits
#: narrow rows; of long texts, several such batches exceed a small executor's memory.
TEXTS_AT_ONCE = 1000


def _hand_over_few_texts(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose expected severity stays below the rejection threshold."""
    _hand_over_few_texts(spark)
    model = toxicity.fit(toxicity.labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return toxicity.score(docs, model).where(F.col("severity") < toxicity.REJECT_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    _hand_over_few_texts(spark)
    return docs.join(minhash.near_duplicates(docs).where("not kept"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark items."""
    _hand_over_few_texts(spark)
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that disclose it by their kind."""
    _hand_over_few_texts(spark)
    clean = personal_data.redact(personal_data.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text decoded from them."""
    _hand_over_few_texts(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
