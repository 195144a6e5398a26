"""From raw documents to training sequences: filter, remove duplicates, protect people, pack.

Every stage takes all documents that the one before kept. Stages are written as Parquet and
read again in between, so a run can be inspected, and a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm import near_duplicates, packing, quality_rules, repeated_passages, surrogates
from salescast.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage changed it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut out."""
    return _measured(repeated_passages.without_repeats(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data gives way to surrogates, keyed by SURROGATE_KEY or a random key for this run."""
    return _measured(surrogates.with_surrogates(docs, surrogates.surrogate_key()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are packed into training sequences by tokens; these hold the texts of their pieces.

    TOKENIZER_DIR names the folder with the vocabulary file.
    """
    return packing.training_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; stage results stay in a new folder of the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = workspace.run_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
