"""The corpus pipeline: from raw documents to encoded training text in five stages.

Each stage takes the session, the documents that its predecessor kept, and the folder of the other tables.
Its result is written as Parquet and read again before the next one starts, so a failed run loses one
stage at most. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm import byte_bpe, line_dedup, mixing, near_duplicates, toxicity
from aeris.llm.words import tokenizer_file
from aeris.session import stored
from aeris.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model trained on the labelled ones does not reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~toxicity.held_out("doc_id")))
    rejected = toxicity.score_documents(docs, model).where("predicted = 1").select("doc_id").distinct()
    return docs.join(stored(rejected, "toxic-documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites repeat; `n_chars` follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, on runs of five words."""
    groups = near_duplicates.group_near_duplicates(docs)
    copies = stored(groups.where("NOT kept").select("doc_id").distinct(), "near-duplicate-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target shares of their sources, repeated where a source is to have more than it holds."""
    return mixing.mix(docs)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as four little-endian bytes each, and their number."""
    encoded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
