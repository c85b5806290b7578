"""Training-data pipeline over the documents table.

Each stage takes (spark, docs, input_dir) and works on all documents that the stage
before it kept.  :func:`run` writes every stage's result to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import read_table
from martlake.llm.jobs import tokenizer_file
from martlake.llm.languages import UNDETERMINED, fit_languages, identify_language
from martlake.llm.packing import pack_documents
from martlake.llm.secrets import redact_secrets
from martlake.llm.similar_sets import similar_documents
from martlake.session import materialize

LEAST_SHARE = 0.4  # of a document's words that must be in one language


def keep_identified(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents in a known language; the others go.  A missing ``lang`` is filled in."""
    found = docs.withColumn("_found", identify_language(F.col("text"), fit_languages(docs)))
    kept = found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= LEAST_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = similar_documents(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def remove_secrets(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_secrets(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, packed into training sequences."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        return pack_documents(docs, file.read(), with_ids=True)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), name)
    return docs
