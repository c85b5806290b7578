"""One function per text job, ``(spark, input_dir) -> DataFrame``.

``input_dir`` holds ``documents``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Tokenizer files are read from the folder ``tokenizers``, by default the one that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martlake.llm.common import read_table
from martlake.llm.divergence import source_divergence
from martlake.llm.fingerprints import fingerprint_report
from martlake.llm.html_text import page_texts
from martlake.llm.languages import language_report
from martlake.llm.licences import licence_report
from martlake.llm.neighbours import embedding_neighbours
from martlake.llm.packing import pack_documents
from martlake.llm.pieces import token_digests
from martlake.llm.secrets import secret_report
from martlake.llm.similar_sets import similar_documents
from martlake.llm.spellings import spelling_variants
from martlake.llm.url_filter import url_report

# Sites and folders with a fixed verdict; the longest rule that fits an address decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def piece_tokens(spark: SparkSession, input_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and what they decode to, as digests."""
    return token_digests(read_table(spark, input_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def find_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in every document."""
    return secret_report(read_table(spark, input_dir, "documents"))


def find_licences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence names and short notices in every document."""
    return licence_report(read_table(spark, input_dir, "documents"))


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Language of every document."""
    return language_report(read_table(spark, input_dir, "documents"))


def extract_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_table(spark, input_dir, "pages"))


def fingerprint_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited version."""
    return fingerprint_report(read_table(spark, input_dir, "documents"))


def pack_sequences(spark: SparkSession, input_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents cut and packed into training sequences."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), "rb") as file:
        return pack_documents(read_table(spark, input_dir, "documents"), file.read())


def search_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding."""
    return embedding_neighbours(read_table(spark, input_dir, "embeddings"))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their word triples."""
    return similar_documents(read_table(spark, input_dir, "documents"))


def judge_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which web pages to leave out, by site rules and the words in their addresses."""
    return url_report(read_table(spark, input_dir, "pages"), SITE_RULES)


def compare_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """How differently the sources of each language use words, and the words that set them apart."""
    return source_divergence(read_table(spark, input_dir, "documents"))


def group_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of all documents with the spelling that each probably stands for."""
    return spelling_variants(read_table(spark, input_dir, "documents"))
