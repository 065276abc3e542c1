"""Corpus table readers and settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import packing
from tallymart.llm.vocabulary import Vocabulary, parse_vocabulary
from tallymart.sources import files
from tallymart.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table from `tables_dir`."""
    return spark.read.parquet(
        files.require_path(spark, table_path(tables_dir, name), f"{name} table")
    )


def read_tokenizer(name: str, folder: str | None = None) -> Vocabulary:
    """Read a tokenizer file from a local folder on the driver, by default $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return parse_vocabulary(Path(folder, name).read_text(encoding="utf-8"))


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set for testing language profiles."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the corpus's tokenizer, without a shuffle if their layout allows."""
    vocabulary = read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack(documents, vocabulary, END_OF_DOCUMENT_ID, in_place=True)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and replace each chunk's token ids with a CRC32 checksum."""
    return pack_documents(documents, tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
