"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every result is written to the shared scratch
folder and read back, so losing an executor recomputes at most one stage's tasks.

All stages handle nulls in any column, empty and very long texts, duplicate rows and empty input.
The first three preserve their input columns, including any extra ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import language, line_dedup, simhash
from tallymart.llm.corpus import packing_manifest, read_corpus_table
from tallymart.sources.scratch import discard, stage_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Language profiles are learned from all labelled documents, then each text is classified
    independently.
    """
    return language.filter_identified(docs, language.learn_profiles(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars`.

    If a text would lose every line, as with a syndicated article, the copy with the smallest id is
    kept intact and its duplicates are dropped. Null and empty texts pass through unchanged.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs, count_as=None, drop_emptied=True, spare_originals=True
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates: the document with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return a manifest of each chunk's position."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
        discard(previous_docs)
    return docs
