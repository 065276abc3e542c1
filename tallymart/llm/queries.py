"""Queries that run the text operators with their standard settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    language,
    licenses,
    line_dedup,
    simhash,
    top_k_search,
    url_filter,
)
from tallymart.llm.corpus import (
    held_out,
    packing_manifest,
    read_corpus_table,
    read_tokenizer,
)
from tallymart.sources.tables import literal_table

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each document's license with a classifier trained on the built-in examples."""
    model = licenses.train(licenses.built_in_examples(spark))
    findings = licenses.scan(read_corpus_table(spark, tables_dir, "documents"), model)
    return findings.withColumn("families", F.array_join("families", ","))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's language using profiles learned from the training split."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(documents.filter(~held_out()))
    predictions = language.identify(documents.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the URL filter rules to each page. Pages that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    pages = read_corpus_table(spark, tables_dir, "pages")
    verdicts = url_filter.apply_rules(pages, url_filter.index_rules(rules))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    documents = read_corpus_table(spark, tables_dir, "documents")
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        (F.length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash.near_duplicates(
        read_corpus_table(spark, tables_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate and markup."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, tables_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_id", "lines_shared", "lines_marked"
    )


def cross_site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document's text."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    cleaned = line_dedup.remove_boilerplate(
        documents.select("doc_id", "source", "text")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return cleaned.select("doc_id", "source", "text", n_chars, "lines_removed")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the latest document with identical text, which is the one retained."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    dedup_results = exact_dedup.exact_duplicates(documents, keep="largest")
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbors of every 50th id, with vectors quantized to 1/256."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", top_k_search.quantise("embedding", 256)
    )
    return top_k_search.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def sequence_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer_dir
    )
