"""Test language identification against a brute-force reference and on held-out documents."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymart.llm import language, queries
from tallymart.llm.corpus import held_out, read_corpus_table
from tallymart.sources.tables import literal_table, table_path
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import documents, generate_text, with_conflicting_columns

SYLLABLES = {"ka": "ka lo mi ne su", "sch": "sch ung tä ver ich", "ru": "да не"}


def top_ngrams(texts: list[str], size: int) -> list[str]:
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def make_labelled_df(spark, rows):
    return literal_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (lang, generate_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    invalid_examples = [(None, "qqq qqq"), ("none", None), ("none", "123")]
    return language.learn_profiles(
        make_labelled_df(spark, examples + invalid_examples), size=50
    )


def test_scores_match_out_of_place_distance(spark, examples, profiles):
    rng = random.Random(2)
    texts = [
        generate_text(rng, n, " ".join(SYLLABLES.values())).title() + "!1"
        for n in range(1, 40)
    ]
    ngrams_by_lang = {
        lang: top_ngrams([t for label, t in examples if label == lang], 50)
        for lang in SYLLABLES
    }

    def predict_language(text: str) -> tuple[str, float]:
        doc_ngrams = top_ngrams([text], 50)
        distance, lang = min(
            (
                sum(
                    abs(p.index(g) - i) if g in p else 50
                    for i, g in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, p in ngrams_by_lang.items()
        )
        return lang, 1 - distance / (50 * len(doc_ngrams))

    predictions_df = language.identify(documents(spark, texts), profiles).drop("text")
    assert_same_rows(
        predictions_df, [(i, *predict_language(text)) for i, text in enumerate(texts)]
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    texts = [None, "", " \n", "12 + 3", "\u0301", "\U0001f600", "qqq"]
    input_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "score", F.lit("old")
    )
    predictions_df = language.identify(input_df, profiles)
    assert collect_rows(predictions_df["lang_pred", "score"]) == [("und", 0)] * 6 + [
        ("ka", 0)
    ]


def test_classifies_long_text_without_truncation(spark, profiles):
    rng = random.Random(3)
    text = (
        generate_text(rng, 250_000, SYLLABLES["ka"])
        + " "
        + generate_text(rng, 700_000, SYLLABLES["sch"])
    )
    assert (
        language.identify(documents(spark, [text]), profiles).first()["lang_pred"]
        == "sch"
    )


def test_breaks_ties_by_language_name(spark):
    identical_profiles = language.learn_profiles(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    predictions_df = language.identify(
        documents(spark, ["same words"] * 2), identical_profiles
    )
    assert collect_rows(predictions_df["lang_pred", "score"]) == [("a", 1)] * 2


def test_filter_drops_only_texts_matching_no_language(spark, examples, profiles):
    input_df = documents(
        spark, [examples[0][1], "\u6f22\u5b57", None, "42", examples[-1][1]]
    )
    assert collect_rows(language.filter_identified(input_df, profiles)[["doc_id"]]) == [
        (0,),
        (4,),
    ]
    empty_profiles = language.learn_profiles(make_labelled_df(spark, []))
    assert language.identify(input_df, empty_profiles).first()["lang_pred"] == "und"
    assert language.filter_identified(input_df, empty_profiles).count() == 3


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    ground_truth_df = read_corpus_table(spark, small_tables, "documents")
    result_df = queries.language_id(spark, small_tables)
    rows = result_df.join(ground_truth_df, "doc_id").collect()
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in rows
    )
    is_correct = [row["lang"] == row["lang_pred"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.99 * len(is_correct)

    mislabelled_df = ground_truth_df.withColumn(
        "lang", F.when(held_out(), "zz").otherwise(F.col("lang"))
    )
    mislabelled_df.repartition(5).write.parquet(table_path(str(tmp_path), "documents"))
    assert_same_rows(queries.language_id(spark, str(tmp_path)), collect_rows(result_df))
