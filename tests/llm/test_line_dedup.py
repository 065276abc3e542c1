"""Test cross-site line deduplication on sample documents and with estimates near the threshold."""

from pyspark.sql import functions as F

from tallymart.llm import line_dedup
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns

LONG_LINE = "long " * 200_000
# Each row: ID, site, text, and expected text after removing lines found on at least three sites.
ROWS = [
    (1, "a", "Sign up\nfirst\n\nSign up\nHouse line", "first\n\nHouse line"),
    (2, "b", f"  Sign up\r\n{LONG_LINE}\n\nsecond ", "\nsecond "),
    (3, "", f"Sign up\n{LONG_LINE}", ""),
    (4, "a", f"House line\nTwo sites\n{LONG_LINE}", "House line\nTwo sites"),
    (
        5,
        "a",
        f"House line\nsign up\n{LONG_LINE}!",
        f"House line\nsign up\n{LONG_LINE}!",
    ),
    (6, "b", "Two sites\n", "Two sites\n"),
    (7, None, "Two sites\nSign up", "Two sites"),
    (7, None, "Two sites\nSign up", "Two sites"),
    (7, "c", "Sign up\nanother text", "another text"),
    (None, "c", "no id\nSign up", "no id"),
    (8, "c", None, None),
    (9, "c", "", ""),
]


def table(spark):
    df = literal_table(
        spark, ROWS, "doc_id long, source string, text string, wanted string"
    )
    return with_conflicting_columns(df)


def test_removes_only_lines_reaching_min_sites(spark):
    cleaned_df = line_dedup.remove_boilerplate(table(spark), min_sites=3)
    assert cleaned_df.columns == [*table(spark).columns, "lines_removed"]
    removed_counts = [2, 2, 2, 1, 0, 0, 1, 1, 1, 1, 0, 0]
    expected = [
        (row[0], row[3], count, "mine") for row, count in zip(ROWS, removed_counts)
    ]
    assert_same_rows(
        cleaned_df["doc_id", "text", "lines_removed", "positions"], expected
    )


def test_drops_only_documents_emptied_by_line_removal(spark):
    cleaned_df = line_dedup.remove_boilerplate(
        table(spark), 3, count_as=None, drop_emptied=True
    )
    assert_same_rows(cleaned_df[["doc_id"]], [row[:1] for row in ROWS if row[0] != 3])


def test_can_preserve_original_of_syndicated_article(spark, as_if_large):
    article = "A title\n\nA story.\nSign up"
    null_id_text = "No id\nSign up"
    rows = [(i, f"site{i}", article) for i in (5, 3, None, 4)] + [
        (9, "a", "Own words\nSign up")
    ]
    rows += [(None, site, null_id_text) for site in "abc"]
    input_df = literal_table(spark, rows, "doc_id long, source string, text string")
    cleaned_df = line_dedup.remove_boilerplate(
        input_df, 3, drop_emptied=True, spare_originals=True
    )
    expected = [(3, article, 0), (9, "Own words", 1), *[(None, null_id_text, 0)] * 3]
    assert_same_rows(cleaned_df["doc_id", "text", "lines_removed"], expected)


def test_replaces_estimates_near_threshold_with_exact_counts(spark, as_if_large):
    # Line n appears on n sites, twice per site.
    lines_df = (
        spark.range(900, 1100).union(spark.range(100, 5000, 1200)).toDF("line_hash")
    )
    exploded_df = lines_df.withColumn(
        "n", F.explode(F.sequence(F.lit(0), 2 * F.col("line_hash") - 1))
    )
    occurrences_df = exploded_df.selectExpr("*", "n div 2 + line_hash * 10000 AS site")
    site_counts = collect_rows(
        line_dedup.find_cross_site_lines(occurrences_df, min_sites=1000, sketch_bits=8)
    )
    expected_near_threshold = [(n, n, True) for n in [*range(1000, 1100), 1300]]
    assert sorted(site_counts)[:-3] == expected_near_threshold
    assert [(n, is_exact) for n, _, is_exact in sorted(site_counts)[-3:]] == [
        (2500, 0),
        (3700, 0),
        (4900, 0),
    ]
