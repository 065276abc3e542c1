"""Test each corpus pipeline stage on synthetic documents with injected defects."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tallymart.sources.tables import literal_table
from tests.comparing import collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 3000) for doc_id in range(12)}
    rows = [
        (i, f"{text}\nkalo mine", "xx", f"site{i}", 0)
        for i, text in clean_texts.items()
    ]
    rows += [
        (20, None, "xx", "a", 0),
        (21, "1 2 3", "xx", "a", 0),
        (22, "\u6f22", None, "a", 0),
    ]
    syndicated_text = generate_text(rng, 3000)
    syndicated_ids = range(50, 62)
    rows += [(i, syndicated_text, "xx", f"site{i}", 0) for i in syndicated_ids]
    rows += [
        (40, clean_texts[0], None, None, None),
        (41, clean_texts[1] + " su", "xx", "a", 0),
        rows[2],
    ]
    docs_df = with_conflicting_columns(literal_table(spark, rows, SCHEMA))
    columns, ids_by_stage = docs_df.columns, []
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs_df = function(spark, docs_df, "")
        assert docs_df.columns == columns
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs_df[["doc_id"]]))
        )

    ids_with_duplicate = sorted([*clean_texts, 2])
    assert ids_by_stage == [
        [*ids_with_duplicate, 40, 41, *syndicated_ids],
        [*ids_with_duplicate, 40, 41, 50],
        [*clean_texts, 50],
    ]
    retained_rows = sorted(collect_rows(docs_df["doc_id", "text", "n_chars"]))
    expected_texts = clean_texts | {50: syndicated_text}
    assert retained_rows == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert {piece.doc_id for piece in pieces_df.collect()} == set(expected_texts)


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_texts_and_null_columns(spark, name, function):
    docs_df = literal_table(
        spark, [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2], SCHEMA
    )
    result_df = function(spark, with_conflicting_columns(docs_df), "")
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    # Nine of the fifteen texts contain a letter; the fifteen yield eleven distinct fingerprints.
    assert per_doc_df.count() == {"language_id": 18, "simhash_near_dedup": 11}.get(
        name, 30
    )


def test_run_leaves_only_final_output_in_shared_directory(
    spark, monkeypatch, awkward_corpus, tmp_path
):
    monkeypatch.setattr(
        "tallymart.sources.scratch._shared_root", lambda _: str(tmp_path)
    )
    assert corpus_pipeline.run(spark, awkward_corpus).count() > 30
    assert len(list(Path(tmp_path).iterdir())) == 1


def test_run_on_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
