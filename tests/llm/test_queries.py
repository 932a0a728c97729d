"""Tests for the predefined queries and the corpus pipeline."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_toxic_text
from tests.support import assert_matches_sql, collect_sorted
from tillhouse.llm import packing, queries, statements
from tillhouse.llm.tokens import pack_ids, resolve_tokenizer_path
from tillhouse.storage.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
REFERENCE_SQL = {
    queries.repeated_word_removal: statements.REPEATED_WORD_REMOVAL,
    queries.repeated_line_removal: statements.REPEATED_LINE_REMOVAL,
    queries.top_inner_products: statements.TOP_INNER_PRODUCTS,
    queries.archive_round_trip: statements.ARCHIVE_ROUND_TRIP,
}


def write_tables(spark, output_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        frame(spark, tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir("0.001")), data_dir("0.001"), REFERENCE_SQL[query]
    )


@pytest.mark.parametrize(
    "query",
    [*REFERENCE_SQL, queries.piece_round_trip, corpus_pipeline.run],
    ids=lambda q: q.__name__,
)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.01],
        [1.0, 1.0],
        None,
        [None, 1.0],
        [float("inf"), 1.0],
        [float("nan"), 1.0],
        [3e38, 1.0],
    ]
    result_df = queries.top_inner_products(
        spark, write_tables(spark, tmp_path, embeddings=list(enumerate(vectors)))
    )
    assert collect_sorted(result_df) == [(0, 1, 1, 32 * 64 - 64)]


def test_line_dedup_also_removes_one_and_two_line_repeats(spark, tmp_path):
    texts = ["a\nb\n\nc", "b", "own\na\nb\n\nend\nown", "a\nb\n\nc", None]
    expected = list(enumerate([texts[0], "", "own\n\nend", "", None]))
    source_dir = write_tables(
        spark,
        tmp_path,
        documents=[(doc_id, text, None) for doc_id, text in enumerate(texts)],
    )
    assert (
        collect_sorted(
            queries.repeated_line_removal(spark, source_dir), "doc_id", "text"
        )
        == expected
    )
    docs = queries.read_table(spark, source_dir, "documents")
    assert (
        collect_sorted(
            corpus_pipeline.remove_repeated_lines(spark, docs, source_dir),
            "doc_id",
            "text",
        )
        == expected
    )


def test_each_pipeline_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: make_toxic_text(rng, 60) if doc_id % 5 == 4 else random_text(rng, 60)
        for doc_id in range(300)
    }
    footer = "\n".join(random_text(rng, 2) for _ in range(3))
    long_text = random_text(rng, 2_000)
    passage = random_text(rng, 51)
    texts |= {
        400: f"{random_text(rng, 30)}\n{footer}",
        401: f"own words\n{footer}",
        402: long_text,
        403: f"{long_text} more",
    }
    texts |= {
        404: f"{random_text(rng, 90)} [{passage}]",
        405: f"({passage})",
        **dict(enumerate(EDGE_CASE_TEXTS, start=500)),
    }
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*texts.items(), (0, texts[0]), (None, "no id")]
    ]
    source_dir = write_tables(
        spark,
        tmp_path,
        labels=[(doc_id, int(doc_id % 5 == 4)) for doc_id in range(200)],
    )

    docs = with_conflicting_columns(frame(spark, rows, TABLE_SCHEMAS["documents"]))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, source_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = dict(collect_sorted(docs, "doc_id", "text"))
    assert texts.keys() - stage_outputs["toxicity"].keys() == set(range(4, 300, 5))
    assert stage_outputs["line_dedup"] == stage_outputs["toxicity"] | {401: "own words"}
    assert stage_outputs["line_dedup"].keys() - stage_outputs[
        "simhash_near_dedup"
    ].keys() == {403, 501, 502, 503}
    assert stage_outputs["suffix_array_dedup"] == stage_outputs[
        "simhash_near_dedup"
    ] | {405: "()"}
    assert docs.filter("n_chars is distinct from length(text)").isEmpty()

    pieces_df = corpus_pipeline.pack_sequences(spark, docs, source_dir)
    assert collect_sorted(pieces_df.filter("piece = 0"), "doc_id") == list(
        zip(stage_outputs["suffix_array_dedup"])
    )


def test_pipeline_outputs_token_sequences_of_cleaned_text(spark, tmp_path):
    rng = random.Random(0)
    long_text = random_text(rng, 80)
    short_text = random_text(rng, 20)
    source_dir = write_tables(
        spark,
        tmp_path,
        documents=[(1, long_text, None), (2, f"{short_text}\n{long_text}", None)],
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    first_ids, second_ids = (
        [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_OF_DOCUMENT]
        for text in (long_text, short_text)
    )
    [sequence] = packing.assemble_sequences(
        corpus_pipeline.run(spark, source_dir)
    ).collect()
    assert (sequence.token_ids, sequence.offsets) == (
        pack_ids(first_ids + second_ids),
        [0, len(first_ids)],
    )
