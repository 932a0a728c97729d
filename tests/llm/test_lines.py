import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    frame,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted
from tillhouse.llm.lines import remove_repeated_lines, winnow


def brute_force(rows, min_run):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for indices in zip(*(nonblank_indices[offset:] for offset in range(min_run))):
            run = tuple(lines[i] for i in indices)
            removed.update(range(indices[0], indices[-1] + 1) if run in seen else ())
            seen.add(run)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_all_repeated_runs_even_when_first_match_differs(spark, min_run):
    rng = random.Random(min_run)
    texts = [
        "\n".join(rng.choices([*"abcdé", "", " "], k=rng.randint(1, 25)))
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    assert collect_sorted(remove_repeated_lines(frame(spark, rows), min_run)) == list(
        brute_force(rows, min_run)
    )


def test_short_repeats_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(map(str, rng.choices(range(300), k=rng.randint(1, 6)))))
        for doc_id in range(150)
    ]
    first_doc_by_line = {
        line: doc_id for doc_id, text in reversed(rows) for line in text.split()
    }
    deduped_rows = collect_sorted(
        remove_repeated_lines(frame(spark, rows), short_repeats=True)
    )
    assert sorted(
        (line, doc_id) for doc_id, text in deduped_rows for line in text.split()
    ) == sorted(first_doc_by_line.items())


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    run = "a\nb\n\nc"
    rows = [(None, run), (5, run), (5, run), (7, f"x\n{run}\n"), (8, run), (9, None)]
    result_df = remove_repeated_lines(
        with_conflicting_columns(frame(spark, rows)), report="gone"
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "gone"]
    assert collect_sorted(result_df, "doc_id", "text", "gone") == sort_rows(
        [
            (None, run, []),
            (5, run, []),
            (5, run, []),
            (7, "x\n", [1, 2, 3, 4]),
            (8, "", [0, 1, 2, 3]),
            (9, None, []),
        ]
    )


def test_deduplicates_very_long_text_without_python_udfs(spark):
    lines = "\n".join(map(str, range(60_000)))
    docs = frame(spark, [(1, f"{lines}\nmiddle\n{lines}\nend")])
    result_df = remove_repeated_lines(docs)
    assert collect_sorted(result_df) == [(1, f"{lines}\nmiddle\nend")]
    assert not any(
        keyword in get_physical_plan(df)
        for df in (result_df, winnow(docs, 3))
        for keyword in ("Python", "Arrow")
    )
