"""Removing runs of lines that occurred before, found by winnowing. Built-in functions only.

Each window of ``min_run`` lines selects its smallest line hash as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Two copies of a run of that length are thus guaranteed to
share a fingerprint. Positions are joined on their fingerprints, and the shared ones are extended to
the left and right into full windows. Each is compared with the earliest position that extends in the
same way, never with all of them, so boilerplate in a third of the corpus costs no more than other text.
A longer repeat is the union of its overlapping windows. A shorter one need not hold a fingerprint, so
those are found with windows of one line, in which every line selects itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import (
    apply_annotations,
    doc_id,
    row_key,
    unique_column_name,
)
from tillhouse.llm.execution import checkpoint_to_scratch
from tillhouse.operators.joins import lookup_join
from tillhouse.session import configure_skew_handling
from tillhouse.storage.scratch import release


def remove_repeated_lines(
    documents: DataFrame,
    min_run: int = 3,
    report: str | None = None,
    short_repeats: bool = False,
) -> DataFrame:
    """Delete from ``text`` every run of ``min_run`` or more lines that also starts at an earlier place.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one, and is judged on
    the input. Lines end at line feeds and are compared by their 64-bit hashes. Blank lines are not counted
    or compared, and go only when they lie inside a deleted run. ``report`` names a column to add, which lists
    the deleted lines' numbers from 0. With ``short_repeats``, every other later copy of a non-blank line
    goes too, whatever its length, so that only the first stays.

    Every row is returned. A null text stays null, and one that loses all its lines becomes empty. Repeated
    rows get the same result, different texts of one id are ordered by a hash, and a row without an id
    neither loses lines nor causes a loss. Work grows linearly with a text's length.
    """
    if min_run < 1:
        raise ValueError("A run has at least one line.")
    configure_skew_handling(documents.sparkSession)
    lengths = sorted({1, min_run}) if short_repeats else [min_run]
    fingerprints = [
        checkpoint_to_scratch(winnow(documents, length)) for length in lengths
    ]
    runs = checkpoint_to_scratch(
        reduce(
            DataFrame.union,
            map(
                _extend_fingerprints,
                map(_filter_shared_fingerprints, fingerprints),
                lengths,
            ),
        )
    )

    place = struct("doc_id", "row_key", "first_line")
    earliest = runs.groupBy("hashes").agg(F.min(place).alias("earliest"))
    later = lookup_join(runs, earliest, "hashes", "left_semi", col("earliest") < place)
    lines = later.select(
        "doc_id", "row_key", explode(sequence("first_line", "last_line")).alias("line")
    )
    notes = checkpoint_to_scratch(
        lines.groupBy("doc_id", "row_key").agg(
            sort_array(collect_set("line")).alias("lines")
        )
    )
    release(*fingerprints, runs)

    removed = report or unique_column_name(documents, "removed")
    none = array().cast("array<int>")
    cleaned = _delete_lines(
        apply_annotations(
            documents, notes, lambda note: {removed: coalesce(note["lines"], none)}
        ),
        removed,
    )
    return cleaned if report else cleaned.drop(removed)


def winnow(documents: DataFrame, min_run: int) -> DataFrame:
    """One row per selected line: its hash as ``fingerprint``, and the lines ``around`` it, among which it is ``at``."""

    def hashed(line: Column, number: Column) -> Column:
        return when(
            line.rlike(r"\S"),
            struct(number.alias("number"), xxhash64(line).alias("hash")),
        )

    def selected(start: Column) -> Column:
        return start + _leftmost_minimum(F.slice(lines, start + 1, min_run)["hash"])

    def described(position: Column) -> Column:
        before = least(position, lit(min_run - 1))
        around = F.slice(lines, position - before + 1, before + min_run)
        return struct(
            lines[position]["hash"].alias("fingerprint"),
            before.alias("at"),
            around.alias("around"),
        )

    filled = array_compact(transform(split("text", "\n"), hashed))
    lined = documents.filter(doc_id().isNotNull()).select(
        doc_id(), row_key().alias("row_key"), filled.alias("lines")
    )
    lines = col("lines")
    starts = when(size(lines) >= min_run, sequence(lit(0), size(lines) - min_run))
    positions = array_distinct(transform(starts, selected))
    return lined.select("doc_id", "row_key", inline(transform(positions, described)))


def _leftmost_minimum(hashes: Column) -> Column:
    return (array_position(hashes, array_min(hashes)) - 1).cast("int")


def _filter_shared_fingerprints(fingerprints: DataFrame) -> DataFrame:
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return lookup_join(fingerprints, shared, "fingerprint", "left_semi")


def _extend_fingerprints(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Extend each fingerprint both ways, into every window that selected it."""
    shifted = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), size("around") - min_run))
    )
    window = F.slice("around", col("shift") + 1, min_run)
    return shifted.filter(
        col("shift") + _leftmost_minimum(window["hash"]) == col("at")
    ).select(
        window["hash"].alias("hashes"),
        "doc_id",
        "row_key",
        window[0]["number"].alias("first_line"),
        window[min_run - 1]["number"].alias("last_line"),
    )


def _delete_lines(marked: DataFrame, removed: str) -> DataFrame:
    name = unique_column_name(marked, "lines")
    lines, touched = col(name), size(removed) > 0
    kept = array_except(sequence(lit(0), size(lines) - 1), removed)
    text = when(
        touched, array_join(transform(kept, lambda number: lines[number]), "\n")
    ).otherwise(col("text"))
    return (
        marked.withColumn(name, when(touched, split("text", "\n")))
        .withColumn("text", text)
        .drop(name)
    )
