"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, and pack into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``. Intermediate results are checkpointed as Parquet in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillhouse.llm import lines, packing, queries, simhash, suffix_dedup, toxicity
from tillhouse.llm.documents import unique_column_name
from tillhouse.llm.execution import checkpoint_to_scratch
from tillhouse.storage.scratch import release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier using the confirmed toxic documents in ``labels``, and drop documents it predicts as toxic."""
    model = queries.toxicity_model(docs, queries.read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        toxicity.score(docs, model, output=score_col)
        .filter(col(score_col) < queries.TOXIC_FROM)
        .drop(score_col)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. All documents are retained, even if their text becomes empty."""
    return _refresh_char_count(
        lines.remove_repeated_lines(docs, queries.REPEAT_LINES, short_repeats=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.NEAR_BITS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove byte substrings that occur in an earlier document. All documents are retained, and null text stays null."""
    return _refresh_char_count(
        suffix_dedup.strip_repeated_text(docs, queries.REPEAT_BYTES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a training sequence and offset.

    The pieces keep their ``token_ids``, which ``packing.assemble_sequences`` concatenates into one row per sequence.
    """
    return packing.pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``, and return the packed pieces with their token ids."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
