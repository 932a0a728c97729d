"""Predefined corpus jobs that read Parquet tables from a directory and return compact, verifiable reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    coalesce,
    col,
    crc32,
    floor,
    isnotnull,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    split,
    transform,
    when,
)

from tillhouse.llm import (
    lines,
    packing,
    piece_coding,
    recompression,
    simhash,
    suffix_dedup,
    toxicity,
    vector_search,
    warc,
)
from tillhouse.llm.execution import repartition_small_table
from tillhouse.llm.piece_model import read_model
from tillhouse.llm.tokens import ID_BYTES, resolve_tokenizer_path
from tillhouse.storage.scratch import create_scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SHINGLE_WORDS, NEAR_BITS = 4, 4
REPEAT_BYTES = 50
REPEAT_WORDS = 13
REPEAT_LINES = 3
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20
FOLDS, TOXIC_FROM = 5, 0.5


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def _sha256(column: str | Column) -> Column:
    return sha2(column, 256)


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ``doc_id`` in its connected component."""
    documents = repartition_small_table(read_table(spark, source_dir, "documents"))
    groups = simhash.find_near_duplicate_groups(documents, SHINGLE_WORDS, NEAR_BITS)
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def _count_removed_units() -> Column:
    return aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def repeated_byte_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document counts and output hashes."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(documents, REPEAT_BYTES).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        _count_removed_units().alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and report per-document counts and output hashes."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return recompression.remove_repeated_words(
        documents, REPEAT_WORDS, keep_spacing=False
    ).select(
        "doc_id",
        "n_words",
        _count_removed_units().alias("n_removed"),
        _sha256("kept_text").alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines and multi-line sequences removed."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    with_line_counts = documents.withColumn(
        "n_lines", coalesce(array_size(split("text", "\n")), lit(0)).cast("long")
    )
    return lines.remove_repeated_lines(
        with_line_counts, REPEAT_LINES, report="removed_lines", short_repeats=True
    ).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit in one sequence, each with its ``token_ids`` and their checksum."""
    vocabulary_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = packing.tokenize_into_pieces(
        repartition_small_table(documents),
        vocabulary_path,
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's sequence assignment, with a checksum in place of its token IDs."""
    return packing.pack_pieces(
        token_pieces(documents, tokenizer_dir).drop("token_ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into 4,096-token sequences."""
    return packing_plan(read_table(spark, source_dir, "documents"), tokenizer_dir)


def piece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token IDs and decoded text."""
    model = read_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return piece_coding.round_trip(
        repartition_small_table(read_table(spark, source_dir, "documents")), model
    ).select(
        "doc_id",
        (octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantize embeddings and return the top 20 inner-product matches for every 20th one, excluding itself."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"),
            floor(component.cast("double") * VECTOR_SCALE),
        )

    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return vector_search.search(vector_search.build_index(vectors), queries, NEIGHBOURS)


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, and report the records read back."""
    archive_dir = create_scratch_folder(spark)
    warc.write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding the held-out fold. Negative labels are only used to estimate the class prior."""
    train_labels = labels.filter(isnotnull("doc_id") & ~_is_held_out())
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = doc_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0
    return toxicity.train(
        documents.filter(~_is_held_out()), doc_labels.filter("toxic = 1"), prior
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it is in the 20% holdout set."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(
        documents, toxicity_model(documents, read_table(spark, source_dir, "labels"))
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
