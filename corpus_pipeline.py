"""Five-stage pipeline that transforms raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns, so any stage can be
run independently. Empty input produces empty output. See the operators' docstrings for other edge cases.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when, xxhash64

from mergemart.llm.batches import unique_column_name
from mergemart.llm.decontamination import drop_contaminated
from mergemart.llm.language import fit_language_model, filter_by_language
from mergemart.llm.packing import fill_sequences, plan_sequences
from mergemart.llm.pii import replace_pii
from mergemart.llm.queries import TOKENIZER_FILE, read_table, get_surrogate_secret
from mergemart.llm.simhash import drop_near_duplicates
from mergemart.llm.tokenization import Tokenizer
from mergemart.session import build_session, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no letters or where no language learned from ``lang`` labels covers half the text."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the lowest ``doc_id``."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified documents."""
    spans_col = unique_column_name(docs, "spans")
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        replace_pii(docs, get_surrogate_secret(spark), spans=spans_col)
        .withColumn("n_chars", n_chars)
        .drop(spans_col)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per training sequence, with ``token_ids`` and each piece's document, source, start and length.

    No sequence contains two documents with the same source or text. Documents without tokens are excluded.
    """
    tokenizer = Tokenizer.load(TOKENIZER_FILE)
    # Include the text hash in the key to distinguish rows with the same doc_id but different text.
    keyed_df = docs.select(
        struct("doc_id", xxhash64("text").alias("digest")).alias("document"),
        "text",
        "source",
    )
    token_counts_df = keyed_df.withColumns(
        {"n_tokens": tokenizer.count("text"), "cluster": col("document.digest")}
    )
    return fill_sequences(
        plan_sequences(token_counts_df, key="document"),
        keyed_df,
        tokenizer,
        key="document",
    ).select(
        "sequence_id",
        "n_tokens",
        col("pieces.document.doc_id").alias("doc_ids"),
        col("pieces.source").alias("sources"),
        col("pieces.token_start").alias("token_starts"),
        col("pieces.n_tokens").alias("piece_lengths"),
        "token_ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
