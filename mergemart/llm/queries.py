"""Predefined jobs over a directory of corpus tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url), stored as ``<name>.parquet``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, lower, lpad, size, struct

from mergemart.llm.decontamination import flag_contamination
from mergemart.llm.embedding_dedup import cluster_embeddings
from mergemart.llm.language import fit_language_model, identify_language
from mergemart.llm.packing import compute_document_stats, plan_sequences
from mergemart.llm.pii import SPANS_COLUMN, replace_pii
from mergemart.llm.sampling import in_fold
from mergemart.llm.simhash import simhash_clusters
from mergemart.llm.tokenization import Tokenizer
from mergemart.llm.toxicity import fit_toxicity_model, score_toxicity
from mergemart.llm.url_filters import ALLOW, BLOCK, apply_url_rules

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SECRET_CONF_KEY = "spark.mergemart.pii.secret"
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_INSECURE_DEFAULT_SECRET = "not a secret"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the configured surrogate key. If unset, fall back to a public key that allows dictionary attacks."""
    secret = spark.conf.get(SECRET_CONF_KEY, _INSECURE_DEFAULT_SECRET)
    if secret == _INSECURE_DEFAULT_SECRET:
        log.warning(
            "%s is not set, so surrogates are keyed by a public value", SECRET_CONF_KEY
        )
    return secret.encode()


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how document chunks are packed into sequences, keeping sources and SimHash clusters separate."""
    return plan_sequences(
        compute_document_stats(
            read_table(spark, data_dir, "documents"), Tokenizer.load(TOKENIZER_FILE)
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the best-matching item and its position."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "cues"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash, its cluster, and whether deduplication keeps it."""
    clusters = simhash_clusters(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.withColumns(
        {"fingerprint": hex_fingerprint, "kept": col("doc_id") == col("component_id")}
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count within its label, its cluster, and whether deduplication keeps it."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, get_surrogate_secret(spark)).withColumn(
        "n_replaced", size(SPANS_COLUMN)
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to mark each page as allowed or blocked."""
    rule_structs = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(array(rule_structs)))
        .toDF("host", "path", "verdict")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
