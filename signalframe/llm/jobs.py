"""Jobs that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.llm.block_max_search import quantize, top_k
from signalframe.llm.decontamination import detect_contamination
from signalframe.llm.language_id import fit_language_model, identify_languages
from signalframe.llm.licenses import find_licenses
from signalframe.llm.near_duplicates import cluster_near_duplicates
from signalframe.llm.packing import pack_chunks, tokenize_and_chunk
from signalframe.llm.secret_scan import (
    MODEL_KIND,
    RULES,
    find_secrets,
    fit_secret_model,
    auto_label_findings,
)
from signalframe.llm.tokenizer import get_default_tokenizer_path
from signalframe.llm.toxicity import THRESHOLD, fit_lexicon, score_toxicity
from signalframe.llm.url_filter import extract_alias_links, apply_url_rules
from signalframe.sources.tables import create_small_table

# Hold out a quarter of the documents from training to evaluate classifier accuracy.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"

WINDOW, END_ID = 1024, 0

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and token id checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        documents, tokenizer_path or get_default_tokenizer_path(), WINDOW, END_ID
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        ),
        WINDOW,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and report the span and coverage of its longest match."""
    license_matches = find_licenses(read_corpus_table(spark, data_dir, "documents"))
    longest_expr = "get(filter(matches, found -> found.matched_words = array_max(matches.matched_words)), 0) AS longest"
    return license_matches.selectExpr("*", longest_expr).selectExpr(
        "doc_id",
        "longest.license",
        "coalesce(longest.coverage, 0) AS coverage",
        "longest.start",
        "longest.end",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict every document's language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(f"NOT {HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "ambiguous"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the rule-based findings."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = find_secrets(documents, fit_secret_model(auto_label_findings(documents)))
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    rule_spans_expr = format_spans(
        f"filter(spans, span -> span.kind != '{MODEL_KIND}')"
    )
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({rule_spans_expr}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lexicon on three quarters of the labels and score every document for toxicity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}"),
    )
    return score_toxicity(documents, lexicon).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which item it matches."""
    return detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the rule that matches its URL, falling back to rules that match its aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_small_table(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return apply_url_rules(pages, rules, extract_alias_links(pages))
