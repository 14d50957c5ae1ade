"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage except the last preserves its input columns. Null or empty texts are never flagged as toxic, contaminated
or containing secrets; they are duplicates of one another, and the retained one is packed as just the end token id.
Repeated rows are kept once, rows with a null ``doc_id`` are dropped during deduplication, and empty input produces
empty output. Texts are never truncated, and extra input columns do not collide with a stage's internal columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.decontamination import drop_contaminated
from signalframe.llm.jobs import END_ID, WINDOW, read_corpus_table
from signalframe.llm.near_duplicates import drop_near_duplicates
from signalframe.llm.packing import pack_chunks, tokenize_and_chunk
from signalframe.llm.secret_scan import (
    fit_secret_model,
    redact_secrets,
    auto_label_findings,
)
from signalframe.llm.tokenizer import get_default_tokenizer_path
from signalframe.llm.toxicity import drop_toxic, fit_lexicon
from signalframe.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``."""
    lexicon = fit_lexicon(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, lexicon)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and, if ``n_chars`` is present, recompute it for non-null texts."""
    redacted = redact_secrets(docs, fit_secret_model(auto_label_findings(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk's token ids, checksum and position in a sequence."""
    chunks = tokenize_and_chunk(docs, get_default_tokenizer_path(), WINDOW, END_ID)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")), WINDOW)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet and reading it back.

    Results are written to ``output_dir``, which defaults to a scratch directory under ``spark.checkpoint.dir``.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name)
    return docs
