"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the ``documents`` schema, with ``n_chars`` recomputed from the updated text.

Every stage processes full texts of any length, accepts nulls in any column, ignores columns outside
the ``documents`` schema, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import jobs
from reelrank.llm.jaccard_join import drop_near_duplicates
from reelrank.llm.line_dedup import remove_boilerplate
from reelrank.llm.packing import pack_documents
from reelrank.llm.secret_scan import fit_scanner, redact_secrets, bootstrap_findings
from reelrank.llm.toxicity import fit_toxicity, score_toxicity
from reelrank.llm.vocabulary import load_vocabulary
from reelrank.sources.storage import temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents that score below the toxicity threshold.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    training_docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(training_docs, jobs.training_labels(spark, sf_dir))
    scored = score_toxicity(_select_document_columns(docs), model)
    return _select_document_columns(scored.filter(F.col("toxicity") < jobs.TOXIC_FROM))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines and drop documents that become blank as a result.

    An article syndicated across many sites keeps its body; the next stage deduplicates the copies.
    Null texts, empty texts and duplicate rows are preserved.
    """
    cleaned = remove_boilerplate(_select_document_columns(docs), copies_count_once=True)
    is_emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return _select_document_columns(cleaned.filter(~is_emptied))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Null and empty texts match nothing and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, preserving all rows including duplicates. Null text stays null."""
    docs = _select_document_columns(docs)
    masked = redact_secrets(docs, fit_scanner(bootstrap_findings(docs)))
    return _select_document_columns(masked.withColumn("text", F.col("redacted")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their ids.

    Null text is packed as an empty string. Duplicate rows are each packed.
    """
    return pack_documents(
        docs, load_vocabulary(jobs.PACKING_VOCABULARY), jobs.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the ``documents`` columns to avoid name collisions with a stage's own columns."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    return docs.select("doc_id", "text", "lang", "source", n_chars)
