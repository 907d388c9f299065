"""Jobs that apply the corpus operators to full tables with the project's standard settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text), each as ``<name>.parquet``. When given a ``model_dir``, a job loads the model saved
there, and only fits and saves a new one if none exists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe
from reelrank.llm.archive_reader import locate_records, read_records, resolve_revisits
from reelrank.llm.archive_writer import PAGE_ID_HEADER, write_archives
from reelrank.llm.grid_join import find_near_duplicate_vectors
from reelrank.llm.jaccard_join import find_near_duplicate_groups
from reelrank.llm.language_id import LanguageModel, fit_languages, identify_languages
from reelrank.llm.lexical_index import build_index
from reelrank.llm.lexical_search import search
from reelrank.llm.line_dedup import remove_boilerplate
from reelrank.llm.model_store import load_or_fit_model
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality import QualityModel, fit_quality, score_quality
from reelrank.llm.secret_candidates import RULE_KINDS
from reelrank.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    fit_scanner,
    format_spans,
    bootstrap_findings,
)
from reelrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from reelrank.llm.vocabulary import load_vocabulary
from reelrank.llm.whitening import Whitening, fit_whitening, whiten
from reelrank.llm.winnowing import fingerprint_documents
from reelrank.sources.storage import materialize, resolve_output_dir

TOXIC_FROM = 0.7
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int = 3, fold: int = 1) -> Column:
    """Return whether ``doc_id`` hashes to the fold held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count, group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to ``output_dir`` as web archives, then read back and list the records.

    Revisit records get the payload size, digest and page id of the record they refer to.
    """
    archive_dir = resolve_output_dir(spark, output_dir)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_records(locate_records(spark, archive_dir)).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
        "error",
    )
    resolved = resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
        "error",
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir), threshold)


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)

    def fit() -> ToxicityModel:
        return fit_toxicity(docs, training_labels(spark, data_dir))

    model = load_or_fit_model(spark, ToxicityModel, model_dir, fit)
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""
    docs = _read_texts(spark, data_dir)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    scanner = load_or_fit_model(
        spark, SecretScanner, model_dir, lambda: fit_scanner(bootstrap_findings(docs))
    )
    return find_secrets(docs, scanner).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, and its checksum."""
    vocabulary = load_vocabulary(PACKING_VOCABULARY, tokenizer_dir)
    return pack_documents(
        _read_texts(spark, data_dir), vocabulary, END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def boilerplate_free_texts(
    spark: SparkSession, data_dir: str, min_sites: int = 10
) -> DataFrame:
    """Remove lines that appear in at least ``min_sites`` sources from each document."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), min_sites
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return fingerprint_documents(_read_texts(spark, data_dir)).drop("text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return bpe.round_trip(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = 0.5,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each document's expected grade and whether P(grade >= 1) meets ``min_probability``.

    Labels map to grade 0 for low quality, 1 for high quality but toxic, and 2 otherwise.
    """
    docs = _read_texts(spark, data_dir)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )

    def fit() -> QualityModel:
        return fit_quality(
            docs, training_labels(spark, data_dir).withColumn("grade", grade)
        )

    model = load_or_fit_model(spark, QualityModel, model_dir, fit)
    return score_quality(docs, model, min_grade=1).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= min_probability).alias("kept"),
        is_held_out().alias("held_out"),
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 16,
    model_dir: str | None = None,
) -> DataFrame:
    """Project the embeddings onto the top principal components, each scaled to unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = load_or_fit_model(
        spark, Whitening, model_dir, lambda: fit_whitening(embeddings, n_components)
    )
    return whiten(embeddings, model, drop_vectors=True)


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 per benchmark item, to find likely contamination."""
    index = build_index(_read_texts(spark, data_dir))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"), k)


def document_languages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(n_folds=4, fold=2)
    train_docs = docs.filter(~held_out)
    model = load_or_fit_model(
        spark, LanguageModel, model_dir, lambda: fit_languages(train_docs)
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_margin").alias("margin"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
