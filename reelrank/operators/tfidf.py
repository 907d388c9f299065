"""TF-IDF model over the unigrams and bigrams of film descriptions.

It is computed with joins rather than with ``pyspark.ml.feature``, whose vectorizer keeps a capped
vocabulary in one process and whose IDF gives zero weight to terms that occur in every document.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import remove_stop_words, stem, tokenize, word_ngrams
from reelrank.operators.partitioning import lookup_join, spread
from reelrank.operators.similarity.neighbors import search
from reelrank.operators.similarity.vectors import Vectors, pack_vectors
from reelrank.sources.storage import (
    is_committed,
    materialize,
    release_shuffles,
    temporary_tables,
    write_table,
)


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms. Bigrams are built last, so they span removed stop words."""

    stop_words: Collection[str] = ()
    stemmed: bool = False
    pairs: bool = True

    @cached_property
    def terms(self) -> Column:
        """The unigrams of the ``text`` column followed by its bigrams, including duplicates."""
        tokens = remove_stop_words(tokenize(F.col("text")), self.stop_words)
        return word_ngrams(
            stem(tokens) if self.stemmed else tokens, 1, 2 if self.pairs else 1
        )

    def count_terms(self, texts: DataFrame) -> DataFrame:
        """Return ``(key, term, term_count)`` for ``(key, text)`` rows with unique keys."""
        key = texts.columns[0]
        # Shuffling whole texts by their key is cheaper than shuffling the terms to count them.
        terms = spread(texts.toDF(key, "text"), key).withColumn(
            "term", F.explode(self.terms)
        )
        return terms.groupBy(key, "term").agg(F.count("*").alias("term_count"))

    def document_frequencies(self, texts: DataFrame) -> DataFrame:
        """Return ``(term, df)`` for ``(key, text, times)`` rows, weighting each by ``times``."""
        repartitioned = spread(texts.toDF("key", "text", "times"), "key")
        terms = repartitioned.withColumn(
            "term", F.explode(F.array_distinct(self.terms))
        )
        return terms.groupBy("term").agg(F.sum("times").alias("df"))


def idf(n_docs: int) -> Column:
    """Return the smoothed inverse document frequency for the ``df`` column (always at least 1)."""
    return F.log((1 + n_docs) / (1 + F.col("df"))) + 1


@dataclass(frozen=True, eq=False)
class TextIndex:
    """A corpus and the TF-IDF model fitted on it.

    ``corpus`` has one row per document, with a unique ``row_order`` and a ``description``.
    Everything else is derived from it lazily, or read from ``folder`` for a saved index.
    """

    corpus: DataFrame
    analyzer: Analyzer
    folder: str | None = None
    stored_vectors: Vectors | None = None
    known_counts: DataFrame | None = None

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether a :meth:`save` to ``folder`` has completed."""
        summary_path = f"{folder}/summary"
        return (
            is_committed(spark, summary_path)
            and not spark.read.parquet(summary_path).isEmpty()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save`."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"{folder} holds no finished text index")
        summary = spark.read.parquet(f"{folder}/summary").first()
        analyzer = Analyzer(tuple(summary.stop_words), summary.stemmed, summary.pairs)
        return cls(spark.read.parquet(f"{folder}/corpus"), analyzer, folder)

    def save(self, folder: str) -> Self:
        """Write the corpus, weights and model under ``folder`` and return the stored index."""
        spark = self.corpus.sparkSession
        if self.is_saved(spark, folder):
            # Invalidate the summary first so that a partially overwritten index cannot be loaded.
            write_table(spark.range(0), f"{folder}/summary")
        corpus = write_table(self.corpus, f"{folder}/corpus")
        write_table(self.weights, f"{folder}/weights")
        self.save_model(folder)
        return TextIndex(corpus, self.analyzer, folder)

    def save_model(self, folder: str) -> DataFrame:
        """Write the model for vectorizing new text, ``summary`` last, and return the vocabulary."""
        vocabulary = write_table(self.vocabulary, f"{folder}/vocabulary")
        summary = _matrix_shape(self.n_docs, vocabulary).withColumns(
            {
                "stop_words": F.lit(sorted(self.analyzer.stop_words)).cast(
                    "array<string>"
                ),
                "stemmed": F.lit(self.analyzer.stemmed),
                "pairs": F.lit(self.analyzer.pairs),
                "fit_id": F.lit(uuid4().hex),
            }
        )
        write_table(summary, f"{folder}/summary")
        return vocabulary

    def has_texts_of(self, corpus: DataFrame) -> bool:
        """Return whether ``corpus`` has the same rows and descriptions as this index."""
        return corpus.count() == self.n_docs and self._new_texts(corpus).isEmpty()

    def refitted(self, corpus: DataFrame) -> Self:
        """Return an index refitted on ``corpus``, tokenizing only new or changed texts."""
        changed = materialize(self._new_texts(corpus))
        unchanged = corpus.select("row_order").join(changed, "row_order", "left_anti")
        reused = self.weights.select("row_order", "term", "term_count").join(
            unchanged, "row_order"
        )
        counts = materialize(reused.union(self.analyzer.count_terms(changed)))
        return TextIndex(corpus, self.analyzer, known_counts=counts)

    @cached_property
    def n_docs(self) -> int:
        """The number of documents, including those with no terms."""
        return self.corpus.count()

    @cached_property
    def vocabulary(self) -> DataFrame:
        """``(term, df, idf)`` for every term, with no document frequency cutoffs."""
        if self.folder:
            return self.corpus.sparkSession.read.parquet(f"{self.folder}/vocabulary")
        return self._frequencies.withColumn("idf", idf(self.n_docs))

    @property
    def shape(self) -> DataFrame:
        """The shape of the document-term matrix as a single ``(n_docs, n_terms)`` row."""
        return _matrix_shape(self.n_docs, self.vocabulary)

    @cached_property
    def weights(self) -> DataFrame:
        """L2-normalized TF-IDF weights as ``(row_order, term, term_count, df, term_id, weight)``.

        Only terms that occur in more than one document have a ``term_id``.
        """
        if self.folder:
            return self.corpus.sparkSession.read.parquet(f"{self.folder}/weights")
        # Most terms occur once, so filtering them out greatly shrinks the right side of the join.
        shared_terms = self._frequencies.filter(F.col("df") > 1)
        term_ids = materialize(
            shared_terms.withColumn("term_id", F.monotonically_increasing_id())
        )
        postings = self._counts.join(term_ids, "term", "left").fillna({"df": 1})
        raw_weight = self._raw_weight
        l2_norm = F.sqrt(
            F.sum(raw_weight * raw_weight).over(Window.partitionBy("row_order"))
        )
        return spread(postings, "row_order").withColumn("weight", raw_weight / l2_norm)

    @cached_property
    def vectors(self) -> Vectors:
        """The document vectors used for pairwise similarity."""
        if self.stored_vectors:
            return self.stored_vectors
        return pack_vectors(
            _postings(self.weights, "row_order", "term_id", self._raw_weight)
        )

    def search(self, texts: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` documents per ``(key, text)`` as ``(seed, rank, neighbor, cosine)``.

        Queries are vectorized without refitting the model; out-of-vocabulary terms are dropped.
        """
        query_counts = materialize(self.analyzer.count_terms(texts))
        query_terms = query_counts.select("term").distinct()
        hits = materialize(lookup_join(self.weights, query_terms, "term", "left_semi"))
        in_vocab_counts = lookup_join(
            query_counts, hits.select("term", "df").distinct(), "term"
        )
        queries = _postings(in_vocab_counts, texts.columns[0], "term", self._raw_weight)
        documents = _postings(hits, "row_order", "term", F.col("weight"))
        return search(
            pack_vectors(queries), pack_vectors(documents, normalize=False), k
        )

    def _new_texts(self, corpus: DataFrame) -> DataFrame:
        texts = corpus.select("row_order", "description")
        indexed_texts = self.corpus.select(F.struct(*texts.columns).alias("known"))
        return texts.join(
            indexed_texts, F.struct(*texts.columns) == F.col("known"), "left_anti"
        )

    @cached_property
    def _counts(self) -> DataFrame:
        """Term counts, computed in one pass and reused for frequencies, weights and vectors."""
        return self.known_counts or materialize(
            self.analyzer.count_terms(self.corpus.select("row_order", "description"))
        )

    @property
    def _frequencies(self) -> DataFrame:
        return self._counts.groupBy("term").agg(F.count("*").alias("df"))

    @property
    def _raw_weight(self) -> Column:
        return F.col("term_count") * idf(self.n_docs)


def build_corpus_vectors(corpus: DataFrame, analyzer: Analyzer) -> Vectors:
    """Build :class:`TextIndex` vectors and delete the much larger intermediate data from disk."""
    spark = corpus.sparkSession
    with temporary_tables(spark) as retain:
        vectors = TextIndex(corpus, analyzer).vectors
        release_shuffles(spark)
        return Vectors(retain(vectors.distinct), retain(vectors.members))


def build_pooled_vectors(texts: DataFrame, analyzer: Analyzer) -> Vectors:
    """Build one TF-IDF vector per key from ``(key, text)`` rows, pooling each key's texts."""
    terms = texts.toDF("item", "text").select(
        "item", F.explode(analyzer.terms).alias("term")
    )
    counts = materialize(
        terms.groupBy("item", "term").agg(F.count("*").alias("term_count"))
    )
    frequencies = counts.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("term_count") * idf(counts.select("item").distinct().count())
    shared_term = F.when(F.col("df") > 1, F.col("term"))
    term_stats = lookup_join(counts, frequencies, "term").withColumn(
        "term", shared_term
    )
    return pack_vectors(spread(_postings(term_stats, "item", "term", weight), "item"))


def find_frequent_terms(
    texts: DataFrame, analyzer: Analyzer, share: float, error: float
) -> DataFrame:
    """Return ``(term, df_estimate)`` for terms in at least ``share`` of the ``(key, text)`` rows.

    Each batch emits only terms that occur in more than an ``error`` fraction of its rows, so the
    long tail is never shuffled. Estimates undercount by at most ``error`` times the number of
    texts, and terms within ``error`` of the ``share`` threshold may also be returned.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch["terms"].flatten())
            frequent = counts.filter(
                pc.greater(counts.field("counts"), error * batch.num_rows)
            )
            yield pa.record_batch(frequent.flatten(), names=["term", "n"])

    return (
        spread(texts.toDF("key", "text"), "key")
        .select(F.array_distinct(analyzer.terms).alias("terms"))
        .mapInArrow(count_batches, "term string, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("df_estimate"))
        .filter(F.col("df_estimate") >= (share - error) * texts.count())
    )


def _postings(terms: DataFrame, key: str, feature: str, weight: Column) -> DataFrame:
    return terms.select(key, feature, weight, "df").toDF(
        "item", "feature", "weight", "frequency"
    )


def _matrix_shape(n_docs: int, vocabulary: DataFrame) -> DataFrame:
    return vocabulary.agg(
        F.lit(n_docs).cast("long").alias("n_docs"), F.count("*").alias("n_terms")
    )
