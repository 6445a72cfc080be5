"""Ready-to-run queries ``f(spark, data_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, lexical_search, line_dedup, mixing, ngram_model, personal_data, quality, secret_scan, shingle_join, toxicity, vector_search, warc
from shoplens.llm.tables import hash_remainder
from shoplens.session import new_workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat another line, near copies included."""
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighing 1, 2, 3 in turn, takes of each document."""
    return mixing.mixing_plan(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learnt from four fifths of the labelled ones."""
    statistics = quality.statistics_table(_table(spark, data_dir, "documents"))
    model = quality.fit_quality(statistics, quality_labels(spark, data_dir))
    return _folded(quality.score_quality(statistics, model), 5, 0)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels a model may learn from: doc_id and label."""
    return _table(spark, data_dir, "labels").where(hash_remainder("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))


def _folded(scores: DataFrame, divisor: int, remainder: int) -> DataFrame:
    held_out = hash_remainder("doc_id", divisor) == remainder
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys, tokens and long hexadecimal strings in every document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a bigram model of six sevenths of them."""
    documents, held_out = _table(spark, data_dir, "documents"), hash_remainder("doc_id", 7) == 2
    scores = ngram_model.score_ngrams(documents, ngram_model.fit_ngrams(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), vector_search.fit_index(vectors))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, with the questions' ids."""
    return decontamination.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, learnt from three quarters of the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(hash_remainder("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label")))
    return _folded(toxicity.score_toxicity(documents, model), 4, 2)


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the web archive holds it: archived, rewritten record by record and read back."""
    folder = new_workspace(spark, "web-archive")
    warc.write_pages(_table(spark, data_dir, "pages"), f"{folder}/streams")
    records = warc.read_records(warc.normalise(spark, f"{folder}/streams", f"{folder}/records"), payload=False)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
