"""Each text operator applied to its whole table, with the settings for production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.alignment import align, weigh_links
from docshift.llm.decontamination import benchmark_matches
from docshift.llm.encoding import decode, encode
from docshift.llm.extraction import extract_text
from docshift.llm.language import identify_language, train_language
from docshift.llm.mixing import draw_mix
from docshift.llm.modelling import score_texts
from docshift.llm.negatives import hard_negatives
from docshift.llm.neighbours import nearest
from docshift.llm.quality import score_quality, train_quality
from docshift.llm.secrets import KINDS, secret_spans
from docshift.llm.simhash import near_duplicates
from docshift.llm.texts import is_held_out
from docshift.llm.toxicity import score_toxicity, train_toxicity
from docshift.sources.tables import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _digest(parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", parts).cast("binary"), 256)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality; one fifth of the documents is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    scores = score_quality(docs, train_quality(docs, _table(spark, sf_dir, "labels")))
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(_table(spark, sf_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector gets the next label first, so that near vectors of
    another label exist."""
    vectors = _table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; one tenth of the documents is held out from learning."""
    held_out = is_held_out(F.col("doc_id"), 10)
    found = score_texts(_table(spark, sf_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; one fifth of the documents is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    found = identify_language(docs, train_language(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, next to its source's size and target."""
    return draw_mix(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document; `base_sha256` covers the known formats alone."""
    found = secret_spans(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        _digest(written(base)).alias("base_sha256"),
        F.concat_ws(",", written(F.col("secrets"))).alias("spans"),
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the bytes that decoding them gives."""
    found = decode(encode(_table(spark, sf_dir, "documents")))
    written = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document, and how common their links are."""
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = align(_table(spark, sf_dir, "documents")).withColumn("groups_sha256", digest).drop("groups")
    return weigh_links(found).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic; one fifth of the documents is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    scores = score_toxicity(docs, train_toxicity(docs, _table(spark, sf_dir, "labels")))
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items word by word, and which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
