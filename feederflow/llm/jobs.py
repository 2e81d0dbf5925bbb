"""Corpus jobs over stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.llm import (
    block_topk,
    decontaminate,
    feistel_shards,
    fingerprints,
    hard_negatives,
    language_crf,
    licence_rules,
    line_dedup,
    minhash_dedup,
    piece_lattice,
    pii_surrogates,
    suffix_dedup,
    whitening,
)
from feederflow.llm.storage import limit_batches


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents on shingles of four words."""
    return minhash_dedup.near_duplicate_groups(_table(spark, folder, "documents"), minhash_dedup.MinHashSettings(shingle_words=4))


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that an earlier one holds."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents shuffled into eight shards of equal row counts."""
    text = F.col("text").cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return feistel_shards.shuffled_shards(docs, ["doc_id"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector over all vectors."""
    vectors = block_topk.integer_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=64)
    found = block_topk.top_inner_products(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _held_out():
    """Every fifth document by checksum of its id; never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = language_crf.train(docs.where(~_held_out()))
    found = language_crf.identify(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    found = decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("cover").alias("cover"), F.sum("changed_slots").alias("changed_slots"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: bytes = b"feederflow") -> DataFrame:
    """All documents with personal data replaced; pass a secret ``key`` in production."""
    return pii_surrogates.pseudonymised(_table(spark, folder, "documents"), key)


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Documents as vocabulary pieces, with the checksum of the text they decode to."""
    docs = _table(spark, folder, "documents")
    vocabulary = piece_lattice.Vocabulary.load(model_file or piece_lattice.default_model())
    decoded = piece_lattice.decode(piece_lattice.encode(docs, vocabulary), vocabulary, "decoded")
    return decoded.withColumn("text_crc32", F.crc32(F.col("decoded").cast("binary"))).drop("decoded")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in documents."""
    return licence_rules.recognised_licences(_table(spark, folder, "documents"))


def passage_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte passages of earlier ones."""
    kept = suffix_dedup.without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector.

    A seventh of the labels is moved on by one first, as labels in use are
    never free of errors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents, and how well they tell an edited text from another one.

    The edited text ends, for its last quarter, like the next document begins.
    """
    text = F.coalesce("text", F.lit(""))
    docs = fingerprints.with_next(_table(spark, folder, "documents"), "doc_id", {"text": text, "fingerprint": fingerprints.fingerprint(text)})
    length, changed = F.length("text").cast("bigint"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - changed), F.left("next_text", changed))
    marked = docs.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return marked.select(
        "doc_id", length.alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading principal components of every vector, whitened."""
    found = whitening.whitened_components(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", "explained", "identity_error")
