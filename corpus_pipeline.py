"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns them as vocabulary
pieces. ``folder`` holds the tables that a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.llm import decontaminate, language_crf, line_dedup, minhash_dedup, piece_lattice
from feederflow.llm.storage import joinable, limit_batches, stored


_ROW = "__row"
LEAST_SHARE = 0.4


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with row numbers, since ids may be null or repeated.

    They are stored with their numbers where they lie, so that a task that runs
    again finds the same ones.
    """
    return stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents whose row number is not in the one column of ``rows``."""
    rows = stored(rows.toDF(_ROW).distinct(), "dropped-documents")
    return numbered.join(joinable(rows, 16 * rows.count()), _ROW, "left_anti").drop(_ROW)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no known language, and label the others.

    Words of an unknown language are shared out evenly over all known ones; a
    document stays if one language has ``LEAST_SHARE`` of its words. Where
    ``lang`` is null, that language is filled in. Without any labelled document
    there is no language to learn; then only documents without letters are
    dropped.
    """
    limit_batches(spark)
    model = language_crf.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn(_ROW, language_crf.language_of(F.col("text"), model))
    kept = judged.where((F.col(_ROW).lang_pred != language_crf.UNDETERMINED) & (F.col(_ROW).score >= LEAST_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", F.col(_ROW).lang_pred)).drop(_ROW)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document holds; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = _numbered(docs)
    return _without(rows, minhash_dedup.near_duplicate_groups(rows, id_col=_ROW).where("not kept").select(_ROW))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _numbered(docs)
    return _without(rows, decontaminate.benchmark_matches(rows, benchmark, id_col=_ROW).select(_ROW))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Vocabulary pieces of every document."""
    limit_batches(spark)
    return piece_lattice.encode(docs, piece_lattice.Vocabulary.load(piece_lattice.default_model()))


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each one's result stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
