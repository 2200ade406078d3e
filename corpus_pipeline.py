"""From raw documents to training tokens, a stage at a time.

Each stage is a function of (spark, docs, source_dir) over what the one before
it kept.  All but the last return the columns of ``documents``; the last adds
the token ids.  Models are fitted on the stage's own input, labels come from
the ``labels`` table and benchmark items from ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_texts, read_vocabulary
from starloom.llm.decontamination import find_benchmark_items
from starloom.llm.jaccard_join import similar_documents
from starloom.llm.language_id import UNDETERMINED, identify_language, train_language_model
from starloom.llm.quality import score_quality, train_quality_model
from starloom.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop null texts, those without letters, and those that fit no language of the documents."""
    model = train_language_model(docs)
    found = identify_language(docs, model, prefix="__lang_")
    return found.where((F.col("__lang_pred") != UNDETERMINED) & (F.col("__lang_fit") >= model.least_fit)).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier holds for bad."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = score_quality(docs, train_quality_model(docs, labels), score="__quality")
    return scored.where(F.col("__quality") >= 0.5).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id stay or go together; rows without one stay.
    """
    groups = similar_documents(docs.select("doc_id", "text"))
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, even slightly changed."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_benchmark_items(docs, benchmark, matches="__matches")
    return found.where(F.size("__matches") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add every document's token ids and their number."""
    return encode_texts(docs, read_vocabulary()).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared folder and read back."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
