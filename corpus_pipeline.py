"""Cleans a document table for language-model training and tokenises it.

Each stage takes ``(spark, docs, sf_dir)``: the session, the documents that the
stage before kept, and the folder that holds the side tables ``labels`` and
``benchmark``. All stages but the last return rows of ``docs`` unchanged, with
all their columns; from no rows comes no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.llm.bpe import encode_documents, tokenizer_path
from wikimaint.llm.decontamination import clean_documents
from wikimaint.llm.near_duplicates import one_of_each_group
from wikimaint.llm.quality import fit_quality, quality_score
from wikimaint.llm.text import load, written
from wikimaint.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is at most one half, the score that tells nothing;
    without labels all stay. Null and empty texts are scored too, and repeated rows alike."""
    model = fit_toxicity(docs, load(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(spark, model, F.col("text")) <= 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half; without labels all stay.
    Null and empty texts are scored too, and repeated rows alike."""
    model = fit_quality(docs, load(spark, sf_dir, "labels"))
    return docs.filter(quality_score(spark, model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Texts without words resemble
    nothing and stay, rows without id too; of rows with one id, one stays."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Null and empty texts contain none,
    and items without words are in no document."""
    return clean_documents(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every document that is left; a null text counts as empty."""
    return encode_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
