"""Prepare the documents table for training: filter, deduplicate, decontaminate, redact and mix.

``run`` applies the stages in order; each works on all documents that the one
before it kept, read back from the shared folder.  An empty table gives an empty
result.  Columns other than text, language and length stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm import decontaminate, language, mixing, secrets, simhash
from labourlens.llm.batches import written
from labourlens.llm.queries import TARGET_SHARES, quality_domains
from labourlens.operators.relational import ASC_NULLS_LAST, first_per_key


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, and name the language of those that have no label.

    Null texts and texts without letters have no language.
    """
    marked = language.identify(docs, language.train(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    return marked.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of several documents with that id, the one with the smallest text stays (null
    last).  Documents without an id belong to no group and stay.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, radius=3)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    order = [(column, ASC_NULLS_LAST) for column in ("text", *[c for c in docs.columns if c not in ("doc_id", "text")])]
    kept = first_per_key(docs.join(first, "doc_id"), ["doc_id"], order)
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    marked = decontaminate.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("n_hit = 0").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts; the documents stay."""
    return secrets.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its rate in the training mix; documents with rate 0 go."""
    model = mixing.train(docs, quality_domains(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return mixing.mix(docs, model, TARGET_SHARES).where("rate > 0").select(*docs.columns, "rate")


STAGES = [
    ("language", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of one tables folder after all stages, with their rates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
