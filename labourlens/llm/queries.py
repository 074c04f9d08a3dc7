"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns one
row for each document, page or query.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm import (
    decontaminate,
    extract,
    language,
    lines,
    manifest,
    mixing,
    neighbours,
    perplexity,
    repeats,
    secrets,
    simhash,
    token_counts,
    whitening,
)
from labourlens.llm.batches import written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside fold 2 of 4."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.find_contamination(docs, _table(spark, tables_dir, "benchmark"), window=10)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, plain and encoded, with their places."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.KINDS],
        F.sha2(listed("plain_secrets"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


#: Domains of the label table and the share of tokens that each is to have in training data.
TARGET_SHARES = {"good": 0.9, "low": 0.1, "toxic": 0.0}


def quality_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` of labelled documents: toxic, low quality or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to draw every document so that good text makes up the target share and toxic text none."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = mixing.train(docs, quality_domains(_table(spark, tables_dir, "labels")))
    narrow = written(mixing.domain_shares(docs, model).drop("text"), "domain-shares")
    steps = mixing.fit_steps(narrow, model.domains, TARGET_SHARES)
    named = [F.get("shares", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(model.domains)]
    return narrow.select("doc_id", "n_tokens", *named, mixing.rate(steps).alias("rate"))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document; the vocabulary's folder is TOKENIZER_DIR by default."""
    pieces, endings = token_counts.read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, pieces, endings=endings).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = extract.extract_articles(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=50)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside fold 1 of 5."""
    docs = _table(spark, tables_dir, "documents")
    scored = perplexity.score_texts(docs, training=_fold("doc_id", 5) != 1)
    held_out = (_fold("doc_id", 5) == 1).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def manifest_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on copies of which a third had their text lower-cased."""
    docs = _table(spark, tables_dir, "documents")
    kept = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    arrived = F.when(_fold("doc_id", 3) == 0, lowered).otherwise(F.col("text"))
    leaf = manifest.digest_of(*kept, F.col("text"))
    proofs = manifest.dataset_manifest(docs, leaf, received=manifest.digest_of(*kept, arrived))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that at least three documents have."""
    kept = lines.remove_shared_lines(_table(spark, tables_dir, "documents"), least_chars=20, least_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, with their share of the variance."""
    embeddings = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(embeddings, most=8)
    if model is None:
        return embeddings.where("false").selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error"
        )
    rows = written(whitening.whiten(embeddings, model).drop("embedding"), "whitened")
    shares = F.array(*[F.lit(share).cast("double") for share in model.explained])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"),
    )
