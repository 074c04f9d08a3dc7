"""Mix documents to target shares of domains that each document belongs to in part.

A softmax classifier, fitted to labelled documents, gives every document a
probability of each domain.  Document rates (how often a document is to be
drawn) start at 1 and follow the projected gradient of the squared relative
deviation between expected domain tokens and their targets.  A rate depends
only on its document's probabilities and on the steps so far, so that an
iteration is one aggregation with a handful of sums for the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from labourlens.llm.batches import add_columns, slices, written


@dataclass(frozen=True)
class DomainClassifier:
    """``weights[features[f], k]`` adds to the score of domain ``k`` if a text has feature ``f``."""

    domains: list[str]
    features: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray

    def score(self, found: list[int]) -> np.ndarray:
        """Probabilities of the domains for a text with the features ``found``."""
        scores = self.bias + self.weights[found].sum(axis=0)
        shares = np.exp(scores - scores.max())
        return shares / shares.sum()


def features(words: list[str]) -> set[str]:
    """A text's words, their beginnings and their ends, each once."""
    own = set(words)
    return own | {f"{w[:5]}-" for w in own if len(w) > 5} | {f"-{w[-2:]}" for w in own if len(w) > 2}


def train(
    docs: DataFrame,
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    domain: str = "domain",
    sample_rows: int = 8000,
    most_features: int = 3000,
) -> DomainClassifier:
    """Fit to a bounded sample: the ``sample_rows`` labelled documents with the smallest id hashes.

    Keeps the ``most_features`` features that tell the domains apart best.
    Labels without id or domain are ignored; without any label there are no
    domains.
    """
    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(domain).alias("domain")).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
    sample = written(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("domain", "text"),
        "labelled-sample",
    )
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().orderBy("domain").collect()}
    domains = list(sizes)
    if not domains:
        return DomainClassifier([], {}, np.zeros((0, 0)), np.zeros(0))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 18)):
            pairs = [
                (f, d)
                for d, t in zip(batch.column("domain").to_pylist(), batch.column("text").to_pylist())
                for f in features((t or "").lower().split())
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in pairs], pa.string()), pa.array([d for _, d in pairs], pa.string())], names=["feature", "domain"]
            )

    counted = sample.mapInArrow(occurrences, "feature string, domain string").groupBy("feature")
    columns = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    total = sum(sizes.values())
    gain = sum(  # log-likelihood gained over one rate for all domains
        F.col(f"n{k}") * F.log((F.col(f"n{k}") + 0.01) * total / (F.lit(sizes[d]) * F.col("n"))) for k, d in enumerate(domains)
    )
    best = counted.agg(F.count("*").alias("n"), *columns).where("n >= 3").orderBy(gain.desc(), "feature").limit(most_features)
    index = {row["feature"]: i for i, row in enumerate(best.select("feature").collect())}
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [sent.value[f] for f in features((t or "").lower().split()) if f in sent.value] for t in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(found, pa.list_(pa.int32()))], names=["domain", "found"])

    rows = sample.mapInArrow(present, "domain string, found array<int>").collect()  # bounded by the sample
    weights, bias = _fit([r["found"] for r in rows], np.array([domains.index(r["domain"]) for r in rows]), len(index), len(domains))
    return DomainClassifier(domains, index, weights, bias)


def _fit(found: list[list[int]], label: np.ndarray, n_features: int, n_domains: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression on feature presence, by gradient steps scaled with AdaGrad."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.array([i for f in found for i in f], dtype=np.int64)
    truth = np.eye(n_domains)[label]
    weights, bias = np.zeros((n_features, n_domains)), np.log(truth.mean(axis=0))
    seen = np.full_like(weights, 1e-8)
    for _ in range(steps):
        scores = np.column_stack([np.bincount(row, weights[column, k], minlength=len(found)) for k in range(n_domains)]) + bias
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = shares / shares.sum(axis=1, keepdims=True) - truth
        slope = np.column_stack([np.bincount(column, error[row, k], minlength=n_features) for k in range(n_domains)]) / len(found)
        slope += 1e-5 * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights, bias


def domain_shares(docs: DataFrame, model: DomainClassifier, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``shares``, the probability of each domain of ``model``.

    Null and empty texts have no tokens and the shares of the sample.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = sent.value
        counts, shares = [], []
        for value in batch.column(text).to_pylist():
            words = (value or "").lower().split()
            counts.append(len(words))
            if model.domains:
                shares.append(model.score(sorted(model.features[f] for f in features(words) if f in model.features)))
            else:
                shares.append([])
        return [pa.array(counts, pa.int64()), pa.array(shares, pa.list_(pa.float64()))]

    return add_columns(docs, compute, StructType([StructField("n_tokens", LongType()), StructField("shares", ArrayType(DoubleType()))]), text)


def rate(steps: np.ndarray) -> Column:
    """A document's rate after ``steps``, one row of domain terms each, from its ``shares``."""
    history = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    along = lambda step: F.aggregate(F.zip_with("shares", step, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(history, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - along(step))) if len(steps) else F.lit(1.0)


def fit_steps(
    shares: DataFrame, domains: list[str], targets: Mapping[str, float], rounds: int = 30, tolerance: float = 1e-4
) -> np.ndarray:
    """Projected-gradient steps that bring the expected tokens of ``domains`` to their targets.

    ``targets`` gives shares of all tokens in ``(n_tokens, shares)``; a domain
    without a target gets 0.  Ends after ``rounds`` or when a step moves no
    domain by more than ``tolerance`` of all tokens.
    """
    steps: list[np.ndarray] = []
    sums = lambda factor: [F.sum(F.col("n_tokens") * F.get("shares", F.lit(k)) * factor).alias(f"d{k}") for k in range(len(domains))]
    held = np.array([x or 0.0 for x in shares.agg(*sums(F.lit(1.0))).first()]) if domains else np.zeros(0)
    total = held.sum()
    wanted = total * np.array([targets.get(d, 0.0) for d in domains])
    now, before = held, np.full(len(domains), np.inf)
    while total and len(steps) < rounds and np.abs(now - before).max() > tolerance * total:
        steps.append((now - wanted) / np.maximum(held, 1e-9 * total))
        now, before = np.array(shares.agg(*sums(rate(np.array(steps)))).first()), now
    return np.array(steps)


def mix(docs: DataFrame, model: DomainClassifier, targets: Mapping[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``shares`` and ``rate``, how often to draw each document.

    Expected tokens by domain, with these rates, match ``targets`` as well as
    rates of 0 or more allow.  Without domains every rate is 1.
    """
    marked = domain_shares(docs, model, text)
    steps = fit_steps(written(marked.select("n_tokens", "shares"), "domain-shares"), model.domains, targets)
    return marked.withColumn("rate", rate(steps))
