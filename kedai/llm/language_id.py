"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.text import in_small_batches
from kedai.session import materialize

# Letter trigrams are hashed to this many features.
FEATURES = 1 << 12
# Texts are compared with others of about their size: the bit length of their number of different trigrams.
SIZES = FEATURES.bit_length() + 1
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, one per centroid; unit centroids; feature weights; the least similarity that isn't rejected.

    ``least`` has a row for each centroid and a column for each size of text.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter trigrams with word edges; None if the text has no letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    middle = codes[1:-1] > 0
    if not middle.any():
        return None
    mixed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) & 0xFFFFFFFF
    return np.bincount(((mixed[middle] * 0x27D4EB2F & 0xFFFFFFFF) >> 20).astype(np.int64), minlength=FEATURES)


def _vectors(counts: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows."""
    rows = np.sqrt(np.array(counts, np.float32)) * weights
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sizes(counts: list[np.ndarray]) -> np.ndarray:
    return np.frexp(np.count_nonzero(counts, axis=1))[1]


def _clustered(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids by spherical k-means, started from rows that lie far apart."""
    chosen = [rows.mean(0)]
    for _ in range(min(k, len(rows))):
        chosen.append(rows[np.argmin(np.max(rows @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen[1:])
    for _ in range(rounds):
        own = np.argmax(rows @ centroids.T, axis=1)
        sums = np.array([rows[own == i].sum(0) for i in np.unique(own)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _limits(texts: list[str], weights: np.ndarray, clusters: int, least: float, folds: int = 5) -> np.ndarray:
    """The least similarity that a text of each size must have to count as the language of ``texts``.

    Each fold of the texts is compared with centroids of the others, whole and cut to
    ever shorter beginnings, since short texts are less like any centroid.  The limit is
    half of what all but a hundredth of them reach, so that new words and names don't
    reject a text.  Sizes that no text has take the limit of the next smaller size, and
    ``least`` is the lowest.
    """
    reached: list[list[float]] = [[] for _ in range(SIZES)]
    for fold in range(min(folds, len(texts)) if len(texts) > 1 else 0):
        others = [trigram_counts(t) for i, t in enumerate(texts) if i % folds != fold]
        centroids = _clustered(_vectors(others, weights), clusters)
        for text in texts[fold::folds]:
            cuts = [c for c in map(trigram_counts, {text[:1 << n] for n in range(2, 32)}) if c is not None]
            for size, likeness in zip(_sizes(cuts), (_vectors(cuts, weights) @ centroids.T).max(1)):
                reached[size].append(float(likeness))
    limits = np.array([np.quantile(r, 0.01) / 2 if r else least for r in reached])
    return np.maximum.accumulate(np.maximum(limits, least))


def fit(labelled: DataFrame, docs_per_language: int = 500, clusters: int = 3, least: float = 0.02) -> LanguageModel:
    """Learns centroids from ``text`` and ``lang``; rows that lack either, or any letter, are left out.

    At most ``docs_per_language`` different whole texts of each language are used, those
    with the smallest hash, so the choice is the same in every run.  Copies count once.
    Texts whose hash is far too large to be among them stay out of the shuffle, since the
    sizes they are compared with, a row per language like the model itself, are
    broadcast.  Each language is clustered in a task of its own, which also finds how
    similar a text must be to count as that language: ``least``, or more where texts left
    out of the centroids show it.
    """
    known = in_small_batches(labelled).where(F.col("lang").isNotNull())
    texts = known.where(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.pmod(F.xxhash64("text"), F.lit(1 << 32)).alias("_hash"))
    share = F.least(F.lit(1.0), 8 * docs_per_language / F.col("count"))
    sizes = (texts.select("lang", "_hash").distinct().groupBy("lang").count()
             .select("lang", (share * (1 << 32)).alias("_most")))
    by_hash = Window.partitionBy("lang").orderBy("_hash")
    sample = materialize(
        texts.join(F.broadcast(sizes), "lang").where(F.col("_hash") < F.col("_most")).dropDuplicates(["lang", "_hash"])
        .withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= docs_per_language)
        .select("lang", "text"), "languages")

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for counts in filter(lambda c: c is not None, map(trigram_counts, batch["text"])):
                total, n = total + (counts > 0), n + 1
        yield pd.DataFrame({"n": [n], "found": [total.tolist()]})

    parts = sample.mapInPandas(presence, "n long, found array<long>").collect()  # one row per task of the sample
    n = sum(p.n for p in parts)
    found = np.sum([p.found for p in parts], axis=0) if parts else np.zeros(FEATURES)
    weights = (np.log((1 + n) / (1 + found)) + 0.1).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in group["text"].sort_values() if trigram_counts(t) is not None]
        rows = _clustered(_vectors([trigram_counts(t) for t in texts], weights), clusters) if texts else []
        limits = _limits(texts, weights, clusters, least).tolist()
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [r.tolist() for r in rows],
                             "least": [limits for _ in rows]})

    learnt = sample.groupBy("lang").applyInPandas(
        centroids, "lang string, centroid array<float>, least array<double>").collect()
    learnt.sort(key=lambda r: (r.lang, r.centroid))
    return LanguageModel([r.lang for r in learnt], np.array([r.centroid for r in learnt], np.float32), weights,
                         np.array([r.least for r in learnt]))


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang, similarity, rejected`` for each whole text, and nothing else about its document.

    ``similarity`` is the cosine to the nearest centroid, 0 to 1.  Texts whose
    similarity is under the model's least for their size are rejected as no known
    language, with the nearest one still named.  Null texts, texts without letters and everything under an
    empty model are ``und``, 0 and rejected.
    """

    @F.pandas_udf("lang string, similarity double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "similarity": 0.0, "rejected": True}, index=range(len(texts)))
        counts = [trigram_counts(t) for t in texts] if model.languages else []
        known = [i for i, c in enumerate(counts) if c is not None]
        for at in range(0, len(known), 256):
            rows = known[at:at + 256]
            found = [counts[i] for i in rows]
            likeness = _vectors(found, model.weights) @ model.centroids.T
            best = likeness.argmax(1)
            out.loc[rows, "lang"] = [model.languages[i] for i in best]
            out.loc[rows, "similarity"] = np.clip(likeness.max(1), 0, 1).astype(float)
            out.loc[rows, "rejected"] = likeness.max(1) < model.least[best, _sizes(found)]
        return out

    return nearest(text)
