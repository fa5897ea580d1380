"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.text import in_small_batches
from kedai.operators.components import connected_components
from kedai.session import materialize

SEED = 42
# Shingles hashed at a time, which bounds memory on very long texts.
CHUNK = 1 << 16
# Fingerprints of one bucket that meet in one task; larger buckets are compared block by block.
BLOCK = 20_000
# Groups up to this size are compared side by side in one pass over the batch.
SMALL = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set when it is set in over half of the text's shingle hashes; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], SEED)
                            for s, e in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one keeps only agreeing bits of any two words within ``radius``.

    Every bit position gets a nonzero vector of radius + 1 bits, and mask v keeps the
    positions whose vector has odd overlap with v.  The vectors of up to ``radius``
    differing positions can't span the space, so some v is orthogonal to them all
    (Pagh, "CoveringLSH").
    """
    tables = (1 << (radius + 1)) - 1
    masks = [sum(1 << i for i in range(64) if ((i % tables + 1) & v).bit_count() % 2) for v in range(1, tables + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a bucket's fingerprints as all pairs within the radius would: each is reached once."""
    rest = prints
    while rest.size:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            one = frontier.pop()
            near = np.bitwise_count(rest ^ one) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                frontier.extend(found)
                yield found, np.full(found.size, one)


def _bucket_links(keys: pd.DataFrame, prints: np.ndarray, radius: int) -> pd.DataFrame:
    """Links within the buckets of rows that are sorted by bucket."""
    change = np.flatnonzero((keys.to_numpy()[1:] != keys.to_numpy()[:-1]).any(axis=1)) + 1
    starts = np.concatenate(([0], change))
    sizes = np.diff(np.concatenate((starts, [len(prints)])))
    bucket = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL, sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    few, own = prints[small], bucket[small]
    for lag in range(1, SMALL):
        near = (own[lag:] == own[:-lag]) & (np.bitwise_count(few[lag:] ^ few[:-lag]) <= radius)
        left.append(few[lag:][near])
        right.append(few[:-lag][near])
    for i in np.flatnonzero(sizes > SMALL):
        for a, b in _spanning_links(prints[starts[i]:starts[i] + sizes[i]], radius):
            left.append(a)
            right.append(b)
    return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join distinct fingerprints exactly as all pairs within ``radius`` bits would.

    Under each covering mask, fingerprints with equal kept bits share a bucket.  A
    bucket yields a spanning set of links, not its pairs.  Buckets beyond ``BLOCK``
    fingerprints are cut into blocks, and each two blocks meet in a task of their own.
    """
    masks = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])
    keyed = materialize(prints.select("fp", F.posexplode(masks).alias("mask", "kept_bits")), "masked")
    sizes = keyed.groupBy("mask", "kept_bits").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    meeting = (keyed.join(sizes, ["mask", "kept_bits"])
               .withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("fp", "mask", "kept_bits", F.least("_own", "_other").alias("i"),
                       F.greatest("_own", "_other").alias("j")))
    key = ["mask", "kept_bits", "i", "j"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the last bucket may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            goes_on = (batch[key].to_numpy() == batch[key].to_numpy()[-1]).all(axis=1)
            cut = len(batch) - int(np.argmin(goes_on[::-1])) if not goes_on.all() else 0
            if held and (cut or (held[-1][key].iloc[-1] != batch[key].iloc[0]).any()):
                ready = pd.concat([*held, batch.iloc[:cut]])
                yield _bucket_links(ready[key], ready["fp"].to_numpy(), radius)
                held = []
            elif cut:
                yield _bucket_links(batch[key].iloc[:cut], batch["fp"].to_numpy()[:cut], radius)
            held.append(batch.iloc[cut:])
        if held:
            ready = pd.concat(held)
            yield _bucket_links(ready[key], ready["fp"].to_numpy(), radius)

    return meeting.repartition(*key).sortWithinPartitions(*key).mapInPandas(links, "a long, b long").distinct()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of each whole text as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return in_small_batches(docs).select("doc_id", of("text").alias("fp"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest ``doc_id`` reachable over links of at most ``radius`` bits.

    Words are what ASCII white space separates, with A-Z lower-cased; shingles keep
    their repeats, and a shorter text is one shingle.  Texts without words, null ones
    included, have fingerprint 0 and link like any other.  Equal fingerprints form one
    class before any comparison, so copies cost nothing beyond the first.  Every pair
    of classes within ``radius`` is connected: the covering masks miss none.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    classes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("_first")), "classes")
    linked = connected_components(fingerprint_links(classes.select("fp"), radius), "a", "b")
    classes = classes.join(linked, classes.fp == linked.node, "left").select(
        "fp", F.coalesce("component", "fp").alias("_root"), "_first")
    smallest = classes.groupBy("_root").agg(F.min("_first").alias("component_id"))
    classes = classes.join(smallest, "_root").select("fp", "component_id")
    return rows.join(classes, "fp").select("doc_id", "fp", "component_id")


def as_hex(fp: Column) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
