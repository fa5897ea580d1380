"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import re
from base64 import b64decode
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.numbering import number_rows
from kedai.llm.text import in_small_batches
from kedai.llm.word_cache import WordCache
from kedai.session import materialize

# Byte-level vocabularies never join a character to white space after it.  The class is
# Unicode white space; Python's \s also holds four separators that tokenizers take as signs.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
ID_BYTES = 4


# How the byte-level vocabularies cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The marker these vocabularies number after their ranks; written in a text, it is one token.
MARKER = "<|endoftext|>"


@cache
def _encoder(ranks_file: str) -> WordCache:
    from tiktoken import Encoding

    with open(ranks_file, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})
    return WordCache(WORDS, lambda words: (
        encoding.encode(w, allowed_special="all") if MARKER in w else encoding.encode_ordinary(w) for w in words))


def token_pieces(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each whole text as token ids, cut only where longer than ``length``.

    ``ranks_file`` is a byte-level vocabulary as a list of ranks, readable by every executor.
    ``end_id`` follows each document.  Of a long document all pieces but
    the first are full.  ``ids`` holds little-endian unsigned 32-bit integers.  Null text
    is empty and gives a piece that holds ``end_id`` alone.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        end = np.uint32(end_id).astype("<u4").tobytes()
        return pd.Series([ids + end for ids in _encoder(ranks_file).encode_texts(texts)], dtype=object)

    n = (F.octet_length("_ids") / ID_BYTES).cast("long")
    first = (n - 1) % length + 1
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(first + (F.col("piece") - 1) * length).cast("long")
    size = F.when(F.col("piece") == 0, first).otherwise(F.lit(length)).cast("long")
    pieces = F.explode(F.sequence(F.lit(0), F.ceil(n / length).cast("int") - 1))
    return (in_small_batches(docs).select("doc_id", encode("text").alias("_ids"))
            .select("doc_id", "_ids", pieces.alias("piece"))
            .select("doc_id", "piece", start.alias("start"), size.alias("length"),
                    F.substring("_ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))
                    .alias("ids")))


class Slots(NamedTuple):
    """Where pieces go: rows by length and by first number among pieces of that length."""

    length: np.ndarray
    first: np.ndarray  # number of the first piece of this length that goes here
    each: np.ndarray  # pieces of this length in every sequence
    sequence: np.ndarray  # first of the sequences
    offset: np.ndarray


def plan_sequences(counts: dict[int, int], capacity: int) -> Slots:
    """Best-two-fit packing of ``counts[length]`` pieces, all sequences of one make-up at a time.

    A sequence takes the longest piece that fits, again and again.  Then its smallest
    piece gives way to two others if they fill the widened gap more tightly.  The same
    make-up repeats while its lengths last, so the work depends on the number of
    lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    placed = left * 0
    rows, sequence = [], 0
    while left.any():
        free, gap, used = left.copy(), capacity, {}
        while (fits := np.flatnonzero(free[:gap + 1])).size:
            length = int(fits[-1])
            n = min(int(free[length]), gap // length)
            used[length] = n
            free[length] -= n
            gap -= n * length
        if gap:
            smallest = min(used)
            room = gap + smallest
            open_ = np.flatnonzero(free[:room])
            if open_.size:
                # The longest partner for each; one that would need itself twice takes the next shorter.
                at = np.searchsorted(open_, room - open_, "right") - 1
                at -= (at >= 0) & (open_[at] == open_) & (free[open_] < 2)
                total = np.where(at >= 0, open_ + open_[at], 0)
                best = int(total.argmax())
                if total[best] > smallest:
                    used[smallest] -= 1
                    for length in (int(open_[best]), int(open_[at[best]])):
                        used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        times = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, int(placed[length]), n, sequence, offset))
            placed[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return Slots(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most ``capacity`` and have no gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity``; pieces of one length are placed in the
    ``order`` of these columns.  Other columns, token ids for example, stay as they are.  Only
    the count of each length goes to the driver.  The plan covers all pieces at once, so no
    partition leaves a part-filled sequence behind.  Each piece finds its place from its
    number among the pieces of its length.  These numbers are found without the other
    columns, so token ids are written once and moved once.  Repeated rows each get a
    place, and no pieces give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    # Token ids hardly repeat in runs, but their upper bytes are few: a codec with entropy coding saves much of them.
    pieces = materialize(pieces.withColumn("_id", F.monotonically_increasing_id()), "pieces", compression="zstd")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_sequences(counts, capacity)
    by_rank = (slots.length << 48) + slots.first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(by_rank, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        beyond = rank.to_numpy() - slots.first[at]
        return pd.DataFrame({"sequence_id": slots.sequence[at] + beyond // slots.each[at],
                             "offset": slots.offset[at] + beyond % slots.each[at] * length.to_numpy()})

    numbered = number_rows(pieces.select("_id", "length", *order), ["length"], [*order, "_id"], "_rank")
    places = numbered.select("_id", place("length", "_rank").alias("_slot"))
    return pieces.join(places, "_id").select(*columns, "_slot.sequence_id", "_slot.offset")


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 0,
                   keep_ids: bool = True) -> DataFrame:
    """Documents as packed pieces: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and ``ids``.

    ``ids_crc32`` is the checksum of ``ids``, by which a piece can be told without them
    when ``keep_ids`` is off.  Texts are tokenised once.
    """
    pieces = token_pieces(docs, ranks_file, length, end_id).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces if keep_ids else pieces.drop("ids"), ["doc_id", "piece"], length)
