"""Rearranging documents so that a model learns to fill in a missing middle part."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.text import in_small_batches, whole_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
# Bytes that a reversal holds beside the text.
SWAP = 1 << 16


def _reverse(text: bytearray, start: int, end: int) -> None:
    """Reverses the bytes from ``start`` to ``end`` in place."""
    view = np.frombuffer(text, np.uint8)
    while end - start > 1:
        n = min(SWAP, (end - start) // 2)
        head = view[start:start + n][::-1].copy()
        view[start:start + n] = view[end - n:end][::-1]
        view[end - n:end] = head
        start, end = start + n, end - n


def rotate(text: bytearray, start: int, cut: int) -> None:
    """Exchanges, in place, the block from ``start`` to ``cut`` and the one from ``cut`` to the end.

    Each block is reversed, then both together.
    """
    _reverse(text, start, cut)
    _reverse(text, cut, len(text))
    _reverse(text, start, len(text))


def unit_ends(text: bytearray) -> np.ndarray:
    """Where each unit of the UTF-8 text ends: a word with the white space before it, or white space at the end."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    last = ~space
    last[:-1] &= space[1:]
    ends = np.flatnonzero(last) + 1
    return np.append(ends, len(text)) if len(text) and space[-1] else ends


def _length(text: bytearray, start: int, end: int) -> int:
    """Code points between two bytes: all bytes that don't continue a character."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8)[start:end] & 0xC0) != 0x80))


def rearrange(text: str, form: str, first: int, second: int) -> tuple[str, int, str, int | None, int | None]:
    """The text in the wanted form, as ``output, n, form, prefix_chars, middle_chars``.

    Of the text's n units, the prefix takes the smaller and prefix and middle together the
    larger of ``first`` and ``second`` modulo n + 1.  An empty text and one that holds a mark stay plain.
    """
    content = bytearray(text, "utf-8", "surrogatepass")
    ends = unit_ends(content)
    n = len(ends)
    if form == PLAIN or not content or any(mark in content for mark in MARKS):
        return text, n, PLAIN, None, None
    a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    chars = _length(content, 0, a), _length(content, a, b)
    content[b:b] = SUFFIX
    content[a:a] = MIDDLE
    content[0:0] = PREFIX
    # Now prefix, middle, suffix, each behind its mark.
    rotate(content, 0 if form == SUFFIX_FIRST else a + len(PREFIX), b + len(PREFIX) + len(MIDDLE))
    return content.decode("utf-8", "surrogatepass"), n, form, *chars


def original(output: str, form: str) -> str:
    """The exact text that ``rearrange`` turned into ``output``."""
    if form == PLAIN:
        return output
    content = bytearray(output, "utf-8", "surrogatepass")
    # The rotation moved the suffix to the front of the block that it was in.
    rotate(content, content.find(SUFFIX), content.find(PREFIX if form == SUFFIX_FIRST else MIDDLE))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = content.find(mark)
        del content[at:at + len(mark)]
    return content.decode("utf-8", "surrogatepass")


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``: each whole text, some with the middle moved to the end.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with the
    suffix in front (``spm``), the others with the prefix in front (``psm``); the rest stay
    ``plain``.  A hash of ``seed`` and ``doc_id`` decides, so a lost task repeats its
    choices and equal texts of different documents are cut at different places.  ``n``
    counts a text's units: words with the white space before them.

    Null text is empty.  Empty texts and those that hold a mark already are plain, without
    ``prefix_chars`` and ``middle_chars``.  A null ``doc_id`` counts as an empty one.
    Every row gives one row, repeated ones too; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when(h[2] % 100 >= rate, PLAIN).when(h[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST))

    @F.pandas_udf("output string, n long, form string, prefix_chars long, middle_chars long")
    def move(text: pd.Series, form: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = [rearrange(*row) for row in zip(text, form, first, second)]
        moved = pd.DataFrame(rows, columns=["output", "n", "form", "prefix_chars", "middle_chars"])
        return moved.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return (in_small_batches(docs).select("doc_id", move(whole_text(), form, h[0], h[1]).alias("_moved"))
            .select("doc_id", "_moved.n", "_moved.form", "_moved.prefix_chars", "_moved.middle_chars", "_moved.output"))


def restore(moved: DataFrame) -> DataFrame:
    """``moved`` with ``text``, the exact original rebuilt from ``output`` and ``form`` alone."""

    @F.pandas_udf("string")
    def back(output: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([original(*row) for row in zip(output, form)], dtype=object)

    return in_small_batches(moved).withColumn("text", back("output", "form"))
