"""SentencePiece encoding with merge-type vocabularies, and decoding."""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from kedai.llm.word_cache import LONGEST, WordCache

SPACE = "▁"  # how pieces write a space
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WHOLE = re.compile(r".+", re.DOTALL)
NEVER = float("inf")


class PieceVocabulary:
    """The pieces of a merge-type model file and the encoding they define."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.pieces = {library.id_to_piece(i): i for i in ids if i not in special}
        self.score = {piece: -library.get_score(i) for piece, i in self.pieces.items()}.get  # the least merges first
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = library.is_byte(self.bytes[0])
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        if library.normalize(f"{SPACE}a  b") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b":
            raise ValueError("the model must begin texts with a space and keep all others")
        self.cache = WordCache(WHOLE if crossing else WORDS, self.encode_words)

    def encode_word(self, word: str) -> list[int]:
        """Ids by an agenda of adjacent pairs: the best-scored pair merges first, the leftmost at a tie."""
        symbols = self._merge_short(word) if len(word) <= LONGEST else self._merge_long(word)
        ids = [self.pieces.get(s) for s in symbols]
        return ids if None not in ids else [i for s in symbols for i in self._ids(s)]

    def _merge_short(self, word: str) -> list[str]:
        """The agenda as a plain list of pair scores, which is fastest for common words."""
        score, symbols = self.score, list(word)
        agenda = [score(a + b, NEVER) for a, b in zip(word, word[1:])] or [NEVER]
        while (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            if i + 1 < len(symbols):
                del agenda[i]
                agenda[i] = score(pair + symbols[i + 1], NEVER)
            else:
                agenda[i] = NEVER
            if i:
                agenda[i - 1] = score(symbols[i - 1] + pair, NEVER)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap, whose cost stays near linear on texts without spaces."""
        score, symbols, n = self.score, list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(score(a + b, NEVER), i, a + b) for i, (a, b) in enumerate(zip(word, word[1:]))]
        heapq.heapify(agenda)
        while agenda and agenda[0][0] < NEVER:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            # Stale if either side has merged since; a merged-away symbol is empty.
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                heapq.heappush(agenda, (score(pair + symbols[k], NEVER), i, pair + symbols[k]))
            if (h := before[i]) >= 0:
                heapq.heappush(agenda, (score(symbols[h] + pair, NEVER), h, symbols[h] + pair))
        return [s for s in symbols if s]

    def _ids(self, symbol: str) -> list[int]:
        if symbol in self.pieces:
            return [self.pieces[symbol]]
        return [self.bytes[b] for b in symbol.encode()] if self.has_bytes else [self.library.unk_id()]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each normalised word, checked against the library, whose answer counts."""
        # The library puts back the space that it begins every text with, unless nothing follows.
        for word, theirs in zip(words, self.library.encode([w[1:] for w in words], num_threads=1)):
            own = self.encode_word(word)
            yield own if own == theirs or word == SPACE else theirs

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text."""
        return (np.frombuffer(ids, "<i4") for ids in self.cache.encode_texts(map(self.library.normalize, texts)))


@cache
def _vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def default_model() -> str:
    """The merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: Column | str, model_file: str) -> Column:
    """The ids of each whole text as an integer array; null counts as empty, which has none.

    No begin or end ids are added.  In every Arrow batch, the words that are new to the
    worker are checked against the sentencepiece library.  ``model_file`` must be
    readable by every executor.
    """

    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_vocabulary(model_file).encode(texts.fillna(""))), dtype=object)

    return of(text)


def round_trip(text: Column | str, model_file: str) -> Column:
    """A struct of ``ids`` and the ``text`` they decode to, in one pass over each whole text.

    Rows are those of ``encode`` and ``decode``.  Calling both would encode twice, since
    Spark evaluates a chain of functions anew for each of its results.
    """

    @F.pandas_udf("ids array<int>, text string")
    def of(texts: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(model_file)
        ids = list(vocabulary.encode(texts.fillna("")))
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                             "text": pd.Series([vocabulary.library.decode(i.tolist()) for i in ids], dtype=object)})

    return of(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text that the sentencepiece library makes of token ids; null counts as no ids."""

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        library = _vocabulary(model_file).library
        return pd.Series([library.decode([] if r is None else r.tolist()) for r in rows], dtype=object)

    return of(ids)
