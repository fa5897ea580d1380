"""Encoding each distinct word of a text once per worker process."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from struct import pack

# Longer stretches without a space are encoded each time and not kept.
LONGEST = 64
# Characters whose words are held at a time.
SLICE = 1 << 20


class WordCache(dict):
    """Words to their token ids as packed 32-bit integers.

    ``words`` cuts a text where no token can cross, so joined words encode as the text
    does.  ``encode`` turns a list of words into lists of ids.  Beyond ``limit`` words the
    newer half is forgotten, since common words come early.  That bounds memory and
    changes no result.
    """

    def __init__(self, words: re.Pattern, encode: Callable[[list[str]], Iterable[list[int]]], limit: int = 1 << 19):
        super().__init__()
        self.words, self.encode, self.limit = words, encode, limit

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        held, size = [], 0
        for text in texts:
            held.append(self.words.findall(text or ""))
            size += len(text or "")
            if size > SLICE:
                yield from self._encoded(held)
                held, size = [], 0
        yield from self._encoded(held)

    def _encoded(self, texts: list[list[str]]) -> list[bytes]:
        new = list({w for words in texts for w in words if w not in self})
        self.update(zip(new, (pack(f"<{len(ids)}I", *ids) for ids in self.encode(new))))
        out = [b"".join(map(self.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONGEST:
                del self[word]
        if len(self) > self.limit:
            for word in list(self)[self.limit // 2:]:
                del self[word]
        return out
