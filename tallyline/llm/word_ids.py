"""Token ids of texts, encoded chunk by chunk with a cache.

Tokenizers that never join characters across white space give a text the ids of its
space-separated chunks, one after the other. Most chunks of a corpus are repeats, so each
Python worker keeps the ids of those it has met, for all tasks that it runs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Chunks and pieces of chunks kept, at about 200 bytes each; a full cache is emptied.
CACHED = 500_000
#: New chunks that the tokenizer splits in one call, as a call costs more than a chunk.
TOGETHER = 1000
#: Characters that str.split() takes for white space and tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Ids by a tokenizer file that drops white space, as little-endian unsigned 32-bit numbers.

    Names of special tokens in a text are ordinary text. The tokenizer is loaded on first
    use, so an encoder can be sent to tasks.
    """

    def __init__(self, path: str):
        self.path, self.tokenizer = path, None
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __reduce__(self):
        return _encoder_of_worker, (self.path,)

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(piece)])
        return ids

    def _learn(self, chunks: list[str]) -> None:
        """Keep the ids of chunks without white space."""
        text = self.normalize(" ".join(chunks))
        pieces = self.split(text)
        ids = [self._piece(p) for p, _ in pieces]
        ends = np.cumsum([len(c) + 1 for c in text.split(" ")])
        last = np.searchsorted([start for _, (start, _) in pieces], ends).tolist()
        for chunk, a, b in zip(chunks, [0, *last[:-1]], last, strict=True):
            self.chunks[chunk] = b"".join(ids[a:b])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_file(self.path)
            self.model = self.tokenizer.model
            self.normalize = self.tokenizer.normalizer.normalize_str
            self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for kept in (self.chunks, self.pieces):
            if len(kept) > CACHED:
                kept.clear()
        whole = {t for t in texts if any(c in t for c in _SEPARATORS)}
        self.chunks.update((t, b"".join([self._piece(p) for p, _ in self.split(self.normalize(t))])) for t in whole)
        chunks = [[t] if t in whole else t.split() for t in texts]
        new = list(set().union(*chunks).difference(self.chunks))
        for at in range(0, len(new), TOGETHER):
            self._learn(new[at : at + TOGETHER])
        return [b"".join(map(self.chunks.__getitem__, own)) for own in chunks]


@cache
def _encoder_of_worker(path: str) -> WordEncoder:
    return WordEncoder(path)
