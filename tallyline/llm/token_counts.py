"""Token counts of documents under edits, without encoding the whole text again.

A text is cut where white space begins, which is always a boundary between pre-tokens. Runs
of such cuts are the leaves of a segment tree with subtree sums of characters and tokens. An
edit finds its leaves by the character sums, encodes only these (and a neighbour, where the
edit has removed the white space between them), and updates the sums above.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyline.llm.texts import map_texts

#: White space to tokenizers; Python's own class has four control characters more.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_IS_SPACE = re.compile(f"[{_SPACE}]")
CHUNKS_PER_LEAF = 32
#: Counts kept, at about 100 bytes each; a full cache is emptied.
CACHED_CHUNKS = 1_000_000


class TokenCounter:
    """Tokens in a text, by a byte-level tokenizer file; counts of its chunks are kept."""

    def __init__(self, path: str):
        self.path, self.tokenizer, self.known = path, None, {}

    def __reduce__(self):
        return TokenCounter, (self.path,)

    def learn(self, chunks: list[str]) -> None:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_file(self.path)
            self.tokenizer.encode_special_tokens = True
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        new = list({c for c in chunks if c not in self.known})
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, found), strict=True))

    def count(self, text: str) -> int:
        chunks = _CHUNK.findall(text)
        self.learn(chunks)
        return sum(map(self.known.__getitem__, chunks))


class TokenTree:
    """A text as leaves of whole chunks, with sums of characters and tokens over each subtree."""

    def __init__(self, text: str, counter: TokenCounter):
        self.counter, chunks = counter, _CHUNK.findall(text)
        counter.learn(chunks)
        groups = [chunks[i : i + CHUNKS_PER_LEAF] for i in range(0, len(chunks), CHUNKS_PER_LEAF)] or [[]]
        self.leaves = ["".join(g) for g in groups]
        self.size = 1 << (len(groups) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, g in enumerate(groups):
            self.chars[self.size + i] = len(self.leaves[i])
            self.tokens[self.size + i] = sum(map(counter.known.__getitem__, g))
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)
        self.encoded = 0  # characters encoded for edits

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the character's place in it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = self.size + leaf
        self.chars[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self._add_up(node)

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end``, both cut to the text, by ``new``."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, begin = self._leaf_at(start)
        last, _ = self._leaf_at(max(start, end - 1))
        text = "".join(self.leaves[first : last + 1])
        text = text[:begin] + new + text[begin + end - start :]
        # White space must begin each leaf but the first, and end none but the last.
        while first and text and not _IS_SPACE.match(text[0]):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and text and _IS_SPACE.match(text[-1]):
            last += 1
            text += self.leaves[last]
        self.encoded += len(text)
        self._set(first, text, self.counter.count(text))
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)


def count_edited_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts before and after each document's edits.

    ``edits`` is an array of (start, end, text), applied in order to the text as it then is;
    positions are code points, and those beyond the text are cut to it. Returns doc_id,
    n_tokens, n_tokens_edited, n_chars_edited and n_chars_encoded (what the edits made
    necessary to encode). Null texts, arrays and edits count as empty.
    """
    counter = TokenCounter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def count(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        out = {k: [] for k in ("n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded")}
        for a, b, edits in zip(offsets[:-1], offsets[1:], rows.column("edits").to_pylist(), strict=True):
            tree = TokenTree(data[a:b].tobytes().decode(), counter)
            out["n_tokens"].append(tree.tokens[1])
            for edit in filter(None, edits or ()):
                start = edit["start"] or 0
                tree.replace(start, start if edit["end"] is None else edit["end"], edit["text"] or "")
            out["n_tokens_edited"].append(tree.tokens[1])
            out["n_chars_edited"].append(tree.chars[1])
            out["n_chars_encoded"].append(tree.encoded)
        return out | {"doc_id": rows.column("doc_id")}

    return map_texts(
        docs.select("doc_id", "text", "edits"), count,
        "doc_id long, n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded long",
    )
