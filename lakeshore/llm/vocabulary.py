"""Token ids of public tokenizers for whole text columns.

Both tokenizers cut a text at white space before they merge anything, so a
stretch of text always has the same tokens. Each distinct stretch of a task is
tokenised once; all others are looked up by their hash.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from lakeshore.llm.tokens import SPACE, hash_spans

#: Distinct stretches that a worker remembers.
REMEMBERED = 1_000_000


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Lookup:
    """Token ids of byte stretches, kept for as long as there is room."""

    def __init__(self, encode):
        self.encode = encode  # list of str to list of lists of ids
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.counts = np.zeros(1024, dtype=np.int64)
        self.starts = np.zeros(1024, dtype=np.int64)
        self.ids = np.zeros(8192, dtype=np.int32)
        self.used = 0

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the stretches in order, and how many each has."""
        hashes, first, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED:
            self._clear()
        places = np.array([self.known.get(h, -1) for h in hashes.tolist()], dtype=np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])]
            places[new] = self._remember(hashes[new], self.encode(texts))
        counts, begins = self.counts[places][back], self.starts[places][back]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.ids[np.repeat(begins, counts) + within], counts

    def _remember(self, hashes: np.ndarray, encoded: list) -> np.ndarray:
        places = np.arange(len(self.known), len(self.known) + len(hashes))
        counts = np.array([len(e) for e in encoded], dtype=np.int64)
        ids = np.fromiter((i for e in encoded for i in e), dtype=np.int32, count=int(counts.sum()))
        while places[-1] >= len(self.counts):
            self.counts, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.counts, self.starts))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.counts[places] = counts
        self.starts[places] = self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.known.update(zip(hashes.tolist(), places.tolist()))
        return places


@lru_cache(maxsize=2)
def piece_lookup(model: bytes) -> tuple[Lookup, np.ndarray]:
    """A lookup for a SentencePiece model, and which of its ids are single bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    single = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    return Lookup(lambda texts: pieces.encode(texts, num_threads=1)), single


class ByteTokenizer:
    """A byte-level BPE tokenizer (a ``tokenizers`` JSON file) for whole texts.

    Its pattern lets a word take one space in front of it and leaves all other
    white space by itself. Texts with white space outside ASCII or with a
    special token are tokenised whole.
    """

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(vocabulary)
        self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        self.lookup = Lookup(self.encode)
        special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        wide = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
        self.unusual = [*special, *wide, *(bytes([c]) for c in range(0x1C, 0x20))]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that lie back to back, and the bounds of each text's ids."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        space = SPACE[data]
        before = np.concatenate([[False], space[:-1]])
        after = np.concatenate([~space[1:], [False]])
        last = np.zeros(len(data) + 1, dtype=bool)
        last[offsets] = True
        after &= ~last[1:]
        start = space & (~before | after)  # the first of a run, and the one before a word
        start[1:] |= ~space[1:] & before[1:] & (data[:-1] != 0x20)
        start |= last[:-1]
        starts = np.flatnonzero(start)
        ids, counts = self.lookup(data, starts, np.append(starts[1:], len(data)))
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return self._replace_unusual(data, offsets, ids, bounds)

    def _replace_unusual(self, data, offsets, ids, bounds):
        raw = data.tobytes()
        rows = set()
        for what in self.unusual:
            at = raw.find(what)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                rows.add(row)
                at = raw.find(what, int(offsets[row + 1]))
        if not rows:
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        found = sorted(rows)
        for row, new in zip(found, self.encode([raw[offsets[r] : offsets[r + 1]].decode("utf-8", "replace") for r in found])):
            parts[row] = np.array(new, dtype=np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def byte_tokenizer(vocabulary: bytes) -> ByteTokenizer:
    """The tokenizer of a vocabulary file; a worker keeps it between tasks."""
    return ByteTokenizer(vocabulary)


