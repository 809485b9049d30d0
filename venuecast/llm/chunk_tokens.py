"""Fast encoding with a tokenizer of the ``tokenizers`` library.

Both byte-level and word-end vocabularies split a text into pieces before they
merge. A piece never reaches across a blank that a visible character follows,
nor from an ASCII letter to an ASCII character of another kind. Cut there, a
corpus consists of few distinct pieces that recur; each is encoded once and its
ids are copied to all its places.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from venuecast.llm.columnar import LOWER, chunks, ranges, span_hashes, text_bytes

# Distinct pieces whose ids an encoder remembers, and room for ids per piece. What
# does not fit starts the memory anew.
REMEMBERED, IDS_PER_PIECE = 1_000_000, 6
# Texts whose bytes are laid out at a time.
ROWS = 1024
# Small enough for the numpy columns of a chunk to stay in a core's cache.
CHUNK = 1 << 17
# First bytes of characters after which a cut might fall inside white space:
# ASCII white space and controls, and those that begin Unicode blanks.
_UNSAFE = np.zeros(256, bool)
_UNSAFE[:0x21] = True
_UNSAFE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_OTHER = ~_LETTER
_OTHER[0x80:] = False


class PieceEncoder:
    """Ids of whole texts, equal to those of ``encode(text,
    add_special_tokens=False)`` with special tokens read as plain text."""

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        """``vocabulary``: the content of a tokenizer's JSON file."""
        # The hash table has a power of two of slots and is at most half full.
        self.remembered, self.slots = remembered, 1 << (2 * remembered - 1).bit_length()
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # Texts that the tokenizer lowers anyway have fewer distinct pieces lowered.
        self.lowers = '"Lowercase"' in vocabulary[:vocabulary.find('"model"')]
        self._plain_words()
        self._forget()

    def _plain_words(self):
        """A copy of the tokenizer without the steps before its merges, for
        pieces of ASCII letters, which those steps leave alone; ``blank`` is how
        it writes a leading blank. Not used where the two differ on a probe."""
        self.words, self.blank = Tokenizer(self.tokenizer.model), None
        probe = ["word", "Thereupon", "xqzjk"] if not self.lowers else ["word", "thereupon", "xqzjk"]
        for blank in ("", "\u0120"):
            if all(self.tokenizer.encode(before + w, add_special_tokens=False).ids
                   == self.words.encode(written + w, add_special_tokens=False).ids
                   for w in probe for before, written in (("", ""), (" ", blank))):
                self.blank = blank

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and the number of each piece's ids."""
        n = np.zeros(len(pieces), np.int32)
        plain = np.array([self.blank is not None and p.isascii() and (p[1:] if p[:1] == " " else p).isalpha() for p in pieces], bool)
        simple, other = np.flatnonzero(plain), np.flatnonzero(~plain)
        found = self.tokenizer.encode_batch_fast([pieces[k] for k in other], add_special_tokens=False)
        ids = [e.ids for e in found]
        n[other] = [len(i) for i in ids]
        groups = [simple[k:k + 1000] for k in range(0, len(simple), 1000)]
        written = [[self.blank + pieces[k][1:] if pieces[k][0] == " " else pieces[k] for k in group] for group in groups]
        for group, e in zip(groups, self.words.encode_batch(written, is_pretokenized=True, add_special_tokens=False), strict=True):
            n[group] = np.bincount(np.array(e.word_ids, np.int64), minlength=len(group))
            ids.append(e.ids)
        order = np.concatenate([other, simple])
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(n.sum()))
        ends = np.cumsum(n[order])
        starts = np.empty(len(pieces), np.int64)
        starts[order] = ends - n[order]
        return flat[ranges(starts, n)], n

    def _forget(self):
        self.keys, self.entries = np.zeros(self.slots, np.uint64), np.zeros(self.slots, np.int32)
        self.starts, self.counts = np.zeros(self.remembered, np.int32), np.zeros(self.remembered, np.int32)
        self.ids = np.zeros(IDS_PER_PIECE * self.remembered, np.uint32)
        self.known = self.used = 0

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """In chunks of texts: first, last (exclusive), all ids, and the index of
        each text's first id (one more entry than texts)."""
        for row in range(0, len(column), ROWS):
            data, offsets = text_bytes(column.slice(row, ROWS))
            for low, high in chunks(offsets, CHUNK):
                some = data[offsets[low]:offsets[high]]
                yield row + low, row + high, *self._encode(LOWER[some] if self.lowers else some, offsets[low:high + 1] - offsets[low])

    def _encode(self, data, offsets):
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[:-2] = (data[:-1] == 0x20) & ~_UNSAFE[data[1:]]
            cut[1:-1] |= _LETTER[data[:-1]] & _OTHER[data[1:]]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = span_hashes(data, starts, ends) | np.uint64(1)
        at = self._find(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            at = self._learn(data.tobytes(), hashes, starts, ends, at, new)
        n = self.counts[at]
        before = np.zeros(len(n) + 1, np.int32)
        np.cumsum(n, out=before[1:])
        ids = self.ids[np.arange(before[-1], dtype=np.int32) + np.repeat(self.starts[at] - before[:-1], n)]
        return ids, before[np.searchsorted(starts, offsets)].astype(np.int64)

    def _find(self, hashes):
        """Entry of each hash in the table, -1 if it has none."""
        found = np.full(len(hashes), -1, np.int32)
        slot = (hashes >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        asking = np.arange(len(hashes))
        while len(asking):
            key = self.keys[slot]
            hit = key == hashes[asking]
            found[asking[hit]] = self.entries[slot[hit]]
            on = ~hit & (key != 0)
            asking, slot = asking[on], (slot[on] + 1) & (self.slots - 1)
        return found

    def _learn(self, raw, hashes, starts, ends, at, new):
        """Encode the pieces ``new`` that have no entry; returns all entries."""
        fresh, first = np.unique(hashes[new], return_index=True)
        first = new[first]
        pieces = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        ids, n = self._encode_pieces(pieces)
        total = int(n.sum())
        if self.known + len(fresh) > self.remembered or self.used + total > IDS_PER_PIECE * self.remembered:
            whole = self.known == 0
            self._forget()
            if whole:
                self.starts, self.counts = np.zeros(len(fresh), np.int32), np.zeros(len(fresh), np.int32)
                self.ids = np.zeros(total, np.uint32)
            else:
                return self._learn(raw, hashes, starts, ends, at, np.arange(len(hashes)))
        entries = np.arange(self.known, self.known + len(fresh), dtype=np.int32)
        self.starts[entries] = self.used + np.cumsum(n) - n
        self.counts[entries] = n
        self.ids[self.used:self.used + total] = ids
        self.known, self.used = self.known + len(fresh), self.used + total
        slot = (fresh >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        while len(fresh):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = fresh[free]
            own = self.keys[slot] == fresh
            self.entries[slot[own]] = entries[own]
            fresh, entries, slot = fresh[~own], entries[~own], (slot[~own] + 1) & (self.slots - 1)
        at[new] = self._find(hashes[new])
        return at


def shared_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this Python worker. Tasks that run in the same worker, one
    after another, share its memory of pieces, about 100 MB that stay taken. Jobs
    followed by others that need the room make a ``PieceEncoder`` per task."""
    # A module of its own outlives a task; this package's functions come anew
    # with each task where it isn't installed.
    worker = sys.modules.setdefault("_venuecast_worker", ModuleType("_venuecast_worker"))
    if getattr(worker, "vocabulary", None) != vocabulary:
        worker.vocabulary, worker.encoder = vocabulary, PieceEncoder(vocabulary)
    return worker.encoder


def read_vocabulary(path: str) -> str:
    """The content of a tokenizer file, read where the job starts (a few MB) and
    sent to the tasks, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()
