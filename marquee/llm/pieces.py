"""Encode text with a SentencePiece merge model by backtracking, and decode it.

A merge model joins the two neighbours whose union ranks best, again and again. Its result is the
one sequence of pieces in which merging the text of any two neighbours gives these two again.
That sequence is found from left to right: take the longest piece that fits its neighbour, and
shorter ones or another start where none does. Positions from which no way leads on are marked in
a bit field, so that each is left for good once. Texts of any length take about linear time.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from marquee.llm.batches import map_rows, read

BLANK = "▁"
# Stretches of text whose pieces a task remembers, and the longest of them in code points.
REMEMBERED = 500_000
SHORT = 40


class PieceEncoder:
    """Encodes like the library does for a merge model with byte fallback. `model` is the content
    of the model file."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        library, size = self.library, self.library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self.bytes = [i for i in range(size) if library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        reserved = {*self.bytes, library.unk_id(), *(i for i in range(size) if library.is_control(i))}
        self.scores = {names[i]: library.get_score(i) for i in range(size) if i not in reserved}
        self.ids = {names[i]: i for i in range(size) if i not in reserved}
        # Characters that occur only inside longer pieces stand for themselves until they are written as bytes.
        alone = sorted({char for name in self.ids for char in name} - self.ids.keys())
        self.names = names + alone
        self.ids |= {char: size + k for k, char in enumerate(alone)}
        self.own = size
        self.fits = lru_cache(1 << 20)(self.compatible)
        self.search = ahocorasick.Automaton()
        # Pieces that merging never makes can't be in a result.
        for name, i in self.ids.items():
            if len(name) == 1 or self.merge(name) == [name]:
                self.search.add_word(name, i)
        self.search.make_automaton()
        self.shorter = {i: self.shorten(name) for name, i in self.ids.items()}
        # The longest piece that each beginning of a piece begins with.
        self.heads = {"": -1}
        for name in sorted(self.ids):
            for n in range(1, len(name) + 1):
                self.heads[name[:n]] = self.ids[name[:n]] if name[:n] in self.search else self.heads[name[:n - 1]]
        self.widest = max(map(len, self.ids))
        self.characters = frozenset(name for name in self.ids if len(name) == 1)
        letters = re.escape("".join(sorted(self.joined("e"))))
        blanks = any(BLANK in name.lstrip(BLANK) for name in self.ids)
        # Merging never joins text across these stretches; blanks go with what follows them.
        self.stretches = re.compile(".+" if blanks else
                                    f"{BLANK}*[{letters}]+|{BLANK}*[^{BLANK}{letters}]+|{BLANK}+", re.S)
        self.known: dict[str, tuple[int, ...]] = {}

    def joined(self, char: str) -> set[str]:
        """The characters that pieces join to one character, directly or through others."""
        texts = {frozenset(name.lstrip(BLANK)) for name in self.ids}
        found = {char}
        while more := {c for text in texts if not found.isdisjoint(text) for c in text} - found:
            found |= more
        return found

    def shorten(self, name: str) -> int:
        """The longest piece that a piece begins with, itself left out; -1 if there is none."""
        return next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.search), -1)

    def merge(self, text: str) -> list[str]:
        """Join the best-ranked neighbours, the leftmost of equals, until none can be joined."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two again."""
        pair = [self.names[left], self.names[right]]
        return self.merge("".join(pair)) == pair

    def longest(self, text: str, at: int) -> int:
        """The longest piece that starts at a position."""
        window = text[at:at + self.widest]
        return self.heads[window[:self.search.longest_prefix(window)]]

    def backtrack(self, text: str) -> list[int]:
        """Pieces of a text whose characters all occur in the vocabulary."""
        # One pass finds the longest pieces end to end; where all fit, they are the result.
        found = [piece for _, piece in self.search.iter_long(text)]
        if all(map(self.fits, found, found[1:])):
            return found
        names, fits, shorter = self.names, self.fits, self.shorter
        failed = bytearray(len(text) // 8 + 1)
        found, at, size, piece = [], 0, len(text), found[0]
        while at < size:
            end = at + len(names[piece])
            if not failed[end >> 3] >> (end & 7) & 1 and (not found or fits(found[-1], piece)):
                found.append(piece)
                at, piece = end, self.longest(text, end) if end < size else -1
                continue
            piece = shorter[piece]
            while piece < 0:  # no piece leads on from here: go back to the one before
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at, piece = at - len(names[last]), shorter[last]
        return found

    def stretch(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch of text that no piece reaches beyond."""
        known = self.characters.issuperset(text)
        out: list[int] = []
        start = 0
        for at in [*(() if known else (i for i, char in enumerate(text) if char not in self.characters)), len(text)]:
            if at > start:
                out += self.backtrack(text[start:at])
            out += self.spell(text[at:at + 1])
            start = at + 1
        if max(out) >= self.own:
            out = [i for piece in out for i in ([piece] if piece < self.own else self.spell(self.names[piece]))]
        return tuple(out)

    def spell(self, char: str) -> list[int]:
        return [self.bytes[byte] for byte in char.encode()]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, with those for its begin and end."""
        out = [self.library.bos_id()]
        for part in self.stretches.findall(self.library.normalize(text)):
            ids = self.known.get(part)
            if ids is None:
                ids = self.stretch(part)
                if len(part) <= SHORT:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[part] = ids
            out += ids
        out.append(self.library.eos_id())
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def load_model(path: str | None = None) -> bytes:
    """The content of a model file, by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """`doc_id` and the `ids` of every document's text. A null text counts as empty and has only
    the ids for begin and end; repeated documents give repeated rows; other columns are left out."""
    def make():
        encoder = PieceEncoder(model)

        def work(doc_ids, texts):
            for doc_id, text in zip(doc_ids, texts):
                yield doc_id, encoder.encode(text or "")
        return work

    return map_rows(docs.select("doc_id", "text"), make, {"doc_id": "bigint", "ids": "array<int>"})


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """`doc_id`, `ids` and the `text` that the ids stand for. Null ids give a null text."""
    def make():
        library = SentencePieceProcessor(model_proto=model)

        def work(doc_ids, rows):
            for doc_id, ids in zip(doc_ids, rows):
                yield doc_id, ids, None if ids is None else library.decode(ids)
        return work

    return map_rows(encoded.select("doc_id", "ids"), make, {"doc_id": "bigint", "ids": "array<int>", "text": "string"})


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: `n_tokens`, and digests of its ids (as little-endian 32-bit integers) and of
    the text decoded from them. Ids and texts don't leave the task. Rows as in `encode_documents`."""
    def make():
        encoder = PieceEncoder(model)

        def work(doc_ids, texts):
            for doc_id, text in zip(doc_ids, texts):
                ids = encoder.encode(text or "")
                yield (doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return work

    return map_rows(docs.select("doc_id", "text"), make, {
        "doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"})


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return round_trip_digests(read(spark, data_dir, "documents"), load_model())
