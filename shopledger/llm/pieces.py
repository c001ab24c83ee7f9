"""SentencePiece BPE encoding and decoding with a prefix table.

Byte-pair merging has a useful property: every prefix of a text has one encoding,
and the encoding of a longer prefix only ever appends to that of some shorter one.
So it is enough to store, for each prefix, the *last* piece of its encoding. The
candidates are the vocabulary pieces that end there, which an Aho-Corasick
automaton lists in one pass; the right one is the piece that is compatible with the
last piece of the prefix before it, that is, merging the two pieces' characters
alone gives those two pieces back. The ids are then read off from the end. The time
is linear in the text, however long a run without spaces is.

No piece of a supported vocabulary holds a space mark after another character, so a
text splits into words that are encoded on their own, and each worker keeps the
encodings of the words it has seen.

Ids are carried as little-endian unsigned 32-bit integers in a binary column, the
layout that training data loaders read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.llm.workers import kept, per_value

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose encodings one worker keeps; when full, it starts anew.
KEPT_WORDS = 250_000
#: Pairs of pieces whose compatibility one worker keeps.
KEPT_PAIRS = 250_000


class Vocabulary:
    """What an encoder needs from a model file; small, and shipped with the tasks."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.size = len(ids)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.control = [i for i in ids if model.is_control(i) or model.is_unknown(i)]
        self.bytes = {i: int(model.id_to_piece(i)[3:5], 16) for i in ids if model.is_byte(i)}
        self.scores = {
            model.id_to_piece(i): (model.get_score(i), i)
            for i in ids
            if i not in self.bytes and i not in set(self.control)
        }
        self.key = hash(frozenset(self.scores.items()))
        self._check()

    def _check(self) -> None:
        words = [s for p, (s, _) in self.scores.items() if set(p) != {SPACE}]
        if (
            len(self.bytes) != 256
            or any(SPACE in p.lstrip(SPACE) or p[:2] == SPACE * 2 for p in self.scores if set(p) != {SPACE})
            or len(set(words)) != len(words)
            or min(words) <= max([s for p, (s, _) in self.scores.items() if len(p) > 1 and set(p) == {SPACE}], default=-np.inf)
        ):
            raise ValueError("the model is not a byte-fallback BPE model whose pieces stay within words")


class Compatible(dict):
    """Whether merging the characters of two pieces gives these two pieces again.

    The left piece is empty at the start of a text and after an unknown character.

    They stay apart if no merge ever crosses their border. What can meet there are the
    pieces at the left one's end and at the right one's start, of which the one that was
    merged last is taken apart first; so a few lookups do instead of merging all anew.
    """

    def __init__(self, merge, pieces: dict[str, tuple[float, int]]):
        super().__init__()
        self.merge, self.pieces = merge, pieces
        self.halves: dict[str, tuple[str, ...]] = {}  # what the last merge of each piece joins; empty if merging never gives it

    def _halves(self, piece: str) -> tuple[str, ...]:
        if piece not in self.halves:
            parts = tuple(self.merge(piece, 2))
            self.halves[piece] = parts if len(parts) == min(2, len(piece)) else ()
        return self.halves[piece]

    def _apart(self, left: str, right: str) -> bool:
        if not self._halves(right) or (left and not self._halves(left)):
            return False
        if not left:
            return True
        whole = [left, right]
        left_used = right_used = -np.inf  # scores of the merges that use up either side; higher ones come first
        while True:
            left_made = self.pieces[left][0] if len(left) > 1 else np.inf
            right_made = self.pieces[right][0] if len(right) > 1 else np.inf
            if left_made < left_used or right_made < right_used:  # made of a piece with a lower score, which a vocabulary rarely has
                return self.merge("".join(whole)) == whole
            crossing = self.pieces.get(left + right)
            # Of equal merges, the one further left comes first.
            if crossing and crossing[0] > left_used and crossing[0] >= right_used:
                return False
            if left_made == right_made == np.inf:
                return True
            if right_made <= left_made:
                right_used, right = right_made, self._halves(right)[0]
            else:
                left_used, left = left_made, self._halves(left)[1]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[pair] = self._apart(*pair)
        return self[pair]


class Encoder(dict):
    """Maps a word (with its leading space marks) to its packed ids; fills itself."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.pieces = vocabulary.scores
        self.packed = {piece: pack([i]) for piece, (_, i) in self.pieces.items()}
        self.byte_ids = {b: pack([i]) for i, b in vocabulary.bytes.items()}
        self.longest_space = max(len(p) for p in self.pieces if set(p) == {SPACE})
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.compatible = Compatible(self.merge, self.pieces)
        self.begin, self.end = pack([vocabulary.begin]), pack([vocabulary.end])
        whole = SPACE * self.longest_space
        if any(self.merge(whole + whole[:n]) != [whole, *self.merge(whole[:n])] for n in range(1, len(whole))):
            raise ValueError("long runs of spaces do not split into the longest run of the vocabulary")

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Plain byte-pair merging: join the pair with the best score until none or only ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            joined = [x + y for x, y in zip(parts, parts[1:], strict=False)]
            known = [x for x in joined if x in self.pieces]
            if not known:
                return parts
            best = max(known, key=lambda x: self.pieces[x][0])
            at = joined.index(best)
            parts[at : at + 2] = [best]
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of a text without inner space marks; unknown characters stand alone."""
        last, compatible = [""] * (len(text) + 1), self.compatible
        for at, (piece, length) in self.automaton.iter(text):
            if not last[at + 1] and compatible[last[at + 1 - length], piece]:
                last[at + 1] = piece
        out, at = [], len(text)
        while at:
            out.append(last[at] or text[at - 1])
            at -= len(out[-1])
        return out[::-1]

    def spelled(self, unknown: str) -> bytes:
        """The byte pieces of a character that the vocabulary lacks."""
        return b"".join([self.byte_ids[b] for b in unknown.encode("utf-8", "surrogatepass")])

    def __missing__(self, word: str) -> bytes:
        body = word.lstrip(SPACE)
        spaces = len(word) - len(body)
        parts = self.split(SPACE + body if spaces and body else body) if body else []
        if parts and spaces:
            # The last space mark belongs to the word if a piece holds both.
            spaces -= parts[0] != SPACE
            parts = parts[parts[0] == SPACE :]
        if spaces:
            full, rest = divmod(spaces, self.longest_space)
            parts = [SPACE * self.longest_space] * full + self.merge(SPACE * rest) + parts
        packed = b"".join([self.packed.get(x) or self.spelled(x) for x in parts])
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text between the begin and end ids; null is the empty text."""
        text = (text or "").replace(" ", SPACE)
        words = _WORDS.findall(SPACE + text) if text else ()
        return self.begin + b"".join(map(self.__getitem__, words)) + self.end


class Decoder:
    """Turns packed ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.surface = [b""] * vocabulary.size
        for piece, (_, i) in vocabulary.scores.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for i, b in vocabulary.bytes.items():
            self.surface[i] = bytes([b])
        self.dropped = set(vocabulary.control)
        self.byte_ids = set(vocabulary.bytes)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; a broken byte sequence gives one U+FFFD per byte."""
        every = np.frombuffer(ids or b"", "<u4").tolist()
        first = next((i for i in every if i not in self.dropped), None)
        out = b"".join(map(self.surface.__getitem__, every))
        if first is not None and first not in self.byte_ids and out[:1] == b" ":
            out = out[1:]  # the mark that encoding puts before a text
        try:
            return out.decode()
        except UnicodeDecodeError:
            return _replace_bad_bytes(out)


def _replace_bad_bytes(data: bytes) -> str:
    out = []
    while data:
        try:
            return "".join([*out, data.decode()])
        except UnicodeDecodeError as bad:
            out += [data[: bad.start].decode(), "�"]
            data = data[bad.start + 1 :]
    return "".join(out)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Packed ids of a text column, begin and end ids included; a null text counts as empty."""
    return per_value(lambda: kept(Encoder, vocabulary).encode, pa.binary(), "binary")(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of packed ids; null gives the empty text."""
    return per_value(lambda: kept(Decoder, vocabulary).decode, pa.string(), "string")(ids)


def count(ids: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")


def pack(ids: Iterable[int]) -> bytes:
    """Pack ids for ``decode``."""
    return np.fromiter(ids, "<u4").tobytes()

