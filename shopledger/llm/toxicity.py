"""Toxic documents by a support vector machine on a subsequence string kernel.

Two words are similar if they share many subsequences of three characters, where
each character skipped in between lowers the weight. Insults with a character inserted
therefore stay close to their plain form, and inflected ones close to their stem.
Punctuation inside a word is dropped, and single letters in a row are read as one
word, so "i.d-i_o.t" and "i d i o t" equal the plain word.

The kernel is never evaluated between all sentences. A few dozen training words serve
as Nystroem landmarks; a sentence is described by its best similarity to each, mapped
so that inner products approximate the kernel, and a linear SVM separates the
sentences. Only documents carry labels: every sentence of a clean document is clean,
while a toxic document has at least one toxic sentence, and training alternates between
picking its toxic sentences and fitting. Toxic texts are also shown with a letter inserted
into each word that became a landmark, which keeps the border clear of such spellings.
A document scores as its worst sentence does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from shopledger.llm.workers import kept, whole_batches

#: Longest stretch of a shared subsequence, and the weight of each skipped character.
SPAN, DECAY = 7, 0.75
#: Lengths of word beginnings, with the mark of the edge, that may become landmarks.
BEGINNINGS = (5, 6, 7)
SLOTS = 1 << 20
#: Letters inserted into known insults while fitting.
INSERTED = "aeiostnx"
#: Words whose similarities one worker keeps.
KEPT_WORDS = 250_000
#: Characters that are described at once; longer texts are cut between sentences.
CHUNK = 1 << 19
_OFFSETS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, the weight of each similarity, and the scale of the score."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    slope: float
    offset: float

    @property
    def key(self) -> int:
        return hash(self)


def fold(word: str) -> str:
    """The letters and digits of a lower-case word."""
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hash slot and weight of every subsequence; ``^`` and ``$`` mark a word's edges.

    The weights are divided by the norm that a word of its length has without repeats.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # characters up to the word's end
    norm = np.full(len(words), 1e-9)
    for _, last in _OFFSETS:
        norm += np.maximum(sizes - last, 0) * DECAY ** (2 * (last - 2))
    norm = np.sqrt(norm)
    number, slot, weight = [], [], []
    for middle, last in _OFFSETS:
        at = np.flatnonzero(left > last)
        mixed = codes[at] * np.uint32(0x9E3779B1) + codes[at + middle] * np.uint32(0x85EBCA6B) + codes[at + last] * np.uint32(0xC2B2AE35)
        number.append(word[at])
        slot.append((mixed ^ (mixed >> np.uint32(13))) % np.uint32(SLOTS))
        weight.append(DECAY ** (last - 2) / norm[word[at]])
    return np.concatenate(number), np.concatenate(slot), np.concatenate(weight)


class Similarity:
    """Kernel values between words and the landmarks.

    A subsequence that occurs several times in a word counts as its tightest occurrence.
    The value is squared, so that one close match outweighs many faint ones.
    """

    def __init__(self, landmarks: tuple[str, ...]):
        number, slot, weight = subsequences(list(landmarks))
        self.count = len(landmarks)
        # Landmarks that share a subsequence are few, so each slot lists its own ones.
        pair, at = np.unique(slot.astype(np.int64) * self.count + number, return_inverse=True)
        best = np.zeros(len(pair))
        np.maximum.at(best, at, weight)
        used, first, sizes = np.unique(pair // self.count, return_index=True, return_counts=True)
        self.rows = np.zeros(SLOTS, np.int32)
        self.rows[used] = np.arange(1, len(used) + 1)
        self.first, self.sizes = np.append(0, first), np.append(0, sizes)
        self.landmark, self.value = pair % self.count, best

    def __call__(self, words: list[str]) -> np.ndarray:
        number, slot, weight = subsequences(words)
        row = self.rows[slot]
        hit = np.flatnonzero(row)
        pair = number[hit] * len(self.first) + row[hit]
        order = np.lexsort((-weight[hit], pair))
        hit = hit[order[np.flatnonzero(np.diff(pair[order], prepend=-1))]]
        sizes = self.sizes[row[hit]]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.first[row[hit]], sizes)
        cell = np.repeat(number[hit] * self.count, sizes) + self.landmark[at]
        out = np.bincount(cell, np.repeat(weight[hit], sizes) * self.value[at], len(words) * self.count)
        return (out * out).astype(np.float32).reshape(len(words), self.count)


class Sentences:
    """Describes sentences by their best similarity to each landmark."""

    def __init__(self, landmarks: tuple[str, ...]):
        self.similarity = Similarity(landmarks)
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[str, int] = {}
        self.table = np.zeros((1024, self.similarity.count), np.float32)
        self.ends, self.single = np.zeros(1024, bool), np.zeros(1024, bool)

    def _learn(self, words: list[str]) -> None:
        start = len(self.ids)
        self.ids.update(zip(words, range(start, start + len(words)), strict=True))
        while len(self.ids) > len(self.table):
            self.table, self.ends, self.single = (np.concatenate((x, np.zeros_like(x))) for x in (self.table, self.ends, self.single))
        for at in range(0, len(words), 1 << 14):
            part = words[at : at + (1 << 14)]
            rows = slice(start + at, start + at + len(part))
            folded = [fold(w) for w in part]
            self.table[rows] = self.similarity([f"^{w}$" for w in folded])
            self.ends[rows] = [w[-1] in ".!?" for w in part]
            self.single[rows] = [len(w) == 1 for w in folded]

    def describe(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One row of similarities per sentence, and the number of its text; empty texts have none."""
        if len(self.ids) > KEPT_WORDS:
            self._forget()
        split = [t.lower().split() for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = [w for s in split for w in s]
        if not words:
            return np.zeros((0, self.table.shape[1]), np.float32), np.zeros(0, np.int64)
        if new := set(words).difference(self.ids):
            self._learn(sorted(new))
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(texts)), sizes)
        begins = np.diff(text, prepend=-1) > 0
        begins[1:] |= self.ends[ids[:-1]]
        ids = self._spelled(words, ids, begins)
        first = np.flatnonzero(begins)
        return np.maximum.reduceat(self.table[ids], first, axis=0), text[first]

    def _spelled(self, words: list[str], ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Read three or more single letters in a row as one word, at the first one's place."""
        run = self.single[ids]
        if not run.any():
            return ids
        edges = np.flatnonzero(np.diff(np.concatenate(([False], run, [False])).astype(np.int8)))
        found = {}
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            cuts = [a, *(np.flatnonzero(begins[a + 1 : b]) + a + 1).tolist(), b]
            found |= {x: "".join(fold(w) for w in words[x:y]) for x, y in zip(cuts, cuts[1:], strict=False) if y - x > 2}
        if new := set(found.values()).difference(self.ids):
            self._learn(sorted(new))
        for at, word in found.items():
            ids[at] = self.ids[word]
        return ids


def parts(text: str) -> list[str]:
    """A text in parts of at most ``CHUNK`` characters, cut after the end of a sentence.

    Only within a sentence that is longer than that, the cut comes after a word, or after
    any character if there is no space either.
    """
    found, start = [], 0
    while len(text) - start > CHUNK:
        end = start + CHUNK
        at = max(text.rfind(mark + space, start, end) for mark in ".!?" for space in " \n") + 1
        at = at or text.rfind(" ", start, end) + 1 or end
        found.append(text[start:at])
        start = at
    return [*found, text[start:]]


def batches_of(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts, or parts of long ones, in batches of about ``CHUNK`` characters, with their numbers."""
    numbers, batch, size = [], [], 0
    for number, text in enumerate(texts):
        for part in parts(text) if len(text) > CHUNK else (text,):
            numbers.append(number)
            batch.append(part)
            size += len(part)
            if size >= CHUNK:
                yield numbers, batch
                numbers, batch, size = [], [], 0
    if batch:
        yield numbers, batch


def fit(sample: pd.DataFrame, landmarks: int = 48, rounds: int = 4) -> ToxicityModel:
    """Learn from columns ``text`` and ``label`` (1 toxic, 0 clean).

    Without both labels there is nothing to tell apart, and every text scores the
    share of toxic rows (0 without rows).
    """
    toxic = sample["label"].to_numpy(int) == 1
    if toxic.all() or not toxic.any():
        rate = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(("none",), (0.0,), 0.0, 1.0, float(np.log(rate / (1 - rate))))
    texts = sample["text"].tolist()
    chosen = _landmarks(texts, toxic, landmarks)
    # Texts with altered insults move the border; the landmarks stay.
    insults = {w[1:-1] for w in chosen[: (len(chosen) + 1) // 2] if w.endswith("$") and len(w) > 3}
    texts += [x for t, bad in zip(texts, toxic.tolist(), strict=True) if bad and (x := _altered(t, insults)) != t]
    toxic = np.append(toxic, np.ones(len(texts) - len(toxic), bool))
    kernel = Similarity(chosen)(list(chosen)).astype(float)
    size, base = np.linalg.eigh((kernel + kernel.T) / 2)
    good = size > 1e-3 * size.max()
    project = base[:, good] / np.sqrt(size[good])
    sentences, described = Sentences(chosen), []
    for numbers, batch in batches_of(texts):
        rows, at = sentences.describe(batch)
        described.append((rows, np.array(numbers)[at]))
    best, text = (np.concatenate(x) for x in zip(*described, strict=True))
    rows = best @ project
    clean = np.flatnonzero(~toxic[text])
    if not len(clean):
        return fit(sample.iloc[:0])
    # At first the toxic sentences are those that come close to a landmark of the toxic texts.
    worth = best[:, : (len(chosen) + 1) // 2].max(axis=1) - 0.5
    blank = np.zeros((1 + len(clean) // 20, rows.shape[1]))  # a sentence unlike every landmark is clean
    for _ in range(rounds):
        guilty = worth > 0
        guilty[_worst(worth, text)] = True
        take = np.concatenate((clean, np.flatnonzero(guilty & toxic[text])))
        sign = np.concatenate((np.where(toxic[text[take]], 1.0, -1.0), np.full(len(blank), -1.0)))
        weights, bias = _svm(np.concatenate((rows[take], blank)), sign)
        worth = rows @ weights + bias
    last = _worst(worth, text)
    slope, offset = _scale(worth[last], toxic[text[last]])
    return ToxicityModel(chosen, tuple((project @ weights).tolist()), float(bias), slope, offset)


def _altered(text: str, words: set[str]) -> str:
    """The text with a letter inserted into each of ``words``, if it has any."""
    split, changed = text.lower().split(), False
    for place, word in enumerate(split):
        if (plain := fold(word)) in words:
            at = 1 + place % (len(plain) - 1)
            end = word[-1] if word[-1] in ".!?" else ""
            split[place], changed = f"{plain[:at]}{INSERTED[place % len(INSERTED)]}{plain[at:]}{end}", True
    return " ".join(split) if changed else text


def _worst(worth: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Position of each text's highest value."""
    order = np.lexsort((-worth, text))
    return order[np.flatnonzero(np.diff(text[order], prepend=-1))]


def _landmarks(texts: list[str], toxic: np.ndarray, count: int) -> tuple[str, ...]:
    """Mostly words and word beginnings that set toxic texts apart, unlike each other; some ordinary ones."""
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic.tolist(), strict=True):
        words = {f"^{w}$" for x in set(text.lower().split()) if len(w := fold(x)) > 2}
        seen[label].update(words | {w[:k] for w in words for k in BEGINNINGS if len(w) > k + 1})
    n1, n0 = toxic.sum(), (~toxic).sum()
    gain = {w: c / n1 * np.log((c + 0.5) * (n0 + 1) / (seen[False][w] + 0.5) / (n1 + 1)) for w, c in seen[True].items() if c > 1 or n1 < 20}
    ranked = sorted(gain, key=lambda w: (-gain[w], -len(w), w))[: 40 * count]
    marks: list[str] = []
    unlike = np.ones(len(ranked), bool)
    while unlike.any() and len(marks) < count * 2 // 3:
        at = int(unlike.argmax())
        marks.append(ranked[at])
        unlike &= Similarity((ranked[at],))(ranked)[:, 0] < 0.4
        unlike[at] = False
    ordinary = sorted(set(seen[False]) - set(marks), key=lambda w: (-seen[False][w], w))
    spread = np.unique(np.geomspace(1, max(1, len(ordinary)), count // 3).astype(int)) - 1
    return tuple(marks + [ordinary[k] for k in spread if k < len(ordinary)]) or ("none",)


def _svm(rows: np.ndarray, sign: np.ndarray, cost: float = 1000.0) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss, both classes weighing the same, by Newton steps."""
    data = np.hstack((rows, np.ones((len(rows), 1))))
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())) * cost * 100
    ridge = np.diag(np.append(np.ones(rows.shape[1]), 1e-3))
    weights = np.zeros(data.shape[1])
    for _ in range(30):
        inside = sign * (data @ weights) < 1
        part, c = data[inside], share[inside, None]
        new = np.linalg.solve(ridge + part.T @ (part * c), part.T @ (share[inside] * sign[inside]))
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return weights[:-1], float(weights[-1])


def _scale(worth: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve from a text's worst sentence to the chance that it is toxic."""
    data, weights = np.column_stack((worth, np.ones(len(worth)))), np.zeros(2)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (share * (toxic - chance)) - 1e-3 * weights
        curve = data.T @ (data * (share * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.sentences = model, Sentences(model.landmarks)
        self.weights = np.array(model.weights, np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1; a text without words is as clean as an ordinary sentence can be."""
        worst = np.full(len(texts), -np.inf)
        for numbers, batch in batches_of(texts):
            best, text = self.sentences.describe(batch)
            np.maximum.at(worst, np.array(numbers)[text], best @ self.weights + self.model.bias)
        worst[worst == -np.inf] = min(self.model.bias, -1.0)
        return 1 / (1 + np.exp(-np.clip(worst * self.model.slope + self.model.offset, -30, 30)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column: 0 to 1, 0.5 and more for texts held to be toxic.

    A text without words, or null, scores like a plainly clean one.
    """

    def run(batches):
        scorer = kept(_Scorer, model)
        for batch in batches:
            yield pa.array(scorer.score([x.as_py() or "" for x in batch]), pa.float64())

    return whole_batches(run, "double")(text)
