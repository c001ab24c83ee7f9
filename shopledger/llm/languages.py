"""Language of a text from spans found by a Viterbi search over its words.

Every word gets one score per language: the log-likelihood of its letter trigrams
under that language's counts. The word's script first narrows the languages: those
that hardly ever use it in training are ruled out for the word. The best labelling
of the whole text then weighs the word scores against a penalty for each change of
language, which keeps borrowed and ambiguous words from breaking up a span but lets
real passages in another language stand. The text's language is the one whose spans
hold the most letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from shopledger.llm.workers import kept, per_value

#: First code points of the scripts told apart; a script ends where the next begins.
SCRIPTS = {
    "Latin": 0x41, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600,
    "Indic": 0x900, "Thai": 0xE00, "Lao": 0xE80, "Tibetan": 0xF00, "Myanmar": 0x1000, "Georgian": 0x10A0,
    "Hangul Jamo": 0x1100, "Ethiopic": 0x1200, "other": 0x13A0, "Latin additional": 0x1E00,
    "Greek extended": 0x1F00, "symbols": 0x2000, "Kana": 0x3040, "Han": 0x3400, "further": 0xA000,
    "Hangul": 0xAC00, "compatibility": 0xD7FC,
}
UNKNOWN = "und"
SLOTS = 1 << 16
#: Words whose totals are held as Python numbers at a time.
STEPS = 1 << 12
#: A language is a candidate for a script that has at least this share of its letters.
LEAST_SHARE = 0.005
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", SPANS)])
RESULT_TYPE = "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram scores and script use of the learned languages."""

    names: tuple[str, ...]
    trigrams: np.ndarray  # slots x languages
    scripts: np.ndarray  # scripts x languages, 0 for candidates, else a large loss
    switch: float

    @property
    def key(self) -> int:
        return hash((self.names, self.switch, self.trigrams.tobytes()))


class _Letters:
    """Which code points are letters, and each one's script."""

    def __init__(self):
        codes = np.arange(0x110000, dtype=np.int64)
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.script = (np.searchsorted(list(SCRIPTS.values()), codes, side="right") - 1).clip(0).astype(np.int8)

    key = "letters"

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Positions of the letters, their trigram slots, each word's first letter and its script."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = self.is_letter[codes]
        at = np.flatnonzero(letter)
        if not len(at):
            return None
        edged = np.zeros(len(codes) + 2, np.uint32)
        edged[1:-1] = codes * letter
        slots = edged[at] * np.uint32(0x9E3779B1) + edged[at + 1] * np.uint32(0x85EBCA6B) + edged[at + 2] * np.uint32(0xC2B2AE35)
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        return at, (slots ^ (slots >> np.uint32(15))) % np.uint32(SLOTS), first, self.script[codes[at[first]]]


def fit(sample: pd.DataFrame, switch: float = 16.0) -> LanguageModel:
    """Learn from columns ``text`` and ``label`` (the language); rows without letters count for nothing.

    ``switch`` is the loss, in natural log units, for a change of language between words.
    """
    letters, names = _Letters(), tuple(sorted(set(sample["label"])))
    counts = np.full((SLOTS, len(names)), 0.1)
    scripts = np.full((len(SCRIPTS), len(names)), 1e-9)
    for text, label in zip(sample["text"], sample["label"], strict=True):
        if found := letters.words(_lower(text)):
            at, slots, first, script = found
            k = names.index(label)
            counts[:, k] += np.bincount(slots, minlength=SLOTS)
            scripts[:, k] += np.bincount(script, np.diff(first, append=len(at)), minlength=len(SCRIPTS))
    trigrams = np.log(counts / counts.sum(axis=0)).astype(np.float32) if names else counts.astype(np.float32)
    allowed = scripts / scripts.sum(axis=0) >= LEAST_SHARE if names else scripts.astype(bool)
    barred = np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0.0, -1000.0).astype(np.float32)
    return LanguageModel(names, trigrams, barred, switch)


def _lower(text: str) -> str:
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


class _Labeller:
    def __init__(self, model: LanguageModel):
        self.model, self.letters = model, _Letters()

    def label(self, text: str | None) -> dict:
        model = self.model
        found = self.letters.words(_lower(text)) if text and model.names else None
        if not found:
            return {"lang": UNKNOWN, "score": 0.0, "spans": []}
        at, slots, first, script = found
        scores = np.add.reduceat(model.trigrams[slots], first, axis=0) + model.scripts[script]
        path = best_path(scores, model.switch)
        letters = np.bincount(path, np.diff(first, append=len(at)), minlength=len(model.names))
        top = int(letters.argmax())
        new = np.flatnonzero(np.diff(path, prepend=-1))
        starts, ends = at[first[new]], at[np.append(first[new[1:]], len(at)) - 1] + 1
        spans = [
            {"start": a, "end": b, "lang": model.names[k]}
            for a, b, k in zip(starts.tolist(), ends.tolist(), path[new].tolist(), strict=True)
        ]
        return {"lang": model.names[top], "score": float(letters[top] / len(at)), "spans": spans}


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """Labels (one per row of ``scores``) with the highest total, less ``switch`` per change."""
    scores = scores.astype(np.float64)
    top = int(scores.sum(axis=0).argmax())
    # If no other label gains more than half a switch on any stretch, no change can pay.
    gain = np.cumsum(scores - scores[:, top : top + 1], axis=0)
    low = np.minimum.accumulate(np.vstack((np.zeros(gain.shape[1]), gain[:-1])), axis=0)
    if (gain - low).max() <= switch / 2:
        return np.full(len(scores), top)
    totals = np.empty_like(scores)
    last = [0.0] * scores.shape[1]
    for at in range(0, len(scores), STEPS):
        rows = []
        for row in scores[at : at + STEPS].tolist():
            least = max(last) - switch
            last = [(x if x > least else least) + y for x, y in zip(last, row, strict=True)]
            rows.append(last)
        totals[at : at + STEPS] = rows
    # Going back, a label holds until the last word after which changing to it paid.
    best = totals.argmax(axis=1)
    changed = totals[:-1] < totals[:-1].max(axis=1, keepdims=True) - switch
    changes = [np.flatnonzero(column) for column in changed.T]
    path, end = np.empty(len(scores), np.int64), len(scores)
    while end:
        label = best[end - 1]
        before = np.searchsorted(changes[label], end - 1)
        start = int(changes[label][before - 1]) + 1 if before else 0
        path[start:end] = label
        end = start
    return path


def identify(text: Column, model: LanguageModel) -> Column:
    """Language of a text column, as a struct of ``lang``, ``score`` and ``spans``.

    ``score`` is the share of the letters that lie in spans of ``lang``; a span's
    ``start`` and ``end`` count code points. A text without letters, or null, is
    ``und`` with score 0 and no spans, and so is every text if nothing was learned.
    """
    return per_value(lambda: kept(_Labeller, model).label, RESULT, RESULT_TYPE)(text)
