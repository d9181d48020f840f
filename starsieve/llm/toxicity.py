"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets and digits or
signs written for letters become plain letters.  An Aho-Corasick automaton then
finds all lexicon words and exception phrases in one pass; a word inside an
exception phrase does not count.  Counts are normalised by text length.

The lexicon is learned from labelled texts: candidate words and word stems by
their document counts in each class, their weights by logistic regression.
"""

from __future__ import annotations

import functools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.words import text_slices

SAMPLE_TEXTS = 10_000  # labelled texts that the lexicon is learned from
LEAST_TEXTS = 3  # toxic texts that a lexicon entry must occur in
LEAST_SURE = 3  # standard errors by which it must be more frequent in toxic texts
STEM = 4  # letters of the shortest stem

# Letters of other alphabets and digits, and the plain letters they are read as.
LOOKALIKES = "аеорсхуіѕјһԁαεορνικτ" "01345789"
PLAIN = "aeopcxyisjhdaeopvikt" "oieastbg"
# A single sign before a letter is read as a letter; elsewhere it is punctuation.
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
_SIGN = re.compile(r"(?<![@$!|])[@$!|](?=[^\W\d_])")
# l and 1, i and 1 are both common, so all three fold to i.
FOLD = str.maketrans(LOOKALIKES + "l", PLAIN + "i")
# Everyday phrases in which a word of abuse means no harm.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "sore loser", "idiot proof", "stupid simple", "pond scum", "soap scum")
_WORD = re.compile(r"[^\W\d_]+")


def folded(text: str | None) -> str:
    """The text in plain letters, i, l and 1 alike."""
    return _SIGN.sub(lambda m: SIGNS[m[0]], (text or "").lower().translate(FOLD))


class Lexicon:
    """Weighted words and exception phrases, with the matcher for them.

    A word that ends in ``*`` is a stem: it stands for all words that begin so.
    """

    def __init__(self, words: list[str], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.words = words
        self.exceptions = [folded(x) for x in exceptions]
        self.weights = np.zeros(len(words))
        self.bias = 0.0
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def _matcher(self):
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for i, word in enumerate([*self.words, *self.exceptions]):
                stem = word.removesuffix("*")
                self._automaton.add_word(stem, (*self._automaton.get(stem, ()), (i, len(stem), stem == word)))
            self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str | None) -> dict[int, float]:
        """Per lexicon word found: its count, divided by the root of the text's length in pages of 3,000 characters."""
        if not text or not len(self.words) + len(self.exceptions):
            return {}
        text = folded(text)
        hits, spared = [], []
        for last, entries in self._matcher().iter(text):
            end = last + 1
            for i, size, whole in entries:
                start = end - size
                if (start and text[start - 1].isalpha()) or (whole and end < len(text) and text[end].isalpha()):
                    continue
                (hits if i < len(self.words) else spared).append((start, end, i))
        found: dict[int, float] = {}
        at = 0
        spared.sort()
        for start, end, i in sorted(hits):
            while at < len(spared) and spared[at][1] <= start:
                at += 1
            if at == len(spared) or spared[at][0] > start or spared[at][1] < end:
                found[i] = found.get(i, 0) + 1
        scale = (1 + len(text) / 3000) ** 0.5
        return {i: n / scale for i, n in found.items()}

    def score(self, text: str | None) -> float:
        """Probability of being toxic, 0 to 1."""
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[i] * x for i, x in self.features(text).items()))))


def fit_weights(lexicon: Lexicon, texts: list[str | None], labels: np.ndarray, steps: int = 25) -> None:
    """Set weights and bias by logistic regression with a Gaussian prior, by Newton's method."""
    # A text has few of the words, so only its own values are kept; the last one is the bias.
    size = len(lexicon.words) + 1
    found = [{**lexicon.features(text), size - 1: 1.0} for text in texts]
    columns, values = [np.array([*f]) for f in found], [np.array([*f.values()]) for f in found]
    row, column, value = np.repeat(np.arange(len(texts)), [len(c) for c in columns]), np.concatenate(columns), np.concatenate(values)
    prior = np.append(np.full(size - 1, 0.1), 1e-3)
    w = np.zeros(size)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, value * w[column], len(texts))))
        hessian = np.diag(prior)
        for c, v, spread in zip(columns, values, p * (1 - p)):
            hessian[c[:, None], c] += spread * v[:, None] * v
        step = np.linalg.solve(hessian, np.bincount(column, value * (labels - p)[row], size) - prior * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    lexicon.weights, lexicon.bias = np.maximum(w[:-1], 0), float(w[-1])


def _entries(word: str) -> tuple[str, ...]:
    """All lexicon entries that match a word: itself and its stems, up to the whole word."""
    return word, *(word[:n] + "*" for n in range(STEM, len(word) + 1))


def _text_counts(texts: list[str | None], entries) -> Counter:
    """In how many texts each entry occurs; ``entries`` gives those of a word."""
    counts: Counter = Counter()
    for text in texts:
        counts.update(set().union(*map(entries, set(_WORD.findall(folded(text))))))
    return counts


def _candidates(toxic: list[str | None], clean: list[str | None]) -> list[str]:
    """Words and stems that are surely more frequent in toxic texts, the surest first.

    An entry is judged without the words that surer entries match already, so
    each one adds words of its own.
    """
    def surely(t: int, c: int) -> float:
        odds = np.log((t + 0.5) / (len(toxic) + 1)) - np.log((c + 0.5) / (len(clean) + 1))
        return odds / (1 / (t + 0.5) + 1 / (c + 0.5)) ** 0.5  # in standard errors

    among_toxic = {w: n for w, n in _text_counts(toxic, _entries).items() if n >= LEAST_TEXTS}
    among_clean = _text_counts(clean, functools.cache(lambda word: tuple(w for w in _entries(word) if w in among_toxic)))
    sure = {w: s for w, t in among_toxic.items() if (s := surely(t, among_clean[w])) > LEAST_SURE}

    matches: dict[str, set[str]] = {w: set() for w in sure}
    places: dict[str, tuple[list[int], list[int]]] = {}  # the toxic and the clean texts that have a word
    known = functools.cache(lambda word: tuple(w for w in _entries(word) if w in sure))
    for side, texts in enumerate((toxic, clean)):
        for i, text in enumerate(texts):
            for word in set(_WORD.findall(folded(text))):
                if known(word):
                    places.setdefault(word, ([], []))[side].append(i)
    for word in places:
        for entry in known(word):
            matches[entry].add(word)

    chosen: list[str] = []
    matched: set[str] = set()
    # Of entries that are equally sure the longest comes first, and a stem before its own whole word.
    for entry in sorted(sure, key=lambda w: (-sure[w], -len(w), w)):
        new = matches[entry] - matched
        t, c = (len(set().union(*(places[word][side] for word in new))) for side in (0, 1))
        if t >= LEAST_TEXTS and surely(t, c) > LEAST_SURE:
            chosen.append(entry)
            matched |= new
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                  sample_texts: int = SAMPLE_TEXTS, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from at most about ``sample_texts`` labelled texts, chosen by a hash of their ids.

    Without labels the lexicon is empty and every text scores 0.5.
    """
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label")).distinct()
    share = sample_texts / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col).select("_text", "_label").collect()
    y = np.array([r["_label"] for r in sample], float)
    lexicon = Lexicon(_candidates([r["_text"] for r in sample if r["_label"]], [r["_text"] for r in sample if not r["_label"]]), exceptions)
    if len(sample):
        fit_weights(lexicon, [r["_text"] for r in sample], y)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and score.  Null and empty texts get the score of a text without lexicon words."""
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()

    def scores(batches):
        for batch in batches:
            for part in text_slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array([lexicon.score(t) for t in part.column("_text").to_pylist()], pa.float64())], ["_id", "score"])

    return source.mapInArrow(scores, f"_id {kind}, score double").withColumnRenamed("_id", id_col)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def keep(batches):
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield part.filter(pa.array([lexicon.score(t) < threshold for t in part.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
