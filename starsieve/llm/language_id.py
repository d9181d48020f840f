"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is bound
into one vector by multiplying its letters' vectors, each rotated by its place.
A text is the sum of its trigrams' vectors, a language the sum of its sample
texts, and a text is of the language with the highest cosine.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.words import text_slices

DIMENSIONS = 1024
SAMPLE_TEXTS = 2000  # texts per language that a profile is learned from
SYMBOLS = 512
BLOCK = 1 << 21  # characters whose trigrams are counted at a time
UNKNOWN = "und"


@functools.cache
def _symbols() -> np.ndarray:
    """A symbol for each code point: 0 for what is no letter; letters of one alphabet rarely share one."""
    lower = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)])
    return np.where(lower > 0, 1 + lower % (SYMBOLS - 1), 0).astype(np.int64)


@functools.cache
def _letters() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of length 1 per text; zeros for a text without letters.  Memory does not grow with a text's length."""
    vectors = np.zeros((len(texts), DIMENSIONS))
    joined = " ".join(t or "" for t in texts) + " "
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    symbol, text = np.zeros(1, np.int64), np.zeros(1, np.int64)  # a boundary before the first text
    for at in range(0, len(joined), BLOCK):
        points = np.frombuffer(joined[at:at + BLOCK].encode("utf-32-le", "replace"), np.uint32)
        new = _symbols()[points]
        follows = np.append(symbol[-1], new[:-1])
        keep = np.flatnonzero((new > 0) | (follows > 0))  # a run of other characters is one boundary
        symbol = np.append(symbol[-2:], new[keep])
        text = np.append(text[-2:], np.searchsorted(ends, at + keep, "right"))
        _add_trigrams(vectors, symbol, text)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _add_trigrams(vectors: np.ndarray, symbol: np.ndarray, text: np.ndarray) -> None:
    """Add the vectors of all trigrams around a letter to those of the letter's text."""
    a, b, c = symbol[:-2], symbol[1:-1], symbol[2:]
    grams = ((text[1:-1] * SYMBOLS + a) * SYMBOLS + b) * SYMBOLS + c
    grams, counts = np.unique(grams[b > 0], return_counts=True)
    kinds, kind = np.unique(grams % SYMBOLS ** 3, return_inverse=True)
    letters = _letters()
    bound = letters[kinds // SYMBOLS ** 2] * np.roll(letters, 1, 1)[kinds // SYMBOLS % SYMBOLS] * np.roll(letters, 2, 1)[kinds % SYMBOLS]
    owner, first = np.unique(grams // SYMBOLS ** 3, return_index=True)
    for i, s, e in zip(owner, first, np.append(first[1:], len(grams))):
        vectors[i] += counts[s:e].astype(np.float32) @ bound[kind[s:e]].astype(np.float32)


def _summed(batches):
    for batch in batches:
        for part in text_slices(batch, "_text"):
            languages = np.array(part.column("_lang").to_pylist())
            vectors = text_vectors(part.column("_text").to_pylist())
            found = sorted(set(languages.tolist()))
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array([vectors[languages == x].sum(axis=0).tolist() for x in found], pa.list_(pa.float32()))], ["lang", "total"])


def language_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """A vector per language, from about ``sample_texts`` texts of each, chosen by a hash of their ids."""
    rows = labelled.select(F.col(id_col).cast("string").alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")).where(
        "_lang IS NOT NULL AND _text IS NOT NULL")
    counts = rows.groupBy("_lang").count()
    share = F.broadcast(counts.select("_lang", (F.lit(float(sample_texts)) / F.col("count")).alias("_share")))  # a row per language
    sample = rows.join(share, "_lang").where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000)
    profiles: dict[str, np.ndarray] = {}
    for lang, total in sample.select("_lang", "_text").mapInArrow(_summed, "lang string, total array<float>").collect():
        profiles[lang] = profiles.get(lang, 0) + np.array(total)
    return {lang: p / max(float(np.linalg.norm(p)), 1e-9) for lang, p in sorted(profiles.items())}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, lang_pred and score, the cosine with that language's profile (0 to 1).

    A null text, and one without letters, is ``und`` with score 0; so is every
    text if there is no profile.  Ties go to the first language by name.
    """
    names = np.array([*profiles, UNKNOWN])
    matrix = np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()

    def identify(batches):
        for batch in batches:
            for part in text_slices(batch, "_text"):
                vectors = text_vectors(part.column("_text").to_pylist())
                cosines = vectors @ matrix.T
                cosines[:, :-1][vectors.any(axis=1)] += 2  # any language comes before none
                best = cosines.argmax(axis=1)
                best[~vectors.any(axis=1)] = len(names) - 1
                score = cosines[np.arange(len(best)), best] - 2 * (best < len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1).astype(np.float64))],
                    ["_id", "lang_pred", "score"])

    return source.mapInArrow(identify, f"_id {kind}, lang_pred string, score double").withColumnRenamed("_id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds
