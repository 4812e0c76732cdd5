"""Language spans of mixed-language text.

A model of character trigrams per language scores every word.  The script of a
word narrows the languages that may claim it.  Viterbi decoding over the words,
with a penalty for switching, then labels spans; a document's language is the
one that covers most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.shingles import chunks

#: Trigrams are hashed into so many cells.
CELLS = 1 << 16
#: Texts are scored in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1_000_000
UNKNOWN = "und"
#: First code point of each range of scripts; a range lasts until the next one.
SCRIPTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai and lao"),
    (0x0F00, "other"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
    (0x32000, "other"),
)
SCRIPT_NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` (cell x language) are log probabilities; ``allowed`` (script x language) narrows candidates."""

    languages: tuple[str, ...]
    scores: np.ndarray
    allowed: np.ndarray


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case form if it is a letter, else 0; and its script."""
    top = 0x32400
    low = np.zeros(0x110000, np.uint32)
    for i in range(top):
        c = chr(i)
        if c.isalpha():
            small = c.lower()
            low[i] = ord(small) if len(small) == 1 else i
    script = np.zeros(0x110000, np.uint8)
    for start, name in SCRIPTS:
        script[start:] = SCRIPT_NAMES.index(name)
    return low, script


def words_of(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Trigram cell per letter, first letter per word, script per word and the words before each text."""
    low, script = _letters()
    joined = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = low[joined]
    letter = chars > 0
    before = np.concatenate(([0], chars[:-1])).astype(np.uint32)
    after = np.concatenate((chars[1:], [0])).astype(np.uint32)
    mixed = (before * np.uint32(0x9E3779B1)) ^ (chars * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    cells = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16))[letter]
    first = letter & (before == 0)
    starts = np.cumsum(letter)[first] - 1
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    word_count = np.concatenate(([0], np.cumsum(first)))
    return cells, starts, script[joined[first]], word_count[np.concatenate(([0], ends))]


def word_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score per word and language, letters per word, and the words before each text."""
    cells, starts, scripts, before = words_of(texts)
    if not len(starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64), before
    columns = [np.add.reduceat(model.scores[:, i][cells], starts) for i in range(len(model.languages))]
    letters = np.diff(np.append(starts, len(cells)))
    return np.stack(columns, 1) + np.where(model.allowed, 0, -1e4)[scripts].astype(np.float32), letters, before


def viterbi(scores: np.ndarray, before: np.ndarray, penalty: float) -> np.ndarray:
    """Best language per word when each switch inside a text costs ``penalty``; all texts advance together."""
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    lengths = np.diff(before)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = before[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each step
    came = np.zeros(scores.shape, np.uint8)
    stay = np.arange(scores.shape[1], dtype=np.uint8)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    last = np.zeros(len(order), np.int64)
    for step in range(int(lengths[0])):
        n = active[step]
        rows, old = starts[:n] + step, best[:n]
        top = old.argmax(1)
        change = old[np.arange(n), top][:, None] - penalty
        came[rows] = np.where(change > old, top[:, None], stay)
        best[:n] = np.maximum(old, change) + scores[rows]
    last = best.argmax(1)
    for step in range(int(lengths[0]) - 1, -1, -1):
        n = active[step]
        rows = starts[:n] + step
        labels[rows] = last[:n]
        last[:n] = came[rows, last[:n]]
    return labels


def _labelled(texts: list[str], model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word labels, letters per word and the words before each text."""
    scores, letters, before = word_scores(texts, model)
    return viterbi(scores, before, penalty), letters, before


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in (part for whole in batches for part in chunks(whole, 1, SLICE_BYTES)):
        labels, letters, before = _labelled([t or "" for t in batch.column(1).to_pylist()], model, penalty)
        text = np.repeat(np.arange(batch.num_rows), np.diff(before))
        share = np.bincount(text * len(names) + labels, letters, batch.num_rows * len(names)).reshape(-1, len(names))
        total = share.sum(1)
        share[:, -1] = total == 0
        winner = share.argmax(1)
        score = np.where(total > 0, share[np.arange(len(share)), winner] / np.maximum(total, 1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names[winner], pa.string()), pa.array(score)],
            names=[batch.schema.names[0], "lang_pred", "score"],
        )


def language_spans(text: str, model: LanguageModel, penalty: float = 12.0) -> list[tuple[int, str]]:
    """(first word, language) of every span of one text, words counted from 0."""
    labels, _, _ = _labelled([text], model, penalty)
    change = np.flatnonzero(np.diff(labels, prepend=-1))
    return [(int(i), model.languages[labels[i]]) for i in change]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, cell, count); cells past the trigrams count letters per script."""
    for batch in (part for whole in batches for part in chunks(whole, 1, 4 * SLICE_BYTES)):
        texts = batch.column(1).to_pylist()
        langs = batch.column(0).to_pylist()
        for lang in sorted(set(langs)):
            cells, starts, scripts, _ = words_of([t for t, x in zip(texts, langs, strict=True) if x == lang])
            letters = np.diff(np.append(starts, len(cells)))
            counts = np.concatenate(
                (np.bincount(cells, minlength=CELLS), np.bincount(scripts, letters, len(SCRIPT_NAMES)))
            ).astype(np.int64)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                names=["lang", "cell", "n"],
            )


def train(labelled: DataFrame, lang: str = "lang", text: str = "text", documents_per_language: int = 2000) -> LanguageModel:
    """Fit the trigram model on about ``documents_per_language`` hashed picks of every language.

    Rows with a null language or text are left out.  What comes back to the
    driver is one number per language and cell.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((CELLS, 0), np.float32), np.ones((len(SCRIPT_NAMES), 0), bool))
    chance = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents_per_language / n))])
    pick = F.pmod(F.xxhash64(F.lit("train"), "text"), F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20)
    counts = rows.where(pick).mapInArrow(_counted, "lang string, cell long, n long")
    table = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sizes))
    grid = np.zeros((CELLS + len(SCRIPT_NAMES), len(languages)))
    column = table["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    grid[table["cell"].to_numpy(np.int64), column] = table["n"].to_numpy()
    trigrams, scripts = grid[:CELLS] + 0.5, grid[CELLS:]
    allowed = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    allowed[~allowed.any(1)] = True  # a script that no language uses rules out none
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32), allowed)


def identify(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", penalty: float = 12.0
) -> DataFrame:
    """(key, lang_pred, score) for every row; the score is the share of letters in that language.

    Texts that are null or have no letter get ``und`` and 0, and so does every
    text when the model knows no language.
    """
    kind = docs.schema[key].dataType.simpleString()
    if not model.languages:
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(key, text).mapInArrow(
        lambda batches: _predicted(batches, model, penalty), f"`{key}` {kind}, lang_pred string, score double"
    )


def is_held_out(key: Column) -> Column:
    """A fixed quarter of the documents, for measuring accuracy."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2
