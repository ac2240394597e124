"""Identify the language of texts with interpolated Kneser-Ney models of character trigrams.

A text is its lower-cased letters, with one space for anything between words.
Trigram counts come from all labelled documents; one sorted array holds the
trigrams of all languages as 63-bit numbers, with a row of log probabilities
for each, and shorter contexts have arrays of their own.  The language with
the lowest cross-entropy per character wins; a text that even the winner finds
less likely than nearly all labelled texts of that language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import SLICE, ddl, record_batch

ORDER, BITS = 3, 21  # 21 bits hold any code point
DISCOUNT = 0.75
CALIBRATION_GRAMS = 20  # shorter texts say little about what is usual in a language
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Each three characters in a row as one number; empty for texts without letters."""
    codes = np.frombuffer((f" {text or ''} ").lower().encode("utf-32-le"), np.uint32)
    letters = _letters()[codes]
    keep = letters.copy()
    keep[1:] |= letters[:-1]  # one space after each word
    keep[0] = True
    codes = np.where(letters, codes, np.uint32(32))[keep].astype(np.int64)
    return codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:]


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Rows (lang, gram, n) over all documents with a language; each task sums its own before anything moves."""
    columns = {"lang": "string", "gram": "long", "n": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                grams: dict[str, list] = {}
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True):
                    grams.setdefault(lang, []).append(trigrams(text))
                for lang, found in grams.items():
                    keys = np.sort(np.concatenate(found))
                    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
                    totals[lang] = _summed([totals.get(lang, (keys[:0], keys[:0])), (keys[first], np.diff(first, append=len(keys)))])
        for lang, (keys, counts) in totals.items():
            yield record_batch(columns, [[lang] * len(keys), keys, counts])

    return docs.where("lang is not null").select("lang", F.col("text").cast("string")).mapInArrow(run, ddl(columns)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return (keys[first], np.add.reduceat(counts, first)) if len(keys) else (keys, counts)


class LanguageModels:
    """Log probabilities of characters after two others, for all languages side by side."""

    def __init__(self, langs: list[str], keys: np.ndarray, counts: np.ndarray):
        """``counts`` has a row for each of the sorted ``keys`` and a column for each language."""
        self.langs, self.levels = langs, []
        self.limits = np.full(len(langs), np.inf)
        tables = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # how many different characters precede each shorter gram
            longer, own = tables[-1]
            short, where = np.unique(longer & (1 << order * BITS) - 1, return_inverse=True)
            before = np.zeros((len(short), len(langs)))
            np.add.at(before, where, own > 0)
            tables.append((short, before))
        self.floor = -np.log(1 + max(1, len(tables[-1][0])))
        for keys, counts in reversed(tables):
            contexts, first = np.unique(keys >> BITS, return_index=True)
            total, kinds = np.add.reduceat(counts, first), np.add.reduceat(counts > 0, first, dtype=float)
            backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            at = np.searchsorted(contexts, keys >> BITS)
            lower = np.exp(self._score(keys & (1 << len(self.levels) * BITS) - 1, len(self.levels)))
            chance = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1) + backoff[at] * lower
            self.levels.append((keys, np.log(chance), contexts, np.log(backoff)))

    def _score(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probability of each gram's last character after the others, by language."""
        if not order:
            return np.full((len(grams), len(self.langs)), self.floor)
        keys, logs, contexts, backoff = self.levels[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = logs[at]
        if len(new := np.flatnonzero(keys[at] != grams)):
            own = grams[new]
            where = np.minimum(np.searchsorted(contexts, own >> BITS), len(contexts) - 1)
            known = (contexts[where] == own >> BITS)[:, None]
            out[new] = np.where(known, backoff[where], 0.0) + self._score(own & (1 << (order - 1) * BITS) - 1, order - 1)
        return out

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Cross-entropy per character of each text, by language; texts must not be empty."""
        sizes = np.array([len(t) for t in texts])
        grams = np.concatenate(texts)
        sums = np.zeros((len(texts), len(self.langs)))
        owner = np.repeat(np.arange(len(texts)), sizes)
        for at in range(0, len(grams), 1 << 18):
            part, own = self._score(grams[at : at + (1 << 18)], ORDER), owner[at : at + (1 << 18)]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            sums[own[first]] += np.add.reduceat(part, first)
        return -sums / sizes[:, None]


def learn_languages(docs: DataFrame) -> LanguageModels | None:
    """Models of all languages that ``docs`` names in ``lang``; None if there are none with letters.

    Every trigram of every language counts, so a model grows with the letters
    and languages in use, and the driver and each task hold it.
    """
    table = count_trigrams(docs).toArrow()
    if not table.num_rows:
        return None
    langs = sorted(set(table.column("lang").to_pylist()))
    column = np.searchsorted(langs, table.column("lang").to_pylist())
    keys, row = np.unique(table.column("gram").to_numpy(), return_inverse=True)
    matrix = np.zeros((len(keys), len(langs)))
    matrix[row, column] = table.column("n").to_numpy()
    models = LanguageModels(langs, keys, matrix)
    models.limits = rejection_limits(docs, models)
    return models


def rejection_limits(docs: DataFrame, models: LanguageModels) -> np.ndarray:
    """By language the cross-entropy beyond which a text is unlike it: a fifth above that of nearly all its labelled texts."""
    columns = {"lang": "string", "entropy": "double"}
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True)
                known = [(lang, grams) for lang, text in rows if lang in models.langs and len(grams := trigrams(text)) >= CALIBRATION_GRAMS]
                if known:
                    own = np.searchsorted(models.langs, [lang for lang, _ in known])
                    yield record_batch(columns, [[lang for lang, _ in known], models.entropies([grams for _, grams in known])[np.arange(len(known)), own]])

    own = docs.where("lang is not null").select("lang", F.col("text").cast("string")).mapInArrow(run, ddl(columns))
    found = dict(own.groupBy("lang").agg(F.percentile_approx("entropy", 0.99)).collect())
    return np.array([1.2 * found.get(lang, np.inf) for lang in models.langs])


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Per document ``lang_pred``, ``score`` from 0 to 1, and ``rejected``: unlike any learned language.

    Texts without letters, null ones among them, are ``und`` with score 0.
    """
    columns = {"doc_id": "long", "lang_pred": "string", "score": "double", "rejected": "boolean"}
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                grams = [trigrams(text) for text in part.column(1).to_pylist()]
                full = [k for k, g in enumerate(grams) if len(g) and models]
                out = [(UNKNOWN, 0.0, True)] * len(grams)
                if full:
                    values = models.entropies([grams[k] for k in full])
                    best = values.argmin(1)
                    lowest = values[np.arange(len(full)), best]
                    weight = np.array([min(len(grams[k]), 40) for k in full])
                    chance = 1 / np.exp((lowest[:, None] - values) * weight[:, None]).sum(1)
                    for k, b, c, r in zip(full, best.tolist(), chance.tolist(), (lowest > models.limits[best]).tolist(), strict=True):
                        out[k] = (models.langs[b], c, r)
                yield record_batch(columns, [part.column(0), *zip(*out, strict=True)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ddl(columns))


def fold(folds: int) -> Column:
    """Number of the fold that a document's id puts it in."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))
