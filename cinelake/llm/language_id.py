"""Language identification by character models with interpolated Kneser-Ney smoothing.

One model per language predicts each letter from the three before it. Counts of all languages stand side by side in
arrays sorted by n-gram hash. A text gets the language whose model has the least cross-entropy per character. How far
that cross-entropy may lie above a language's usual one is calibrated on all labelled texts, each judged by a model
that was learned without it and its fold; beyond it a text is rejected as being in no learned language. A language with
fewer than ``FEWEST`` different texts has no such limit.

Defined cases: NULL texts and texts without a letter are ``und`` and rejected; so is everything if nothing was
learned; rows without a language teach nothing; repeated rows count each; long texts are scored whole, in pieces;
columns other than ``doc_id``, ``text`` and, for training, ``lang`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import free_name, saved
from cinelake.llm.words import text_chunks

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
#: Characters scored at once; a longer text is scored in several pieces.
PIECE = 1 << 19
#: Texts per language that a model learns from, on average: drawn by hash where there are more.
SAMPLE = 2000
#: Parts that the labelled texts are dealt to for calibration, equal texts together.
FOLDS = 5
#: Different labelled texts that a language needs for a limit.
FEWEST = 30
#: Of the labelled texts, this share must pass the calibrated limit, which is then widened by half.
ACCEPTED = 0.999
#: How many characters' evidence the score reflects at most.
EVIDENCE = 40


def letters_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


LETTERS: list[np.ndarray] = []


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with single spaces between words, and the text each belongs to.

    Every text is preceded by ``ORDER - 1`` zeros, so that no n-gram reaches into another.
    """
    if not LETTERS:
        LETTERS.append(letters_table())
    pad = "\0" * (ORDER - 1)
    lengths = [len(t) + ORDER - 1 for t in texts]
    points = np.frombuffer("".join(pad + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), lengths)
    chars = np.where(points == 0, 0, LETTERS[0][points])
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | ((chars[:-1] != 32) & (chars[:-1] != 0))
    return chars[keep].astype(np.uint64), owner[keep]


BASE = 0x9E3779B97F4A7C15


def grams(chars: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ``ORDER`` characters that end at each position."""
    out, power = [chars + np.uint64(1)], BASE
    for k in range(1, ORDER):
        longer = out[-1].copy()
        longer[k:] += (chars[:-k] + np.uint64(1)) * np.uint64(power)
        out.append(longer)
        power = power * BASE % (1 << 64)
    return out


def pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The lower-cased texts in groups of some hundred thousand characters, long ones cut."""
    who, group, size = [], [], 0
    for i, text in enumerate(texts):
        text = text.replace("\0", " ").lower()
        for at in range(0, len(text), PIECE):
            who.append(i)
            group.append(text[at : at + PIECE])
            size += len(group[-1])
            if size >= PIECE:
                yield who, group
                who, group, size = [], [], 0
    if group:
        yield who, group


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest n-grams by language and fold, with the hashes of their shorter ends."""
    for batch in batches:
        for part, texts in text_chunks(batch):
            kinds = list(zip(part["lang"].to_pylist(), part["fold"].to_pylist()))
            for lang, fold in sorted(set(kinds)):
                for _, group in pieces([t.decode() for t, of in zip(texts, kinds) if of == (lang, fold)]):
                    chars, _ = characters(group)
                    ends = np.flatnonzero(chars)
                    hashes = grams(chars)
                    full, first, times = np.unique(hashes[-1][ends], return_index=True, return_counts=True)
                    at = ends[first]
                    # contexts: what stands before the last character
                    columns = [full, *(h[at] for h in hashes[:-1]), *(h[at - 1] for h in hashes[:-1])]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array([fold] * len(at), pa.int64()), *(pa.array(c.view(np.int64)) for c in columns), pa.array(times)], names=GRAM_COLUMNS)


GRAM_COLUMNS = ["lang", "fold", f"gram{ORDER}", *(f"gram{k}" for k in range(1, ORDER)), *(f"context{k}" for k in range(1, ORDER)), "n"]


@dataclass
class LanguageModel:
    """Per n-gram length: sorted hashes of n-grams and of their contexts, with a column of numbers per language."""

    langs: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    alphabet: int
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    @classmethod
    def of_counts(cls, counts: dict[str, np.ndarray], langs: list[str]) -> LanguageModel:
        """From the rows of ``count_grams``, of one fold or several. Shorter n-grams count the characters seen before them."""
        n_langs, lang = len(langs), np.searchsorted(langs, counts["lang"])
        rows = {k: counts[f"gram{k}"].view(np.uint64) for k in range(1, ORDER + 1)}
        context = {k + 1: counts[f"context{k}"].view(np.uint64) for k in range(1, ORDER)} | {1: np.zeros(len(lang), np.uint64)}
        times, at = counts["n"].astype(float), np.arange(len(lang))
        gram_tables, context_tables = [], []
        for k in range(ORDER, 0, -1):
            keys, place = np.unique(rows[k][at], return_inverse=True)
            table = np.zeros((len(keys), n_langs))
            np.add.at(table, (place, lang[at]), times)
            # one row per distinct n-gram and language
            _, first = np.unique(place * n_langs + lang[at], return_index=True)
            at, values = at[first], table[place[first], lang[at[first]]]
            above, inside = np.unique(context[k][at], return_inverse=True)
            total, kinds = np.zeros((len(above), n_langs)), np.zeros((len(above), n_langs))
            np.add.at(total, (inside, lang[at]), values)
            np.add.at(kinds, (inside, lang[at]), 1)
            gram_tables.append((keys, table.astype(np.float32)))
            context_tables.append((above, total.astype(np.float32), kinds.astype(np.float32)))
            times = np.ones(len(at))
        return cls(langs, gram_tables[::-1], context_tables[::-1], len(gram_tables[-1][0]) + 1)

    def costs(self, hashes: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Minus the log probability in each language of n-grams' last characters. ``before``: hashes of contexts."""
        chance = np.full((len(hashes[0]), len(self.langs)), 1 / self.alphabet, np.float32)
        for k, ((keys, table), (above, total, kinds)) in enumerate(zip(self.grams, self.contexts)):
            seen = found(keys, table, hashes[k])
            all_, different = found(above, total, before[k]), found(above, kinds, before[k])
            mass = np.maximum(seen - DISCOUNT, 0) + DISCOUNT * different * chance
            chance = np.where(all_ > 0, mass / np.maximum(all_, 1), chance)
        return -np.log(chance)

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cost per character of each text in each language, and its number of characters, 0 if it has no letter."""
        cost, size, letters = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts)), np.zeros(len(texts))
        for who, group in pieces(texts):
            chars, owner = characters(group)
            ends = np.flatnonzero(chars)
            hashes = grams(chars)
            _, first, place = np.unique(hashes[-1][ends], return_index=True, return_inverse=True)
            at = ends[first]
            zero = np.zeros(len(at), np.uint64)
            each = self.costs([h[at] for h in hashes], [zero, *(h[at - 1] for h in hashes[:-1])])
            owner = np.asarray(who)[owner[ends]]
            for k in range(len(self.langs)):
                cost[:, k] += np.bincount(owner, each[place, k], len(texts))
            size += np.bincount(owner, minlength=len(texts))
            letters += np.bincount(owner, chars[ends] != 32, len(texts))
        return cost / np.maximum(size, 1)[:, None], np.where(letters > 0, size, 0)

    def calibrate(self, scored: DataFrame) -> None:
        """Learn each language's usual cross-entropy, and how far above it texts lie: long ones, and all by their length.

        ``scored`` has lang, key (equal for equal texts), entropy and size of texts that the judging model didn't see.
        """
        at = lambda value, share: F.percentile_approx(value, share, 10000)
        usual = scored.groupBy("lang").agg(at("entropy", 0.5).alias("usual"), at("size", 0.5).alias("half"), F.approx_count_distinct("key").alias("texts"))
        above = F.col("entropy") - F.col("usual")
        limits = scored.join(F.broadcast(usual), "lang").groupBy("lang", "usual", "texts").agg(
            at(F.when(F.col("size") >= F.col("half"), above), ACCEPTED).alias("long"), at(above * F.sqrt("size"), ACCEPTED).alias("short")
        )
        self.usual, self.limit = np.zeros(len(self.langs)), np.full((len(self.langs), 2), np.inf)
        for row in limits.collect():
            if row.texts >= FEWEST:
                k = self.langs.index(row.lang)
                self.usual[k], self.limit[k] = row.usual, (1.5 * max(row.long, 0.2), 1.5 * max(row.short, 1))

    def judge(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, score and whether it is rejected, for each text."""
        if not self.langs:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        entropy, size = self.cross_entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp((least[:, None] - entropy) * np.minimum(size, EVIDENCE)[:, None]).sum(axis=1)
        far = least - self.usual[best] > self.limit[best, 0] + self.limit[best, 1] / np.sqrt(np.maximum(size, 1))
        return [(self.langs[b], float(s), bool(f)) if n else (UNKNOWN, 0.0, True) for b, s, f, n in zip(best, score, far, size)]


def found(keys: np.ndarray, table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of ``table`` for ``wanted`` among the sorted ``keys``; zeros for those that are missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return table[at] * (keys[at] == wanted)[:, None]


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model of every language in ``labelled`` (doc_id, text, lang), from some ``sample`` texts of each.

    What comes to the driver are the distinct n-grams of the sample's folds and one row per language.
    """
    key = F.xxhash64("text")
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang", key.alias("key"), F.pmod(key, F.lit(FOLDS)).cast("long").alias("fold"))
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return LanguageModel([], [], [], 1)
    rate = F.element_at(F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, sample / sizes[lang]))]), F.col("lang"))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 << 20)) < rate * (1 << 20)).select("lang", "fold", "text")
    schema = ", ".join(f"`{c}` {'string' if c == 'lang' else 'long'}" for c in GRAM_COLUMNS)
    summed = drawn.mapInArrow(count_grams, schema).groupBy(*GRAM_COLUMNS[:-1]).agg(F.sum("n").alias("n")).toArrow()
    if not summed.num_rows:
        return LanguageModel([], [], [], 1)
    columns = {c: summed[c].to_numpy() for c in GRAM_COLUMNS if c != "lang"}
    columns["lang"] = np.array(summed["lang"].to_pylist())
    model = LanguageModel.of_counts(columns, sorted(set(columns["lang"].tolist())))
    others = {k: columns["fold"] != k for k in range(FOLDS)}
    others = {k: LanguageModel.of_counts({c: v[rest] for c, v in columns.items()}, model.langs) for k, rest in others.items() if rest.any()}

    def entropies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch):
                own = np.searchsorted(model.langs, part["lang"].to_pylist()).clip(max=len(model.langs) - 1)
                folds, entropy, size = np.asarray(part["fold"]), np.zeros(len(texts)), np.zeros(len(texts))
                for k, other in others.items():
                    at = np.flatnonzero(folds == k)
                    if len(at):
                        costs, size[at] = other.cross_entropies([texts[i].decode() for i in at])
                        entropy[at] = costs[np.arange(len(at)), own[at]]
                yield pa.RecordBatch.from_arrays([part["lang"], part["key"], pa.array(entropy), pa.array(size)], ["lang", "key", "entropy", "size"])

    scored = labelled.select("lang", "key", "fold", "text").mapInArrow(entropies, "lang string, key long, entropy double, size double")
    model.calibrate(saved(scored.filter("size > 0"), "language-fits"))
    return model


def identify(docs: DataFrame, model: LanguageModel, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns of ``docs`` and a last column ``language``: ``lang_pred``, ``score`` and ``rejected``.

    If a carried column has that name, the last one gets another.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
    out = docs.select(*carried).withColumn(free_name(docs, "language"), F.lit(None).cast("struct<lang_pred: string, score: double, rejected: boolean>"))
    columns = out.columns

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch):
                verdicts = [dict(zip(("lang_pred", "score", "rejected"), v)) for v in shared.value.judge([t.decode() for t in texts])]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in carried), pa.array(verdicts, pa.struct(kinds))], columns)

    return docs.mapInArrow(judge, out.schema)
