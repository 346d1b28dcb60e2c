"""Find secrets in texts: known formats, and passwords that would be hard to guess.

Three kinds follow fixed patterns: assignments to credential names, cloud access keys and long hexadecimal strings.
A fourth judges what stands after a credential word ("the pwd is ..."): the value is cut into dictionary words, dates,
repeats, sequences, keyboard walks and stretches of brute force such that the product of their guesses is least. If
even that takes many guesses, it is a secret; "changeme" and "********" are not. The dictionary holds frequent parts of
passwords and the ``DICTIONARY`` words that most documents use, so that "the password was incorrect" holds no secret. A
document doesn't vouch for words that it has after a credential word itself, or a leaked password would be ordinary.

Defined cases: NULL counts as empty; positions are code points; a password inside a span of another kind is not
reported again; repeated rows are reported each; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import inf, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import saved
from cinelake.llm.words import text_chunks

KINDS = ("assign", "access", "hex", "password")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Longer credential words may end any name, as in DB_PASSWORD; short ones must start a word or a part of a name.
CONTEXT = re.compile(
    r"""(?ai)(?:pass(?:word|wd|phrase|code|key)|pwd|credentials?|secret|token|(?:api|private|access)[_\x20-]?key"""
    r"""|(?:\b|(?<=[_0-9])|(?-i:(?<=[a-z])(?=[A-Z])))(?:pass|pin|login))\b["']?\x20{0,3}(?:[:=]|=>|is|was)\x20{0,3}["']?([^\s"'<>]{6,})"""
)
#: Lower-case fragments without which the first and the last pattern can't match.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
CONTEXT_HINTS = ("pass", "pwd", "pin", "login", "credential", "secret", "token", "key")

#: Frequent parts of passwords, most frequent first.
COMMON = (
    "password pass admin welcome login qwerty abc letmein monkey dragon master hello freedom whatever sunshine princess "
    "shadow michael football baseball superman batman love secret summer winter spring autumn test guest root user "
    "default change changeme example sample demo none null true false your here token key xxx foo bar my the new old"
).split()
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
#: Words in the dictionary at most, and letters in a word.
DICTIONARY, LONGEST = 50_000, 32
WORD = re.compile(rf"\b[^\W\d_]{{3,{LONGEST}}}\b")
LEET = str.maketrans("4@310$57!", "aaeiosstl")
ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT = {a + b for row in ROWS for a, b in zip(row, row[1:])} | {a + b for up, down in zip(ROWS, ROWS[1:]) for a, b in zip(up, down)}
WALK = NEXT | {b + a for a, b in NEXT}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")


def char_bits(c: str) -> float:
    """Guesses for one character of brute force, in bits."""
    return log2(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 100)


#: How a run goes on from one character to the next, and what choosing that kind of run costs.
RUNS = (
    (lambda a, b: a == b, 1.0),
    (lambda a, b: abs(ord(a) - ord(b)) == 1, 2.0),
    (lambda a, b: a + b in WALK, 3.0),
)
#: What each character adds to a run.
RUN_STEP = 0.2


def ordinary_words(text: str) -> set[str]:
    """The words of ``text`` without those that it has after credential words."""
    low = text.lower()
    words = set(WORD.findall(low))
    if any(hint in low for hint in CONTEXT_HINTS):
        for m in CONTEXT.finditer(text):
            words.difference_update(WORD.findall(m[1].lower()))
    return words


def ranked_words(docs: DataFrame) -> dict[str, int]:
    """The dictionary: the rank of frequent parts of passwords, and of the words that most of ``docs`` use."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch):
                times = Counter()
                for t in texts:
                    times.update(ordinary_words(t.decode()))
                yield pa.RecordBatch.from_arrays([pa.array(times.keys(), pa.string()), pa.array(times.values(), pa.int64())], ["word", "n"])

    counted = saved(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # the least frequency whose words, with all more frequent ones, still fit; so only these come to the driver
    least, so_far = None, 0
    for n, words in sorted(counted.groupBy("n").count().collect(), reverse=True):
        so_far += words
        if so_far > DICTIONARY:
            break
        least = n
    top = sorted(counted.filter(F.col("n") >= F.lit(least)).collect(), key=lambda row: (-row.n, row.word))
    ranks = {row.word: rank for rank, row in enumerate(top, 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in RANKS.items()}


def guess_bits(value: str, ranks: Mapping[str, int] = RANKS) -> float:
    """The least number of guesses, in bits, over all ways to cut ``value`` into guessable parts, with ``ranks`` as dictionary."""
    low = value.lower()
    plain = low.translate(LEET)
    best = [0.0] + [inf] * len(value)
    inside = [inf] * len(RUNS)  # the least cost up to here with a run of each kind still open
    for at, c in enumerate(value):
        first = char_bits(c)
        for k, (goes_on, cost) in enumerate(RUNS):
            open_ = inside[k] if at and goes_on(low[at - 1], low[at]) else inf
            inside[k] = min(open_, best[at] + first + cost) + RUN_STEP
        best[at + 1] = min(best[at + 1], best[at] + first, *inside)
        for end in range(at + 2, min(len(value), at + LONGEST) + 1):
            exact = ranks.get(low[at:end])
            rank = exact or ranks.get(plain[at:end])
            if rank:
                best[end] = min(best[end], best[at] + log2(rank) + 1 + (low[at:end] != value[at:end]) + (not exact))
        date = DATE.match(value, at)
        if date:
            best[date.end()] = min(best[date.end()], best[at] + log2(120 if date.end() - at == 4 else 120 * 365))
    return best[-1]


def secrets(text: str, min_bits: float, ranks: Mapping[str, int] = RANKS) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start and then in the order of ``KINDS``."""
    low, spans = text.lower(), []
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if any(hint in low for hint in CONTEXT_HINTS):
        known = list(spans)
        for m in CONTEXT.finditer(text):
            start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:)]}!?"))
            if not any(a < end and start < b for a, b, _ in known) and guess_bits(text[start:end], ranks) >= min_bits:
                spans.append((start, end, "password"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, min_bits: float = 30) -> DataFrame:
    """Per document the ``spans`` of its secrets: kind, start and end (exclusive)."""
    ranks = docs.sparkSession.sparkContext.broadcast(ranked_words(docs))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part, texts in text_chunks(batch):
                found = [[{"kind": k, "start": a, "end": b} for a, b, k in secrets(t.decode(), min_bits, ranks.value)] for t in texts]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
