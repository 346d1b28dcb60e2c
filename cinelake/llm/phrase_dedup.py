"""Delete every passage of some length that occurs more than once in the corpus.

1. **Choose.** Of every window (35 words), the four-word phrase with the least hash is chosen. Equal windows choose
   equal phrases, so a phrase chosen only once belongs to no repeated window. Counting them leaves the recurring ones.
2. **Locate.** Documents are dealt to shards of some megabytes. A shard's recurring phrases are compiled into one
   Aho-Corasick automaton, through which all its documents are streamed. Each recurring phrase goes once to each
   shard it occurs in, however common it is.
3. **Confirm.** Only windows around a located phrase can recur. Their hashes are compared over all shards, and each
   shard is told which of its windows occur elsewhere.
4. **Cut.** Words covered by such windows go.

Every document streams through one automaton, and shards grow in number, not in size, so the work follows the input.

Defined cases: a NULL text has no words; documents shorter than a window keep everything; repeated rows are separate
documents, hence repeat each other; windows may overlap their own repeats; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import saved
from cinelake.llm.words import by_key, runs, text_chunks, word_hashes

#: Words of a phrase: two 64-bit numbers hold its four 32-bit word codes.
PHRASE = 4
#: Text that one shard holds on average. Its phrases, automaton and window hashes take some ten times that.
SHARD_BYTES = 6_000_000
#: Partitions at most; with more shards, a task works on several, one after the other.
PARTITIONS = 10_000
NEVER = np.uint64(2**64 - 1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class Passages:
    """The windows and phrases of a chunk of documents. Position i stands for what starts at word i of the chunk."""

    def __init__(self, texts: list[bytes], window: int):
        self.words, places = word_hashes(b"\n".join(texts))
        self.doc = np.searchsorted(np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]), places, "right") - 1
        self.window, self.width = window, window - PHRASE + 1
        n = max(len(self.words) - window + 1, 0)
        self.whole = self.doc[:n] == self.doc[window - 1 :][:n]
        self.phrases = runs(self.words, PHRASE) if n else np.zeros(0, np.uint64)
        self.least = sliding(self.phrases, self.width, np.minimum) if n else self.phrases

    def chosen(self) -> np.ndarray:
        """Where the phrases stand that some window chooses."""
        if not self.whole.any():
            return np.zeros(0, int)
        pad = np.zeros(self.width - 1, np.uint64)
        most = sliding(np.concatenate([pad, np.where(self.whole, self.least, 0), pad]), self.width, np.maximum)
        return np.flatnonzero((most == self.phrases) & (most > 0))

    def codes(self) -> np.ndarray:
        """32 bits of each word's hash."""
        return (self.words >> np.uint64(32)).astype("<u4")

    def around(self, located: np.ndarray) -> np.ndarray:
        """Which windows chose a phrase that stands at one of the places ``located``."""
        if not len(self.whole):
            return self.whole
        found = np.full(len(self.phrases), NEVER)
        found[located] = self.phrases[located]
        return self.whole & (sliding(found, self.width, np.minimum) == self.least)

    def hashes(self) -> np.ndarray:
        return runs(self.words, self.window)


def phrase_numbers(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The phrases at ``at`` as rows of two 64-bit numbers."""
    return np.stack([codes[at + i] for i in range(PHRASE)], axis=1).astype("<u4").view("<i8")


def choose_phrases(window: int):
    """The chosen phrases of each document, with its shard."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch):
                p = Passages(texts, window)
                at = p.chosen()
                a, b = phrase_numbers(p.codes(), at).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), part["shard"].take(pa.array(p.doc[at]))], ["a", "b", "shard"])

    return choose


class Automaton:
    """Finds phrases in a sequence of word codes. A code is spelt as four letters, so that nodes have few branches."""

    def __init__(self, phrases: np.ndarray):
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases:
            self.trie.add_word(phrase.tobytes().decode("latin-1"))
        self.trie.make_automaton()

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The words at which a phrase starts. Matches that start within a word's code are none."""
        if not len(self.trie):
            return np.zeros(0, int)
        ends = np.fromiter((end for end, _ in self.trie.iter(codes.tobytes().decode("latin-1"))), int) + 1
        return ends[ends % 4 == 0] // 4 - PHRASE


def locate_phrases(window: int, bits: int):
    """From each shard, its phrases first: the hashes of windows around located phrases, twice if the shard repeats them.

    They are dealt to buckets by their first ``bits`` bits.
    """

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, trie, found = [], None, []
        for shard, part in by_key(batches, "shard"):
            if part is None:
                if found:
                    hashes, times = np.unique(np.concatenate(found), return_counts=True)
                    hashes = np.repeat(hashes, np.minimum(times, 2))
                    buckets = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                    edges = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(buckets)]
                    rows = [(int(buckets[a]), shard, hashes[a:b].tobytes()) for a, b in zip(edges, edges[1:]) if b > a]
                    yield from record_batches(rows, HASHES)
                phrases, trie, found = [], None, []
                continue
            n = int(np.count_nonzero(np.asarray(part["kind"]) == 0))
            if n:
                phrases.append(np.stack([np.asarray(part[c].slice(0, n)) for c in "ab"], axis=1))
            if n < part.num_rows and phrases:
                trie = trie or Automaton(np.concatenate(phrases))
                for _, texts in text_chunks(part.slice(n)):
                    p = Passages(texts, window)
                    found.append(p.hashes()[p.around(trie.places(p.codes()))])

    return locate


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


HASHES = pa.schema([("bucket", pa.int64()), ("shard", pa.int32()), ("hashes", pa.binary())])


def record_batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def confirm_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket and shard: those of its window hashes that occur more than once in all."""
    sent = []
    for bucket, part in by_key(batches, "bucket"):
        if part is not None:
            sent += [(s, np.frombuffer(h, np.uint64)) for s, h in zip(part["shard"].to_pylist(), part["hashes"].to_pylist())]
            continue
        hashes, times = np.unique(np.concatenate([h for _, h in sent]), return_counts=True)
        twice = hashes[times > 1]
        answers = ((s, np.unique(h[among(h, twice)])) for s, h in sent)
        yield from record_batches([(bucket, s, h.tobytes()) for s, h in answers if len(h)], HASHES)
        sent = []


KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def cut_windows(window: int):
    """From each shard, its recurring window hashes first: the documents without the words those windows cover."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known = [], None
        for _, part in by_key(batches, "shard"):
            if part is None:
                parts, known = [], None
                continue
            n = int(np.count_nonzero(np.asarray(part["kind"]) == 0))
            parts += [np.frombuffer(h, np.uint64) for h in part["hashes"].slice(0, n).to_pylist()]
            if n == part.num_rows:
                continue
            if known is None:
                known = np.sort(np.concatenate(parts or [np.zeros(0, np.uint64)]))
            for docs, texts in text_chunks(part.slice(n)):
                p = Passages(texts, window)
                again = np.flatnonzero(p.whole & among(p.hashes(), known))
                turns = np.zeros(len(p.words) + 1, np.int32)
                np.add.at(turns, again, 1)
                np.add.at(turns, again + window, -1)
                gone = np.cumsum(turns[:-1]) > 0
                ends = np.searchsorted(p.doc, np.arange(len(texts) + 1))
                rows = []
                for doc_id, text, a, b in zip(docs["doc_id"].to_pylist(), texts, ends, ends[1:]):
                    words, n_gone = text.split(), int(np.count_nonzero(gone[a:b]))
                    if n_gone:
                        words = [w for w, g in zip(words, gone[a:b].tolist()) if not g]
                    rows.append((doc_id, b" ".join(words).decode(), int(b - a), n_gone))
                yield from record_batches(rows, KEPT)

    return cut


def in_shards(first: DataFrame, docs: DataFrame, shards: int) -> DataFrame:
    """Shard by shard, the rows of ``first`` before the documents."""
    both = first.withColumn("kind", F.lit(0)).unionByName(docs.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return both.repartition(min(shards, PARTITIONS), "shard").sortWithinPartitions("shard", "kind")


def cut_repeated_passages(docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``text`` (the kept words, joined by spaces), ``n_words`` and ``n_removed`` of every document."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // shard_bytes + 1
    bits = shards.bit_length()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(shards)).cast("int"))

    phrases = docs.select("shard", "text").mapInArrow(choose_phrases(window), "a long, b long, shard int")
    recurring = phrases.groupBy("a", "b").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards")).filter("n > 1")
    recurring = saved(recurring.select("a", "b", F.explode("shards").alias("shard")), "phrases")

    windows = in_shards(recurring, docs.select("shard", "text"), shards).mapInArrow(locate_phrases(window, bits), "bucket long, shard int, hashes binary")
    known = windows.repartition(min(shards, PARTITIONS), "bucket").sortWithinPartitions("bucket").mapInArrow(confirm_windows, "bucket long, shard int, hashes binary")
    cuts = in_shards(known.select("shard", "hashes"), docs, shards)
    return cuts.mapInArrow(cut_windows(window), "doc_id long, text string, n_words long, n_removed long")
