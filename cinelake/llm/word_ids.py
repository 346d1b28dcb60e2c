"""Token ids of many texts at once, by a tokenizer that drops case, splits at white space and never joins words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Beyond so many words, a task forgets all but those in the texts at hand.
REMEMBERED = 600_000
ID = np.dtype("<u4")

#: How byte-level models spell each byte: those that aren't printable as the letters from 256 on. Spaces part words here.
SPELLING = np.arange(256, dtype="<u4")
SPELLING[[*range(32), *range(127, 161), 173]] = [*range(256, 288), *range(289, 324)]
#: After letters, a run of these is a token run of its own.
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Words tokenised in one call.
BATCH = 5000


def only_letters(text: str) -> bool:
    """Whether ``text`` has Latin letters alone, each of which has one small letter."""
    return text.isalpha() and max(text) < "\u0180" and "\u0130" not in text


class WordIds:
    """Token ids of texts, as bytes, by a byte-level tokenizer that keeps letters together and never joins words.

    Each distinct word is tokenised once while it is remembered.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.ids = tokenizer, {}
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def of_letters(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of words that need no preparation but their spelling. Many go to the model at once; last tokens part them."""
        for at in range(0, len(words), BATCH):
            data = b" ".join(words[at : at + BATCH]).decode().lower().encode()
            text = SPELLING[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID)
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * ID.itemsize).tolist()
            yield from map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))

    def of_any(self, words: list[bytes]) -> Iterator[bytes]:
        return (np.array(e.ids, ID).tobytes() for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False))

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``. Marks after letters are tokens of their own, so both are looked up apart."""
        letters, marks, parted, others = set(), set(), [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if stem.isalpha() or only_letters(stem.decode()):
                letters.add(stem)
                if len(stem) < len(word):
                    parted.append((word, stem, word[len(stem) :]))
                    marks.add(parted[-1][2])
            else:
                others.append(word)
        for kind, of in ((letters, self.of_letters), (marks, self.of_any), (others, self.of_any)):
            new = [w for w in kind if w not in self.ids]
            self.ids.update(zip(new, of(new)))
        self.ids.update((word, self.ids[stem] + self.ids[mark]) for word, stem, mark in parted)

    def of(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. Case is dropped first, unless that could make up the name of a special token."""
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        words = set().union(*split)
        if len(self.ids) > REMEMBERED:
            self.ids = {w: self.ids[w] for w in words & self.ids.keys()}
        self.learn(words.difference(self.ids))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]
