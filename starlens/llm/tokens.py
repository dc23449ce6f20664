"""Exact token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable

import numpy as np

# Letters, then ASCII signs other than ' and <. A tokenizer that splits words
# into runs of letters and of signs cuts such a word exactly between the two.
_LETTERS_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
# Words whose separate encodings must add up to that of the joined text before
# a vocabulary may be applied word by word.
_LEARNT_TOGETHER = 2_000  # words; the tokenizer's results take far more memory than their ids
_PROBES = ("Ab", "cd's", "1,", "e'f", "(G)", "ÉTÉ!!", "x%%%", "Straße.", "12", "...")


class WordEncoder:
    """Encodes texts with a vocabulary file of the tokenizers library.

    Vocabularies that drop white space never merge across it, so a text's ids
    are those of its words in a row. The encoder remembers words (``capacity``
    of them, then it keeps those of the texts at hand); for other vocabularies it encodes whole
    texts. Either way the ids equal those of ``encode(text,
    add_special_tokens=False)`` without truncation or padding.
    """

    def __init__(self, path: str, capacity: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._capacity = capacity
        self._memo: dict[bytes, bytes] = {}
        joined = self._direct([" ".join(_PROBES), "\t\n ".join(_PROBES)])
        self.by_word = joined == [b"".join(self._direct(_PROBES))] * 2
        stems = ["ab", "straße", "the"]
        self._by_stem = self.by_word and self._stem_ids(stems) == self._direct(stems)

    def _direct(self, texts: Iterable[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    @functools.cached_property
    def _ends_word(self) -> np.ndarray:
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        return np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def _stem_ids(self, stems: list[str]) -> list[bytes]:
        """Ids of words of letters, encoded as one text and cut at word ends."""
        ids = np.frombuffer(self._direct([" ".join(stems)])[0], "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(stems):
            return self._direct(stems)
        packed, cuts = ids.tobytes(), (4 * ends).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, words: list[bytes]) -> None:
        memo = self._memo
        whole, cut, stems = [], [], set()
        for word in words:
            if self._by_stem and word.isalpha():  # ASCII letters only
                stem = word.lower()
                if stem != word:
                    cut.append((word, stem, b""))
                if stem not in memo:
                    stems.add(stem)
                continue
            text = word.decode("utf-8", "replace")
            match = self._by_stem and _LETTERS_SIGNS.fullmatch(text)
            if match:
                stem, signs = match[1].lower().encode(), match[2].encode()
                cut.append((word, stem, signs))
                if stem not in memo:
                    stems.add(stem)
                if signs and signs not in memo:
                    memo[signs] = self._direct([match[2]])[0]
            else:
                whole.append((word, text))
        if stems:
            ordered = list(stems)
            memo.update(zip(ordered, self._stem_ids([s.decode() for s in ordered])))
        for word, stem, signs in cut:
            if word != stem:
                memo[word] = memo[stem] + memo[signs] if signs else memo[stem]
        if whole:
            memo.update(zip((w for w, _ in whole), self._direct(t for _, t in whole)))

    def word_ids(self, texts: list[bytes]) -> list[list[bytes]]:
        """Per text, the ids of each word (of the whole text where the
        vocabulary can't be applied by word), as little-endian 32-bit ids."""
        if not self.by_word:
            return [[ids] for ids in self._direct(t.decode("utf-8", "replace") for t in texts)]
        split = [text.split() for text in texts]
        known = set().union(*split)
        missing = list(known.difference(self._memo))
        if missing:
            if len(self._memo) + len(missing) > self._capacity:
                self._memo = {word: self._memo[word] for word in known.difference(missing)}
            for start in range(0, len(missing), _LEARNT_TOGETHER):
                self._learn(missing[start:start + _LEARNT_TOGETHER])
        get = self._memo.__getitem__
        return [list(map(get, words)) for words in split]

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(words) for words in self.word_ids(texts)]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's own encoder, kept between tasks."""
    return WordEncoder(path)


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
