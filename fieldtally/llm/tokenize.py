"""Token ids of many whole texts at once, with a public tokenizer file.

``TextEncoder`` gives exactly the ids that the tokenizer gives for each whole text, but encodes
every distinct word only once. Both supported kinds of tokenizer (byte-level BPE, and lower-casing
BPE with word ends) cut a text into words before they merge anything, so a text may be cut at places
where every such tokenizer cuts too: before a space or line feed that follows a visible character,
and between an ASCII letter and a punctuation mark. The pieces are found, told apart and put
together again by Arrow and numpy; only pieces not met before reach the tokenizer, and plain words among them
go straight to its merging step.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Marks the cuts. A text that itself holds this noncharacter is encoded in one go.
CUT = "\U0010ffff"
# White space in a row, where only the first character may be cut off from what precedes it.
SPACES = r"[\x00-\x20\x7f-\x{a0}\p{Z}][ \n]|^[ \n]"
CUT_BEFORE_SPACE = r"([^\x00-\x20\x7f-\x{a0}\p{Z}])([ \n])"
CUT_BEFORE_PUNCTUATION = r"([A-Za-z])([,.!?;:])"
# Words that no tokenizer cuts or normalizes, but for lower case and the space before them.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Texts are encoded in runs of about this many bytes, and a tenth as many pieces are remembered. Shorter runs
# take less memory and more time: 6 MB take about 500 MB in each Python worker, 1 MB takes half of that.
RUN_BYTES = 6_000_000
# Python lists of ids take much memory, so as many new pieces are encoded before their ids go to an array.
LEARNED_AT_ONCE = 50_000

# Byte-level BPE writes printable bytes as themselves and the others as the characters from 256 on.
_printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}
SPACE_LETTER = chr(BYTE_LETTERS[0x20])

_encoders: dict[tuple[str, int], "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts with one tokenizer file; remembers the ids of pieces it has met."""

    def __init__(self, path: str, run_bytes: int = RUN_BYTES):
        self.run_bytes = run_bytes
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # special tokens' names in a text are plain text
        first = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in ("The", "the", " the")]
        self.folds = first[0] == first[1] == first[2]  # neither case nor the space before a word matters
        self._forget()

    @classmethod
    def of(cls, path: str, run_bytes: int = RUN_BYTES) -> "TextEncoder":
        """The encoder of this Python worker for a tokenizer file, kept from task to task."""
        if (path, run_bytes) not in _encoders:
            _encoders.clear()  # one encoder's memory at a time
            _encoders[path, run_bytes] = cls(path, run_bytes)
        return _encoders[path, run_bytes]

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.pool, self.used = np.zeros(4096, np.uint32), 0

    def _learn(self, pieces: list[str]) -> None:
        words = [p for p in pieces if PLAIN_WORD.fullmatch(p)]
        others = [p for p in pieces if not PLAIN_WORD.fullmatch(p)]
        merge = self.tokenizer.model.tokenize
        ids = [[t.id for t in merge(self._letters(w))] for w in words]
        ids += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total, first = int(lengths.sum()), len(self.places)
        self.pool = _room(self.pool, self.used + total)
        self.starts, self.lengths = (_room(a, first + len(ids)) for a in (self.starts, self.lengths))
        self.pool[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.starts[first:first + len(ids)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:first + len(ids)] = lengths
        self.places.update(zip(words + others, range(first, first + len(ids))))
        self.used += total

    def _letters(self, word: str) -> str:
        """A plain word as the merging step gets it."""
        word = word.lstrip(" ").lower() if self.folds else word
        return word.replace(" ", SPACE_LETTER) if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)

    def _encode_run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.replace_substring_regex(texts, CUT_BEFORE_PUNCTUATION, rf"\1{CUT}\2")
        cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{CUT} "), "\n", f"{CUT}\n{CUT}")
        spaced = pc.match_substring_regex(texts, SPACES)
        if pc.any(spaced).as_py():
            some = pc.replace_substring_regex(texts.filter(spaced), CUT_BEFORE_SPACE, rf"\1{CUT}\2")
            cut = pc.replace_with_mask(cut, spaced, some)
        del texts
        lists = pc.split_pattern(cut, CUT)
        del cut
        bounds, pieces = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().dictionary_encode()
        del lists
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > self.run_bytes // 10:
            self._forget()
        new = [p for p in distinct if p not in self.places]
        for start in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[start:start + LEARNED_AT_ONCE])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        lengths = self.lengths[place]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[place] - (ends - lengths), lengths)
        at += np.arange(len(at))
        return self.pool[at], np.diff(np.concatenate([[0], ends])[bounds])

    def encode(self, texts: pa.Array):
        """Yield for each text its ids (uint32); a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked = pc.match_substring(texts, CUT).to_numpy(zero_copy_only=False)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            base = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, base + self.run_bytes, "right")))
            ids, lengths = self._encode_run(texts.slice(start, stop - start))
            for i, own in enumerate(np.split(ids, np.cumsum(lengths)[:-1]), start):
                if marked[i]:
                    own = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                yield own
            start = stop


def _room(a: np.ndarray, n: int) -> np.ndarray:
    """The array, or a longer copy if it holds fewer than n elements."""
    return a if len(a) >= n else np.concatenate([a, np.zeros(max(n - len(a), len(a)), a.dtype)])


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
