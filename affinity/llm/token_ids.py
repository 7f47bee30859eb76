"""Token ids of whole texts with a word-level BPE vocabulary.

Running text repeats its words, so each distinct run of letters or marks is
encoded once per worker and texts are put together from remembered runs.  That
is exact for vocabularies whose pre-tokeniser keeps white space out of tokens,
makes letters and marks separate tokens and marks word ends; ``WordEncoder``
refuses others.  Words with anything else in them (digits, apostrophes, further
alphabets) are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from affinity.llm import textcodes

BLANK, LETTER, MARK, OTHER = range(4)
# Distinct runs remembered per worker; beyond it the memory starts afresh.
MAX_RUNS = 600_000


def _classes() -> np.ndarray:
    kind = np.full(256, OTHER, dtype=np.uint8)
    kind[[ord(" "), ord("\n")]] = BLANK
    for letter in range(ord("a"), ord("z") + 1):
        kind[[letter, letter - 32]] = LETTER
    # No apostrophe, which may start a contraction, and no "<|>", which special tokens hold.
    kind[[ord(c) for c in '!"#$%&()*+,-./:;=?@[\\]^_`{}~']] = MARK
    return kind


CLASSES = _classes()


class WordEncoder:
    """Encodes string columns with a vocabulary given as tokeniser JSON."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("the vocabulary must mark word ends and keep white space out of tokens")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.word_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, dtype="<u4")
        self.begins = np.zeros(1 << 18, dtype=np.int64)  # begins[slot + 1] ends a slot

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block of rows: its first row, all its ids, and where each row's ids begin."""
        for block in textcodes.blocks(column):
            yield block.first, *self._encode(block)

    def _encode(self, block: textcodes.Block) -> tuple[np.ndarray, np.ndarray]:
        data = block.data
        kind, plain = CLASSES[data], textcodes.LOWER[data]
        # Accented Latin letters: byte C3 and one more, which is 20 higher in lower case.
        lead = np.flatnonzero(data[:-1] == 0xC3)
        after = data[lead + 1]
        letter = (after != 0x97) & (after != 0xB7)
        kind[lead[letter]] = kind[lead[letter] + 1] = LETTER
        plain[lead[letter & (after < 0x9F)] + 1] += 0x20

        units = textcodes.words(block, CLASSES != BLANK)
        others = np.concatenate(([0], np.cumsum(kind == OTHER)))
        odd = others[units.ends] > others[units.starts]
        step = np.zeros(len(data) + 1, dtype=np.int32)
        step[units.starts[odd]] += 1
        step[units.ends[odd]] -= 1
        whole = np.cumsum(step[:-1]) > 0
        kind[whole] = OTHER
        plain[whole] = data[whole]

        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = kind[1:] != kind[:-1]
        begins[-1] = True
        begins[units.starts] = True
        begins[units.ends] = True
        at = np.flatnonzero(begins)
        if len(data) and at[0] > 0:
            at = np.concatenate(([0], at))
        starts, ends = at[:-1], at[1:]
        full = kind[starts] != BLANK if len(starts) else np.zeros(0, dtype=bool)
        starts, ends = starts[full], ends[full]

        codes, first, which = np.unique(
            textcodes.span_codes(textcodes.BYTE_CODES[plain], starts, ends), return_index=True, return_inverse=True
        )
        if len(self.slots) + len(codes) > MAX_RUNS:
            self._forget()
        keys = codes.tolist()
        slots = np.array([self.slots.get(k, -1) for k in keys], dtype=np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            text = plain.tobytes()
            slots[new] = self._learn([keys[i] for i in new], [text[s:e].decode() for s, e in spans], kind[starts[first[new]]] == OTHER)
        slot = slots[which]
        sizes = self.begins[slot + 1] - self.begins[slot]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.begins[slot] - total[:-1], sizes)]
        return ids, total[np.searchsorted(starts, block.offsets)]

    def _learn(self, keys: list[int], runs: list[str], odd: np.ndarray) -> np.ndarray:
        """Encodes new runs and remembers them; returns their slots."""
        pieces: list[np.ndarray] = [None] * len(runs)
        plain = np.flatnonzero(~odd).tolist()
        for start in range(0, len(plain), 64):
            some = plain[start : start + 64]
            ids = np.array(self.tokenizer.encode(" ".join(runs[i] for i in some), add_special_tokens=False).ids, dtype="<u4")
            stops = np.flatnonzero(self.word_end[ids]) + 1
            if len(stops) != len(some):
                raise ValueError("the vocabulary splits a run of letters or marks")
            begin = 0
            for i, stop in zip(some, stops.tolist()):
                pieces[i] = ids[begin:stop]
                begin = stop
        whole = np.flatnonzero(odd).tolist()
        for i, encoding in zip(whole, self.tokenizer.encode_batch_fast([runs[i] for i in whole], add_special_tokens=False)):
            pieces[i] = np.array(encoding.ids, dtype="<u4")

        known = len(self.slots)
        ends = self.begins[known] + np.cumsum([len(p) for p in pieces])
        while known + len(runs) + 1 > len(self.begins):
            self.begins = np.concatenate((self.begins, np.zeros_like(self.begins)))
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.begins[known] : ends[-1]] = np.concatenate(pieces)
        self.begins[known + 1 : known + 1 + len(runs)] = ends
        self.slots.update(zip(keys, range(known, known + len(keys))))
        return np.arange(known, known + len(keys))
