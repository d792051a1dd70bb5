"""Token ids of texts, from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
# Ends every document in a token stream.
END_ID = 0
# How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE, LETTER, NUMBER, OTHER, BREAK = range(5)
SLICE_CHARS = 1 << 20
# The table of pieces starts anew beyond this many entries.
MAX_PIECES = 800_000
# Pieces are looked up at the first bits of their hash.
SLOT_BITS = 21


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level BPE files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoder(path: str):
    """An encoder for a ``tokenizers`` JSON file, one for each Python worker.

    In such a file ids follow the order of the merges, so they are ranks that
    ``tiktoken`` takes; it gives the same ids about three times as fast.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Of every code point: white space, letter, number or other sign."""
    names = {"L": LETTER, "N": NUMBER}
    table = np.array([names.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(chars: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces of PATTERN begin; BREAK stands between texts."""
    before, after = np.concatenate(([BREAK], kinds[:-1])), np.concatenate((kinds[1:], [BREAK]))
    blank_before = np.concatenate(([False], chars[:-1] == 32))
    starts = np.where(
        kinds == SPACE,
        (before != SPACE) | ((after != SPACE) & (after != BREAK)),
        np.where(before == SPACE, ~blank_before, before != kinds),
    ) | (kinds == BREAK)
    quotes = np.flatnonzero((chars == ord("'")) & starts)
    tail = np.concatenate((chars, [0, 0]))
    one, two = tail[quotes + 1], tail[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    starts[quotes[short | long] + 1] = False
    ends = np.concatenate((quotes[short] + 2, quotes[long] + 3))
    starts[ends[ends < len(starts)]] = True
    return starts


class PieceTable:
    """Encodes many texts at once, merging each distinct piece only once.

    A corpus repeats its words, so looking up pieces by a 64-bit hash is several
    times as fast as merging all of them. ``known`` has the row of every piece.
    Most are found without it in ``slot_keys``, where a piece may displace another.
    """

    def __init__(self, path: str):
        self.merge = encoder(path).encode_ordinary
        self.line_break = self.merge("\n")[0]
        rng = np.random.default_rng(1)
        self.base = np.uint64(rng.integers(1 << 62) * 2 + 1)
        size = SLICE_CHARS * 2
        inverse = np.uint64(pow(int(self.base), -1, 1 << 64))
        self.up, self.down = (np.cumprod(np.full(size, x)) for x in (self.base, inverse))
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {0: 0}
        self.ids, self.first, self.sizes = array("I"), array("q", [0]), array("i", [0])
        self.slot_keys, self.slot_rows = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where those of each text end."""
        joined = "\0".join(texts) + "\0"
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds = _kinds()[chars]
        kinds[breaks] = BREAK
        at = np.flatnonzero(piece_starts(chars, kinds))
        ends = np.append(at[1:], len(chars))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((chars + np.uint64(1)) * self.up[: len(chars)])))
        keys = (sums[ends] - sums[at]) * self.down[at]
        keys[kinds[at] == BREAK] = 0
        if len(self.known) > MAX_PIECES:
            self.forget()
        slots = keys >> np.uint64(64 - SLOT_BITS)
        rows = self.slot_rows[slots]
        missed = np.flatnonzero(self.slot_keys[slots] != keys)
        if len(missed):
            unique, where, inverse = np.unique(keys[missed], return_index=True, return_inverse=True)
            where = missed[where]
            found = np.array(self._rows(joined, unique.tolist(), at[where].tolist(), ends[where].tolist()), np.int32)
            rows[missed] = found[inverse]
            # One row for each slot, so that its key and row belong together.
            taken, last = np.unique(slots[where], return_index=True)
            self.slot_keys[taken], self.slot_rows[taken] = unique[last], found[last]
        sizes = np.array(self.sizes)[rows]
        total = np.cumsum(sizes, dtype=np.int64)
        source = np.repeat(np.array(self.first)[rows] - (total - sizes), sizes) + np.arange(total[-1])
        return np.array(self.ids, np.uint32)[source], total[np.searchsorted(at, breaks)]

    def _rows(self, joined: str, keys: list[int], begins: list[int], ends: list[int]) -> list[int]:
        """The row of each piece, merging those that aren't known yet.

        New pieces are merged in one call, a line each. A line break is never part
        of a piece with other signs, so its id only stands between them; pieces of
        white space would run into it and are merged one by one.
        """
        known = self.known
        words, word_keys = [], []
        for key, begin, end in zip(keys, begins, ends):
            if key not in known:
                piece = joined[begin:end]
                if piece.isspace():
                    known[key] = self._add(np.array(self.merge(piece), np.uint32), np.array([0]), None)
                else:
                    words.append(piece)
                    word_keys.append(key)
        if words:
            ids = np.array(self.merge("\n".join([*words, ""])), np.uint32)
            breaks = np.flatnonzero(ids == self.line_break)
            row = self._add(ids, np.append(0, breaks[:-1] + 1), breaks)
            known.update(zip(word_keys, range(row, row + len(words))))
        return [known[key] for key in keys]

    def _add(self, ids: np.ndarray, begins: np.ndarray, ends: np.ndarray | None) -> int:
        """Keep ``ids`` of pieces that begin and end there; returns the first one's row."""
        row, at = len(self.first), len(self.ids)
        self.ids.frombytes(ids.tobytes())
        self.first.extend((begins + at).tolist())
        self.sizes.extend(((len(ids) if ends is None else ends) - begins).tolist())
        return row


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """One table for each Python worker."""
    return PieceTable(path)


def document_ids(path: str, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The ids of each text, then the end id; a null text is empty.

    Texts are encoded in slices of bounded size; one that is longer than a slice
    is merged on its own, and so is one that holds a special token's name.
    """
    special = encoder(path).special_tokens_set
    held, size = [], 0

    def give() -> Iterator[np.ndarray]:
        if held:
            ids, ends = piece_table(path).encode(held)
            for part in np.split(ids, ends[:-1]):
                yield np.append(part, np.uint32(END_ID))
            held.clear()

    for text in texts:
        text = text or ""
        alone = len(text) >= SLICE_CHARS or any(name in text for name in special)
        if alone or size + len(text) >= SLICE_CHARS:
            yield from give()
            size = 0
        if alone:
            yield np.array([*encoder(path).encode(text, allowed_special="all"), END_ID], np.uint32)
            continue
        held.append(text)
        size += len(text) + 1
    yield from give()
