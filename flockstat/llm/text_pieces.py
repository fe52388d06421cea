"""Encoding texts piece by piece, each distinct piece once.

Byte-level BPE never merges across the start of a word, so a text can be cut
there and the ids of its pieces joined.  Pieces repeat far more often than
texts, which makes this many times faster than encoding whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters with the Unicode property White_Space, for a character class.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with its leading space and punctuation; or white space, of which the
#: last character before a word stands alone.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_SPACE_RE2 = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))
_GAP = re.compile(rb"[\x20\x09-\x0D]")
#: Set between the pieces of a text; a text that holds it is cut another way.
MARK = "\ufdd0"

#: Bytes of text handled at once, and pieces remembered: both bound memory.
SLICE = 12_000_000
REMEMBERED = 700_000


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``most`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_blocks(text: bytes, most: int = SLICE) -> Iterator[bytes]:
    """``text`` in blocks of little over ``most`` bytes.  Blocks begin with white
    space, so no word is cut; a longer word stays whole."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + most)
        stop = gap.start() if gap else len(text)
        yield text[start:stop]
        start = stop


class PieceEncoder:
    """Texts to ids, given a function that encodes a list of distinct pieces.

    Strings of ``special`` are pieces of their own wherever they occur.  Ids
    are little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], special: Iterable[str],
                 remembered: int = REMEMBERED):
        self._encode, self._special = encode, sorted(special)
        marks = "|".join(map(re.escape, self._special))
        self._sections = re.compile(f"({marks})") if marks else None
        # Texts with two white-space characters on end, or with special strings.
        self._odd = "|".join([f" [{_SPACE_RE2}]", MARK, *map(re.escape, self._special)])
        self._codes: dict[str, bytes] = {}
        self._remembered = remembered

    def _odd_pieces(self, text: str) -> list[str]:
        sections = self._sections.split(text) if self._sections else [text]
        return [piece for x in sections for piece in ([x] if x in self._special else PIECE.findall(x))]

    def _ids(self, pieces: pa.ListArray) -> list[bytes]:
        """Ids of each list of pieces; only pieces not met before are encoded."""
        found = pieces.flatten().dictionary_encode()
        words = found.dictionary.to_pylist()
        new = [w for w in words if w not in self._codes]
        self._codes.update(zip(new, self._encode(new)))
        codes = [self._codes[w] for w in words]
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        starts, which = np.cumsum(lengths) - lengths, found.indices.to_numpy()
        counts = lengths[which]
        ends = np.append(0, np.cumsum(counts))
        at = np.repeat(starts[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(codes), np.uint32)[at].tobytes()
        offsets = pieces.offsets.to_numpy()
        bounds = (4 * ends[offsets - offsets[0]]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if len(self._codes) > self._remembered:
            self._codes = {}
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, self._odd)
        plain = pc.replace_substring(texts.filter(pc.invert(odd)), " ", MARK + " ")
        cut = [self._odd_pieces(t) for t in texts.filter(odd).to_pylist()]
        easy = iter(self._ids(pc.split_pattern(plain, MARK)))
        hard = iter(self._ids(pa.array(cut, pa.list_(pa.large_string()))))
        return [next(hard if x else easy) for x in odd.to_pylist()]

    def forget(self) -> None:
        """Free the memory of the pieces met so far, as a Python worker outlives its task."""
        self._codes = {}
        pa.default_memory_pool().release_unused()
