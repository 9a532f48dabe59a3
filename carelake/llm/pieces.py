"""Cutting texts into the pieces that byte-level BPE vocabularies encode one by one.

The cut is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
stated as rules on neighbouring characters so that numpy finds all cuts of a block at once:
runs of letters, of digits and of other marks are pieces; one plain space before a run
belongs to it; other white space stands alone, less its last character where text follows;
an apostrophe that begins a piece takes a contraction's ending with it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

from carelake.llm.words import Block

OTHER, LETTER, DIGIT, WHITE = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def kinds() -> np.ndarray:
    """The kind of every Unicode code point."""
    table = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    for kind, name in ((LETTER, "L"), (DIGIT, "N"), (WHITE, "White_Space")):
        found = regex.findall(rf"\p{{{name}}}", every)
        table[np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)] = kind
    return table


def cut(block: Block) -> np.ndarray:
    """Byte positions at which pieces begin; every text that isn't empty begins one."""
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64)
    firsts = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    kind = kinds()[chars]
    white = kind == WHITE
    row_start = np.zeros(len(chars) + 1, bool)
    row_start[np.searchsorted(firsts, block.offsets)] = True
    text_follows = np.zeros(len(chars), bool)
    text_follows[:-1] = ~white[1:] & ~row_start[1:-1]

    begins = row_start[:-1].copy()
    before = np.flatnonzero(~begins) - 1
    here = before + 1
    begins[here] = np.where(
        white[here], ~white[before] | text_follows[here],
        np.where(white[before], chars[before] != 32, kind[here] != kind[before]))

    marks = np.flatnonzero(begins & (chars == 39))
    padded = np.concatenate([chars, np.zeros(3, np.uint32)])
    apart = np.concatenate([row_start, np.ones(3, bool)])
    for ending in ENDINGS:
        fits = np.ones(len(marks), bool)
        for k, char in enumerate(ending, 1):
            fits &= (padded[marks + k] == ord(char)) & ~apart[marks + k]
        taken = marks[fits]
        begins[taken + 1] = False
        after = taken + 1 + len(ending)
        begins[after[after < len(chars)]] = True
        marks = marks[~fits]
    return firsts[begins]
