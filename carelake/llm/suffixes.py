"""Suffix order of many strings by induced sorting, with common-prefix lengths.

Only a fraction of the suffixes is compared: those that begin a rise after a fall. The order
of all others is induced from them. Suffixes leave a queue in order, and each hands the
suffix one byte longer, with the prefix length it shares with the one before, to the queue
of that suffix's first byte. One pass up places the falling suffixes, one pass down the rest.
As each queue is filled in its final order, queues are plain lists, and whole queues are
worked off at a time with numpy.

Two suffixes that share ``limit`` symbols count as equal, so no comparison and no run of one
repeated byte takes more than ``limit`` steps, however long the strings are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from carelake.llm.words import mix

SYMBOLS = 257  # 0 ends a string, bytes follow
BITS, PACKED = 9, 7  # bits of a symbol, symbols in one sort key

Ranked = tuple[np.ndarray, np.ndarray]  # positions in order, prefix shared with the one before


def _runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each position's symbol repeats from there on, and whether a greater one follows."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, len(text)).astype(np.int32)
    lengths = np.diff(np.append(0, ends))
    rises = np.append(text[ends[:-1]] > text[ends[:-1] - 1], True)
    return np.repeat(ends, lengths) - np.arange(len(text), dtype=np.int32), np.repeat(rises, lengths)


def _packed(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The seven symbols from each of some positions on as one number; zeros follow the text."""
    keys = np.zeros(len(at), np.int64)
    for k in range(PACKED):
        keys <<= BITS
        keys |= text.take(at + k, mode="clip")  # the text ends with a zero
    return keys


def _compared(text: np.ndarray, at: np.ndarray, limit: int) -> Ranked:
    """Sort some suffixes by their first ``limit`` symbols. Equal ones are sorted as one."""
    depths = range(0, limit, PACKED)
    beyond = BITS * max(0, depths[-1] + PACKED - limit)  # bits of the last number that don't count
    names = np.zeros(len(at), np.uint64)
    for depth in depths:
        keys = _packed(text, at + depth) >> (beyond if depth == depths[-1] else 0)
        names = mix(names + keys.astype(np.uint64) + np.uint64(1))
    first, which = np.unique(names, return_index=True, return_inverse=True)[1:]

    tied, places, groups = np.arange(len(first)), np.arange(len(first)), np.zeros(len(first), np.int64)
    order, apart = tied.copy(), np.zeros(len(first), np.int16)
    for depth in depths:
        keys = _packed(text, at[first[tied]] + depth)
        ranks = np.lexsort((keys, groups)) if depth else np.argsort(keys)
        tied, keys = tied[ranks], keys[ranks]
        order[places] = tied
        split = np.flatnonzero((keys[1:] != keys[:-1]) & (groups[1:] == groups[:-1])) + 1
        differ = keys[split] ^ keys[split - 1]
        apart[places[split]] = depth + sum((differ >> BITS * k == 0).astype(np.int16) for k in range(1, PACKED))
        new = np.append(True, groups[1:] != groups[:-1])
        new[split] = True
        groups = np.cumsum(new)
        left = ~(new & np.append(new[1:], True))
        tied, places, groups = tied[left], places[left], groups[left]
        if not len(tied):
            break
    rank = np.empty(len(first), np.int64)
    rank[order] = np.arange(len(first))
    ranks = rank[which]
    out = np.argsort(ranks, kind="stable")
    shared = np.full(len(at), limit, np.int16)
    new = np.append(True, np.diff(ranks[out]) > 0)
    shared[new] = np.minimum(apart, limit)
    return at[out], shared


def _joined(parts: list[Ranked]) -> Ranked:
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.int16)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _induce(text: np.ndarray, runs: np.ndarray, wanted: np.ndarray, given: list[Ranked],
            symbols: Iterable[int], limit: int) -> tuple[list[Ranked], list[Ranked]]:
    """Work off the queues of ``symbols``; returns the induced and all suffixes of each."""
    queues: list[list[Ranked]] = [[] for _ in range(SYMBOLS)]
    least = np.full(SYMBOLS, -1, np.int16)  # shared by all since the last suffix queued there

    def hand_on(batch: Ranked, closed: int) -> None:
        at, shared = batch
        symbol = np.where((at > 0) & wanted[at - 1], text[at - 1], closed).astype(np.int16)
        lowest = shared.min()
        present = np.flatnonzero(np.bincount(symbol[symbol != closed], minlength=SYMBOLS))
        before = least[present]
        np.minimum(least, lowest, out=least)
        for s, earlier in zip(present.tolist(), before.tolist()):
            here = np.flatnonzero(symbol == s)
            common = np.minimum.reduceat(shared[:here[-1] + 1], np.append(0, here[:-1] + 1))
            common[0] = min(common[0], earlier)
            queues[s].append((at[here] - 1, np.minimum(common + 1, limit).astype(np.int16)))
            least[s] = shared[here[-1] + 1:].min(initial=limit)

    induced, every = [_joined([]) for _ in range(SYMBOLS)], [_joined([]) for _ in range(SYMBOLS)]
    for s in symbols:
        done: list[Ranked] = []
        while queues[s] and len(done) < limit:
            batch, queues[s] = _joined(queues[s]), []
            done.append(batch)
            hand_on(batch, SYMBOLS)
        if queues[s]:  # what is left repeats one symbol up to the limit
            at = np.flatnonzero(wanted & (text == s) & (runs > limit)).astype(np.int32)
            done.append((at, np.full(len(at), limit, np.int16)))
            hand_on(done[-1], s)
        induced[s] = _joined(done)
        at, shared = given[s]
        if len(at):
            shared = shared.copy()
            shared[0] = min(runs[induced[s][0][-1]], runs[at[0]], limit) if done else 0
            done.append((at, shared))
            hand_on(done[-1], SYMBOLS)
        every[s] = _joined(done)
    return induced, every


def suffix_order(text: np.ndarray, limit: int) -> Ranked:
    """All suffixes of ``text`` from the greatest down, with the prefix each shares with the one before.

    ``text`` holds bytes plus one, with a 0 after each string. The last 0 is left out.
    """
    runs, rises = _runs(text)
    starts = (np.flatnonzero(rises[1:] & ~rises[:-1]) + 1).astype(np.int32)
    order, shared = _compared(text, starts, limit)
    edges = np.searchsorted(text[order], np.arange(SYMBOLS + 1))
    given = [(order[a:b], shared[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    falling = _induce(text, runs, ~rises, given, range(SYMBOLS), limit)[0]
    given = [(at[::-1], np.append(0, shared[:0:-1]).astype(np.int16)) if len(at) else (at, shared) for at, shared in falling]
    return _joined(_induce(text, runs, rises, given, range(SYMBOLS - 1, -1, -1), limit)[1])


def least_owner(strings: np.ndarray, lengths: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For each window of each string, in order, the least owner of a string that has it too.

    ``strings`` are bytes laid end to end; each is at least ``window`` long.
    """
    ends = np.cumsum(lengths + 1)
    text = np.zeros(int(ends[-1]), np.int16)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = strings.astype(np.int16) + 1
    at, shared = suffix_order(text, window)
    new = np.flatnonzero(shared < window)
    ranked = np.unique(owners, return_inverse=True)
    owner = np.repeat(ranked[1].astype(np.int32), lengths + 1)
    found = owner.copy()
    found[at] = np.repeat(np.minimum.reduceat(owner[at], new), np.diff(np.append(new, len(at))))
    opens = np.ones(len(text), bool)
    for k in range(window):
        opens[ends - 1 - k] = False
    return ranked[0][found[opens]]
