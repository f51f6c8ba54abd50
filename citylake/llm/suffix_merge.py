"""Sorted runs of text suffixes: front coding, and merging that never compares a known prefix again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    end = min(len(a), len(b))
    a, b = a[known:end], b[known:end]
    if a == b:
        return end
    return end - ((int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_length() + 7) // 8


def front_coded(keys: list[bytes]) -> tuple[bytes, bytes]:
    """Sorted keys as lengths and as the bytes that each doesn't share with the one before."""
    shared = [0, *map(shared_length, keys, keys[1:])]
    tails = b"".join([key[known:] for key, known in zip(keys, shared)])
    return np.array([shared, [len(key) for key in keys]], np.int32).tobytes(), zstandard.compress(tails)


def decoded(lengths: bytes, tails: bytes) -> tuple[list[bytes], list[int]]:
    """The keys of a front-coded run, and what each shares with the one before."""
    shared, sizes = np.frombuffer(lengths, np.int32).reshape(2, -1).tolist()
    tails, keys, key, at = zstandard.decompress(tails), [], b"", 0
    for known, size in zip(shared, sizes):
        key = key[:known] + tails[at : at + size - known]
        at += size - known
        keys.append(key)
    return keys, shared


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All keys in order, as the length shared with the key before, the key, its run and its place there.

    A loser tree whose nodes remember how much their loser shares with the key
    that beat it. The contender that shares more with the last key given out is
    the smaller one; bytes are read only when both share as much, from there on.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * len(runs)
    heads = [keys[0] if keys else b"" for keys, _ in runs]
    losers = [(0, -1)] * leaves

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser of two contenders: run, and length shared with the last winner (-1: no keys left)."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        x, y = heads[a[0]], heads[b[0]]
        known = shared_length(x, y, a[1])
        return (a, (b[0], known)) if x[known:] <= y[known:] else (b, (a[0], known))

    level = [(run, 0 if run < len(runs) and runs[run][0] else -1) for run in range(leaves)]
    while len(level) > 1:
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    best = level[0]
    while best[1] >= 0:
        run, place = best[0], at[best[0]]
        yield best[1], heads[run], run, place
        keys, shared = runs[run]
        at[run] = place = place + 1
        best = (run, -1)
        if place < len(keys):
            heads[run], best = keys[place], (run, shared[place])
        node = (leaves + run) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
