"""Fingerprints that stay alike when texts are edited: context-triggered piecewise hashes.

A rolling hash of the last seven bytes decides where pieces end, so an edit
changes only the pieces that it touches. Each piece gives one character. The
block size, a power of two, is the smallest that cuts the text into 64 pieces or
fewer; a fingerprint reads ``level:pieces:pieces`` with the pieces at this block
size, 2**level, and at the next one. Two fingerprints are compared where their
block sizes meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from .blocks import BLOCK_BYTES, TextBlock, mix, range_hashes

WINDOW = 7
PIECES = 64
LEVELS = 64
COMMON_RUN = 7
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15


def _levels(data: np.ndarray) -> np.ndarray:
    """For every byte how many low bits of the rolling hash are zero: the largest block size at which a piece ends there."""
    window = np.zeros(len(data), dtype=np.uint64)
    for back in range(min(WINDOW, len(data))):
        window[back:] += (data[:len(data) - back].astype(np.uint64) + np.uint64(1)) * np.uint64(pow(_BASE, back + 1, 2**64))
    window = mix(window)
    lowest = window & (~window + np.uint64(1))
    return np.minimum(np.frexp(lowest.astype(np.float64))[1] - 1, LEVELS - 1) * (lowest > 0)


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> list[str]:
    """One character for each piece of every text; ``cuts`` are the places after which a piece ends."""
    edges = np.unique(np.concatenate([cuts, ends[ends > starts]]))
    owner = np.searchsorted(ends, edges)
    first = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(edges) else np.zeros(0, dtype=bool)
    begins = np.where(first, starts[np.minimum(owner, len(starts) - 1)], np.concatenate([[0], edges[:-1]])[:len(edges)])
    letters = _ALPHABET[(range_hashes(data, begins, edges) >> np.uint64(58)).astype(np.int64)].tobytes().decode("ascii")
    places = np.searchsorted(owner, np.arange(len(starts) + 1))
    return [letters[a:b] for a, b in zip(places, places[1:])]


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of every text; null counts as empty."""
    # Every text starts after the same bytes, so its rolling hash does not depend on its neighbours.
    before, none = pa.scalar("\0" * WINDOW, pa.large_string()), pa.scalar("", pa.large_string())
    block = TextBlock(pc.binary_join_element_wise(before, pc.fill_null(texts.cast(pa.large_string()), none), none))
    starts, ends = block.offsets[:-1] + WINDOW, block.offsets[1:]
    level = _levels(block.data)
    owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = np.ones(len(block.data), dtype=bool)
    inside[(block.offsets[:-1, None] + np.arange(WINDOW)).ravel()] = False
    inside[ends - 1] = False
    counts = np.bincount(owner[inside] * LEVELS + level[inside], minlength=len(block) * LEVELS).reshape(-1, LEVELS)
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    chosen = (above >= PIECES).sum(axis=1)
    data = block.data.astype(np.uint64) + np.uint64(1)
    both = [_pieces(data, starts, ends, np.flatnonzero(inside & (level >= (chosen + more)[owner])) + 1) for more in (0, 1)]
    return [f"{n}:{a}:{b}" for n, a, b in zip(chosen.tolist(), *both)]


def _letters(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece characters as rows of ``PIECES`` bytes, and their numbers."""
    return np.array(pieces, dtype=f"S{PIECES}").view(np.uint8).reshape(len(pieces), PIECES), np.array([len(p) for p in pieces], dtype=np.int64)


def _agreement(left: list[str], right: list[str]) -> np.ndarray:
    """1 - edit distance / longer length for each pair, or 0 where no run of pieces agrees.

    The distance of all pairs grows column by column in the bits of 64-bit words.
    The run must have ``COMMON_RUN`` pieces, or half of the shorter side if that is less.
    """
    (a, n_a), (b, n_b) = _letters(left), _letters(right)
    one, top = np.uint64(1), np.uint64(1) << np.maximum(n_a - 1, 0).astype(np.uint64)
    up, down, distance = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), dtype=np.uint64), n_a.copy()
    runs, longest = np.zeros((COMMON_RUN, len(a)), dtype=np.uint64), np.zeros(len(a), dtype=np.int64)
    real = np.arange(PIECES) < n_a[:, None]
    for k in range(int(n_b.max(initial=0))):
        here = k < n_b
        equal = np.packbits((a == b[:, k, None]) & real & here[:, None], axis=1, bitorder="little").view("<u8").ravel()
        runs[1:] = (runs[:-1] << one) & equal
        runs[0] = equal
        longest = np.maximum(longest, (runs != 0).sum(axis=0))
        cross = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(cross | up), up & cross
        distance += here * (((rise & top) != 0).astype(np.int64) - ((fall & top) != 0))
        rise, fall, side = (rise << one) | one, fall << one, equal | down
        up, down = np.where(here, fall | ~(side | rise), up), np.where(here, rise & side, down)
    distance = np.where(n_a == 0, n_b, distance)
    longer, shorter = np.maximum(n_a, n_b), np.minimum(n_a, n_b)
    alike = longest >= np.minimum(COMMON_RUN, np.maximum(1, (shorter + 1) // 2))
    return np.where(alike, 1 - distance / np.maximum(longer, 1), 0.0)


def compare_fingerprints(left: list[str], right: list[str]) -> np.ndarray:
    """The likeness of each pair, from 0 to 1: 1 for equal fingerprints, 0 if their block sizes are over a factor of two apart."""
    found = np.array([float(a == b) for a, b in zip(left, right)])
    at, ours, theirs = [], [], []
    for k, (a, b) in enumerate(zip(left, right)):
        if a != b:
            (n, *a), (m, *b) = a.split(":"), b.split(":")
            for more in (0, 1):
                if 0 <= (other := int(n) + more - int(m)) <= 1:
                    at.append(k)
                    ours.append(a[more])
                    theirs.append(b[other])
    np.maximum.at(found, np.array(at, dtype=np.int64), _agreement(ours, theirs) if at else np.zeros(0))
    return found


def _parts(texts: pa.Array) -> list[pa.Array]:
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a column of texts; equal texts have equal ones, and null counts as empty."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([f for part in _parts(texts) for f in fingerprint_texts(part)], pa.string())

    return run(text)


def likeness(left: Column, right: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null if one is missing."""

    @F.arrow_udf("double")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        there = pc.and_(a.is_valid(), b.is_valid())
        values = compare_fingerprints(*(pc.fill_null(x, "0::").to_pylist() for x in (a, b)))
        return pc.if_else(there, pa.array(values), None)

    return run(left, right)
