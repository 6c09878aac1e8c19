"""A run-length compressed text index that streams matching statistics."""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Index of texts that repeat much of each other, for matches of up to ``depth`` bytes.

    It keeps the runs of equal letters of the texts' Burrows-Wheeler transform, the text
    position at the first and last row of each run, and the texts.  Rows whose suffixes share
    ``depth`` bytes form a class, which remembers the smallest owner of its texts.
    """

    def __init__(self, texts: list[bytes], owners: np.ndarray, depth: int):
        self.depth = depth
        letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        ends = np.cumsum(sizes) - 1
        letters[ends] = 0  # closes a text and sorts before every byte
        self.letters = np.concatenate([letters, np.zeros(depth, np.int16)])
        left = np.repeat(ends, sizes).astype(np.int32) - np.arange(len(letters), dtype=np.int32)  # bytes from here to the text's end

        rows, same = self._sort_suffixes(left)
        before = np.where(rows > 0, self.letters[rows - 1], 0)
        first = np.flatnonzero(np.diff(before, prepend=-1))
        last = np.append(first[1:], len(rows)) - 1
        self.run_start, self.run_end, self.run_letter = first, last, before[first]
        self.head, self.tail = rows[first], rows[last]
        # Row of the suffix that starts one letter earlier, for the first row of each run.
        by_letter = np.argsort(self.run_letter, kind="stable")
        lengths = (last - first + 1)[by_letter]
        self.back = np.empty(len(first), np.int64)
        self.back[by_letter] = np.cumsum(lengths) - lengths
        self.order = self.run_letter[by_letter].astype(np.int64) * len(first) + by_letter
        self.class_owner = np.minimum.reduceat(np.repeat(owners, sizes)[rows], np.flatnonzero(~same))
        # Directories that spare a search for the run and the class of a row.
        self.run_of = np.repeat(np.arange(len(first), dtype=np.int32), last - first + 1)
        self.class_of = np.cumsum(~same, dtype=np.int32) - 1

    def _sort_suffixes(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions in suffix order, and whether each shares ``depth`` bytes with the one before."""
        n = len(left)
        present = np.bincount(self.letters, minlength=257) > 0
        present[0] = True
        code = (np.cumsum(present) - 1)[self.letters]
        bits = int(code.max()).bit_length()
        span, half = min(63 // bits, self.depth), None
        key = np.zeros(n, np.int64)
        for k in range(span):  # as many letters as one number holds
            key <<= bits
            key |= code[k : k + n] * (k < left)
        order = np.argsort(key).astype(np.int32)
        new_rank = np.diff(key[order], prepend=-1) != 0
        del key
        at = np.arange(n, dtype=np.int32)
        # A suffix ranks behind all that are smaller; equal ones share a rank.
        rank = np.empty(n, np.int32)
        rank[order] = np.maximum.accumulate(at * new_rank) + 1
        active = order[~(new_rank & np.append(new_rank[1:], True))]
        while len(active) and span < int(left.max()):
            if half is None and 2 * span >= self.depth:
                half, step = rank.copy(), self.depth - span
            # Only suffixes that are not yet told apart are sorted by what follows.
            following = np.where(span < left[active], rank[np.minimum(active + span, n - 1)], 0)
            both = (rank[active].astype(np.int64) << 32) | following
            order = np.argsort(both)
            active, both = active[order], both[order]
            old = both >> 32
            new_rank, new_value = np.diff(old, prepend=-1) != 0, np.diff(both, prepend=-1) != 0
            at = np.arange(len(active), dtype=np.int32)
            rank[active] = old + np.maximum.accumulate(at * new_value) - np.maximum.accumulate(at * new_rank)
            active = active[~(new_value & np.append(new_value[1:], True))]
            span *= 2
        if half is None:
            half, step = rank, 0
        rows = np.empty(n, np.int64)
        rows[rank - 1] = np.arange(n)
        active = np.sort(active)  # what is equal up to the end comes in order of the texts
        active = active[np.argsort(rank[active], kind="stable")]
        at, new_rank = np.arange(len(active)), np.diff(rank[active], prepend=-1) != 0
        rows[rank[active] - 1 + at - np.maximum.accumulate(at * new_rank)] = active
        follow = half[np.minimum(rows + step, n - 1)]
        same = np.zeros(n, bool)
        same[1:] = (np.diff(half[rows]) == 0) & (np.diff(follow) == 0)
        same[1:] &= np.minimum(left[rows[1:]], left[rows[:-1]]) >= self.depth
        return rows, same

    def _shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal letters from positions ``a`` and ``b`` on, up to ``most``."""
        steps = np.arange(int(most.max(initial=0)))
        equal = self.letters[a[:, None] + steps] == self.letters[b[:, None] + steps]
        equal &= steps < most[:, None]
        return np.where(equal.all(axis=1), len(steps), (~equal).argmax(axis=1)) if len(steps) else np.zeros(len(a), np.int64)

    def earliest(self, texts: list[bytes], nobody: int) -> np.ndarray:
        """For each position of the joined texts, the smallest owner of the ``depth`` bytes from there on.

        All texts are read from their ends at once.  Each keeps its row, the text position of
        its longest match there, and the match's length.  Where the next letter does not go on,
        the match moves to the nearest run with that letter, above or below, that shares more
        with it.  Positions without a full match get ``nobody``.
        """
        joined = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        by_size = np.argsort(-sizes, kind="stable")
        ends, sizes = np.cumsum(sizes)[by_size], sizes[by_size]
        row, at = np.zeros(len(texts), np.int64), np.full(len(texts), self.head[0])
        length = np.zeros(len(texts), np.int64)
        found = np.full(len(joined), nobody, np.int64)
        runs = len(self.run_start)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -step))  # texts that have a letter left
            here = ends[:n] - 1 - step
            letter = joined[here].astype(np.int64)
            run = self.run_of[row[:n]].astype(np.int64)
            jump = np.flatnonzero(self.run_letter[run] != letter)
            if jump.size:
                below = np.searchsorted(self.order, letter[jump] * runs + run[jump])
                above = np.maximum(below - 1, 0)
                below = np.minimum(below, runs - 1)
                now, most = at[jump], length[jump]
                best = np.full(len(jump), -1)
                for entry, ends_up in ((above, True), (below, False)):
                    other = self.order[entry] % runs
                    place = self.tail[other] if ends_up else self.head[other]
                    same_letter = self.order[entry] // runs == letter[jump]
                    shared = np.where(same_letter, self._shared(place, now, most), -1)
                    better = shared > best
                    best = np.where(better, shared, best)
                    row[jump[better]] = (self.run_end if ends_up else self.run_start)[other[better]]
                    at[jump[better]] = place[better]
                    run[jump[better]] = other[better]
                length[jump] = best
            known = length[:n] >= 0  # else the letter is in no text
            row[:n] = np.where(known, self.back[run] + row[:n] - self.run_start[run], 0)
            at[:n] = np.where(known, at[:n] - 1, self.head[0])
            length[:n] = np.minimum(length[:n] + 1, self.depth)
            full = np.flatnonzero(length[:n] == self.depth)
            found[here[full]] = self.class_owner[self.class_of[row[full]]]
        return found
