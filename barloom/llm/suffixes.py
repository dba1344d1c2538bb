"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A
suffix is S-type if it is smaller than the next suffix and L-type otherwise. An LMS (leftmost S) suffix is
an S-type suffix directly after an L-type one. Once the LMS suffixes are sorted, an ascending sweep through
a priority queue orders the L-type suffixes and a descending sweep orders the S-type suffixes. The LMS
suffixes are sorted by ranking the LMS substrings and recursing on the reduced text of their ranks. Each
queue entry stores its LCP with the previous entry in its bucket, so the same sweeps produce the LCP array.

Queues spill to disk, each recursion level's text is memory-mapped once it is large, and the result is
streamed. Memory use is therefore a few blocks per level, regardless of text length.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from barloom.llm.arrays import concat_ranges, run_offsets
from barloom.llm.spill import ExternalPriorityQueue, SpillContext

# Suffix positions in sorted order, and each suffix's LCP with the previous one in the stream.
SuffixBlock = tuple[np.ndarray, np.ndarray]

_LCP_BITS = 16
MAX_LCP = (1 << _LCP_BITS) - 2
MAX_TEXT_LENGTH = 2_000_000_000

_INT64_MAX = np.iinfo(np.int64).max
_MIN_STEP_SIZE = 256


def iter_suffixes_descending(
    text: np.ndarray, max_lcp: int, space: SpillContext, alphabet_size: int = 256
) -> Iterator[SuffixBlock]:
    """Yield the suffixes of ``text`` in descending order, with LCP values capped at ``max_lcp``."""
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(
            f"common prefixes can be counted up to a cap between 1 and {MAX_LCP}"
        )
    if len(text) > MAX_TEXT_LENGTH:
        raise ValueError("the text is too long for 64-bit keys")
    if not len(text):
        return
    lms_positions = space.concatenate(_find_lms_positions(text, space), np.int64)
    seeds = _sort_lms_suffixes(text, lms_positions, alphabet_size, max_lcp, space)
    layout = _Buckets(text, alphabet_size, space)
    ascending_blocks = _coalesce_blocks(
        _sweep(text, layout, seeds, max_lcp, space, ascending=True), space.block
    )
    l_suffixes = (
        (positions[is_l], lcp[is_l]) for positions, lcp, is_l in ascending_blocks
    )
    for positions, lcp, _ in _coalesce_blocks(
        _sweep(text, layout, l_suffixes, max_lcp, space, ascending=False), space.block
    ):
        yield positions, lcp


def common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    limit: np.ndarray | int,
) -> np.ndarray:
    """Return the LCP of the suffixes at ``left`` and ``right``, up to ``limit``, assuming ``known_lcp`` symbols match."""
    limit = np.minimum(limit, len(text) - np.maximum(left, right))
    length = np.minimum(known_lcp, limit)
    active = np.flatnonzero(length < limit)
    while len(active):
        active = active[
            text[left[active] + length[active]] == text[right[active] + length[active]]
        ]
        length[active] += 1
        active = active[length[active] < limit[active]]
    return length


def _find_lms_positions(text: np.ndarray, space: SpillContext) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value has just decreased and its next change is an increase."""
    positions = np.empty(0, np.int64)
    is_decrease = np.empty(0, bool)
    for start in range(0, len(text), space.block):
        diffs = np.diff(text[start : start + space.block + 1].astype(np.int64))
        changes = np.flatnonzero(diffs)
        positions = np.append(positions[-1:], start + changes)
        is_decrease = np.append(is_decrease[-1:], diffs[changes] < 0)
        yield positions[:-1][is_decrease[:-1] & ~is_decrease[1:]] + 1


def _sort_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    alphabet_size: int,
    max_lcp: int,
    space: SpillContext,
) -> Iterator[SuffixBlock]:
    """Yield the LMS suffixes in descending order by suffix-sorting the reduced text of LMS substring ranks."""
    if not len(lms_positions):
        return
    reduced_text, n_ranks = _rank_lms_substrings(
        text, lms_positions, alphabet_size, space
    )
    if n_ranks < len(reduced_text):
        # Each symbol of the reduced text represents at least two original symbols.
        sorted_blocks = iter_suffixes_descending(
            reduced_text, (max_lcp + 1) // 2, space, n_ranks
        )
    else:
        sorted_blocks = _sort_distinct_symbol_suffixes(reduced_text, space)
    last_index = 0
    for indices, reduced_lcp in sorted_blocks:
        positions = lms_positions[indices]
        previous = lms_positions[np.append(last_index, indices[:-1])]
        yield positions, common_prefix_lengths(
            text,
            positions,
            previous,
            lms_positions[indices + reduced_lcp] - positions,
            max_lcp,
        )
        last_index = indices[-1]


def _sort_distinct_symbol_suffixes(
    text: np.ndarray, space: SpillContext
) -> Iterator[SuffixBlock]:
    """Return the suffixes, in descending order, of a text whose symbols are all distinct."""
    queue = ExternalPriorityQueue(space)
    for positions in _iter_index_blocks(len(text), space):
        queue.push(-text[positions].astype(np.int64), positions)
    return ((rows[:, 1], np.zeros(len(rows), np.int64)) for rows in queue.drain())


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, alphabet_size: int, space: SpillContext
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring (one LMS position through the next) and the number of ranks."""
    ranks = space.zeros(len(lms_positions))
    tied = space.concatenate(_iter_index_blocks(len(lms_positions), space), np.int64)
    depth, available_bits = 0, 63
    while len(tied):
        width = available_bits // (alphabet_size + 1).bit_length()
        still_tied = _refine_tied_ranks(
            text,
            lms_positions,
            alphabet_size,
            ranks,
            tied,
            range(depth, depth + width),
            space,
        )
        tied = space.concatenate(still_tied, np.int64)
        depth = depth + width
        available_bits = 63 - len(lms_positions).bit_length()

    dense_ranks = space.zeros(len(lms_positions))
    n_ranks = 0
    for block in _blocks(ranks, space):
        dense_ranks[block] = 1
    for block in _blocks(dense_ranks, space):
        block[:] = n_ranks + np.cumsum(block)
        n_ranks = int(block[-1])
    reduced_blocks = (dense_ranks[block] - 1 for block in _blocks(ranks, space))
    return space.concatenate(reduced_blocks, np.min_scalar_type(n_ranks)), n_ranks


def _refine_tied_ranks(
    text: np.ndarray,
    lms_positions: np.ndarray,
    alphabet_size: int,
    ranks: np.ndarray,
    tied: np.ndarray,
    depths: range,
    space: SpillContext,
) -> Iterator[np.ndarray]:
    """Sort the ``tied`` LMS substrings by their symbols at ``depths``, and yield those that remain tied.

    ``ranks`` counts the substrings known to be smaller than each one and is updated in place. The end of a substring
    sorts after every symbol, since a longer substring continues with an L-type suffix. The end of the text sorts first.
    """
    symbol_bits = (alphabet_size + 1).bit_length()
    queue = ExternalPriorityQueue(space)
    for indices in _blocks(tied, space):
        keys, starts = ranks[indices], lms_positions[indices]
        ends = np.where(
            indices + 1 < len(lms_positions),
            lms_positions.take(indices + 1, mode="clip"),
            _INT64_MAX,
        )
        for positions in (starts + depth for depth in depths):
            symbols = (text.take(positions, mode="clip") + np.int64(1)) * (
                positions < len(text)
            )
            keys = keys << symbol_bits | np.where(
                positions > ends, alphabet_size + 1, symbols
            )
        queue.push(keys, indices)

    n_seen = 0
    last_key = -1
    old_start = 0
    new_start = 0
    for rows in queue.drain():
        keys = np.append(last_key, rows[:, 0])
        row_numbers = np.arange(n_seen, n_seen + len(rows))
        is_new_key = np.diff(keys) != 0
        old_starts = np.maximum.accumulate(
            np.where(np.diff(keys >> symbol_bits * len(depths)), row_numbers, old_start)
        )
        new_starts = np.maximum.accumulate(np.where(is_new_key, row_numbers, new_start))
        ranks[rows[:, 1]] += new_starts - old_starts
        is_unique = is_new_key & np.append(is_new_key[1:], False)
        has_ended = np.isin(keys[1:] % (1 << symbol_bits), (0, alphabet_size + 1))
        yield rows[~is_unique & ~has_ended, 1]
        n_seen = n_seen + len(rows)
        last_key = keys[-1]
        old_start = old_starts[-1]
        new_start = new_starts[-1]


class _Buckets:
    """Bucket layout for a sweep, with buckets numbered in sweep order.

    Each symbol has one bucket per leading run length (1, 2, ...) for its induced suffixes, followed by
    one bucket for its seeds. This allows an entire run of a symbol to be induced at once. Only seed
    buckets have odd numbers.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, space: SpillContext):
        self._text = text
        self._bounds = space.zeros(alphabet_size + 1)
        self.run_lengths = space.concatenate(self._measure_runs(space), np.uint32)
        self.count = 0
        for block in _blocks(self._bounds[1:], space):
            block[:] = self.count + np.cumsum(np.maximum(block, 1))
            self.count = int(block[-1])

    def first(self, positions: np.ndarray, ascending: bool) -> np.ndarray:
        symbols = self._text.take(positions)
        return 2 * (
            self._bounds.take(symbols)
            if ascending
            else self.count - self._bounds[1:].take(symbols)
        )

    def of_seeds(self, positions: np.ndarray, ascending: bool) -> np.ndarray:
        return 2 * self.count - 1 - self.first(positions, not ascending)

    def _measure_runs(self, space: SpillContext) -> Iterator[np.ndarray]:
        """Yield the length of the run ending at each position, recording each symbol's longest run in ``_bounds``."""
        run_start = 0
        for positions in _iter_index_blocks(len(self._text), space):
            starts = np.maximum.accumulate(
                np.where(
                    self._text.take(positions) != self._text.take(positions - 1),
                    positions,
                    run_start,
                )
            )
            lengths = positions - starts + 1
            run_start = starts[-1]
            np.maximum.at(
                self._bounds[1:],
                self._text[positions[lengths > 1]],
                lengths[lengths > 1],
            )
            yield lengths


def _sweep(
    text: np.ndarray,
    layout: _Buckets,
    seeds: Iterable[SuffixBlock],
    max_lcp: int,
    space: SpillContext,
    ascending: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run one induced-sorting pass: pop suffixes in order and push the run preceding each one if it sorts later.

    ``seeds`` must be in the opposite order. The queue key is the bucket, then the rank of the inducing suffix.
    Each block is popped up to the first entry that a suffix induced by that block would precede. Yields
    positions, LCP values and a mask of the induced suffixes.
    """
    rank_bits = (len(text) + 2).bit_length()
    queue = ExternalPriorityQueue(space)
    lcp_tracker = _LcpTracker(layout.count, space)

    def induce(
        rank: int, positions: np.ndarray, lcp: np.ndarray, targets: np.ndarray
    ) -> None:
        sources = np.flatnonzero(targets != _INT64_MAX)
        run_lengths = layout.run_lengths.take(positions[sources] - 1)
        sources = np.repeat(sources, run_lengths)
        offsets = concat_ranges(1, run_lengths)
        buckets = targets[sources] + 2 * offsets - 2
        induced_lcp = np.minimum(
            offsets + lcp_tracker.between(rank, lcp, sources, buckets >> 1), max_lcp
        )
        queue.push(
            buckets << rank_bits | (rank + sources),
            (positions[sources] - offsets) << _LCP_BITS | induced_lcp,
        )

    rank = len(text)
    for positions, lcp in _with_next_lcp(seeds):
        ranks = rank - np.arange(len(positions))
        queue.push(
            layout.of_seeds(positions, ascending) << rank_bits | ranks,
            positions << _LCP_BITS | lcp,
        )
        rank -= len(positions)
    if ascending:
        # The empty suffix sorts first.
        end = np.array([len(text)])
        induce(1, end, np.zeros_like(end), layout.first(end - 1, ascending))

    rank, step_size, last_position = 2, _MIN_STEP_SIZE, len(text)
    while len(rows := queue.peek(step_size)):
        buckets, positions = rows[:, 0] >> rank_bits, rows[:, 1] >> _LCP_BITS
        targets = layout.first(positions - 1, ascending)
        targets = np.maximum(
            targets, ((targets <= buckets) | (positions == 0)) * _INT64_MAX
        )
        count = int((buckets > np.minimum.accumulate(targets)).argmax()) or len(rows)
        queue.drop(count)

        positions, lcp, is_induced = (
            positions[:count],
            rows[:count, 1] & (1 << _LCP_BITS) - 1,
            buckets[:count] & 1 == 0,
        )
        # The head of a seed bucket follows the symbol's last induced suffix, and they match only within the leading run.
        heads = np.flatnonzero((lcp == 0) & ~is_induced)
        lcp[heads] = common_prefix_lengths(
            text,
            positions[heads],
            np.where(heads, positions[heads - 1], last_position),
            0,
            max_lcp,
        )
        induce(rank, positions, lcp, targets[:count])
        rank, step_size, last_position = (
            rank + count,
            max(2 * count, step_size // 2, _MIN_STEP_SIZE),
            positions[-1],
        )
        yield positions, lcp, is_induced


class _LcpTracker:
    """Computes the LCP value stored with each induced suffix in the queue.

    The LCP of two adjacent suffixes in a bucket is the bucket's run length plus the minimum LCP popped
    between the two suffixes that induced them. Only popped values smaller than every later one need to be
    kept (a monotonic stack), so the state size is bounded by the LCP cap.
    """

    def __init__(self, buckets: int, space: SpillContext):
        self._last_source = space.zeros(buckets)
        self._ranks = np.empty(0, np.int64)
        self._values = np.empty(0, np.uint16)

    def between(
        self, first_rank: int, lcp: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Record a popped block whose entries at ``sources`` induce suffixes into ``buckets``.

        Returns each source's LCP with the previous source for the same bucket, or -1 if there is none.
        """
        packed = np.sort(buckets << 31 | np.arange(len(buckets)))
        buckets = packed >> 31
        order = packed & (1 << 31) - 1
        range_ends = sources[order] + len(self._ranks)
        ranks = np.concatenate(
            [self._ranks, np.arange(first_rank, first_rank + len(lcp))]
        )
        values = np.concatenate([self._values, lcp.astype(np.uint16)])

        bucket_offsets = run_offsets(buckets)
        heads = bucket_offsets[:-1]
        tails = bucket_offsets[1:] - 1
        prev_ranks = self._last_source[buckets[heads]]
        self._last_source[buckets[tails]] = ranks[range_ends[tails]]
        range_starts = np.empty_like(range_ends)
        range_starts[1:] = range_ends[:-1] + 1
        range_starts[heads] = self._ranks.searchsorted(prev_ranks, "right")
        min_lcp = np.empty(len(order), np.int64)
        min_lcp[order] = _range_minima(values, range_starts, range_ends)
        min_lcp[order[heads[prev_ranks == 0]]] = -1

        stack_indices = run_offsets(np.minimum.accumulate(values[::-1])[::-1])[1:] - 1
        self._ranks, self._values = ranks[stack_indices], values[stack_indices]
        return min_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _with_next_lcp(blocks: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
    """Pair each suffix with its LCP with the next suffix, which is its predecessor once the order is reversed."""
    pending = np.empty(0, np.int64)
    for positions, lcp in blocks:
        combined = np.append(pending, positions)
        yield combined[:-1], lcp[1 - len(pending) :]
        pending = combined[-1:]
    yield pending, np.zeros_like(pending)


def _blocks(values: np.ndarray, space: SpillContext) -> Iterator[np.ndarray]:
    return (
        values[start : start + space.block]
        for start in range(0, len(values), space.block)
    )


def _iter_index_blocks(count: int, space: SpillContext) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + space.block, count))
        for start in range(0, count, space.block)
    )


def _coalesce_blocks(
    blocks: Iterable[tuple[np.ndarray, ...]], min_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small blocks until they have at least ``min_size`` entries. The last block may be smaller."""
    buffered, count = [], 0
    for block in blocks:
        buffered.append(block)
        count += len(block[0])
        if count >= min_size:
            yield tuple(map(np.concatenate, zip(*buffered)))
            buffered, count = [], 0
    if buffered:
        yield tuple(map(np.concatenate, zip(*buffered)))
