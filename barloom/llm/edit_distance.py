"""Exact edit distance using Ukkonen's furthest-reaching diagonals (Information and Control, 1985).

For each successive edit count, the search tracks the furthest position in the left text reached on each diagonal
of the DP matrix. For near-duplicates of any length, the cost is roughly the length plus the squared distance.

That search needs several array operations per edit, so pairs that are short or have many edits are instead
batched through Hyyrö's banded variant of the bit-parallel algorithm by Myers (JACM 1999).

Most pairs need neither: they are accepted by a greedy alignment or rejected by an n-gram count filter. When few
texts form many pairs, the same recurrence is vectorized across pairs and prunes those over their edit limit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.arrays import splitmix64

_CELLS_PER_STEP = 1 << 16
_FILTER_NGRAM_LENGTH = 5
_UNREACHED = np.full(2, -(2**62))
_BITS_PER_SWEEP = 1 << 14
_BITS_PER_BLOCK = 1 << 24
# One edit in the diagonal search costs about as much as this many cells in the bit-parallel algorithm.
_CELLS_PER_EDIT = 200_000
_MIN_EDITS_TRIED = 16
_RESYNC_NGRAM_LENGTH = 8
# The n-gram count filter is only worthwhile when the greedy alignment edits more than this fraction of a text.
_UNRELATED_FRACTION = 0.8
_STRIP_ROWS = 64
_ROWS_PER_CHECK = 2 * _STRIP_ROWS
_WORDS_PER_PREFILTER = 3 << 18
# With fewer pairs than this, the prefilter's array operations cost more than they save.
_FEWEST_SIEVED = 96


class TextPair(NamedTuple):
    left: str
    right: str
    allowed: int


def allowed_edits(max_length: np.ndarray | int, similarity: float) -> np.ndarray:
    """Return the maximum edit distance for near-duplicates whose longer text has ``max_length`` code points."""
    return np.int64(max_length * (1 - similarity) + 1e-9)


def are_within_distance(pairs: Sequence[TextPair]) -> np.ndarray:
    """Return whether each pair's edit distance is within its ``allowed`` limit. The result is exact."""
    is_match = np.zeros(len(pairs), bool)
    batches = []
    batch_bits = 0
    for i, (left, right, max_edits) in sorted(
        enumerate(pairs), key=lambda item: len(item[1].left)
    ):
        if abs(len(left) - len(right)) > max_edits:
            continue
        if (upper_bound := _most_edits(left, right, max_edits)) <= max_edits:
            is_match[i] = True
            continue
        likely_unrelated = upper_bound > _UNRELATED_FRACTION * len(left)
        if (
            likely_unrelated
            and _edit_distance_lower_bound(
                code_points(left, end=-1), code_points(right, end=-1)
            )
            > max_edits
        ):
            continue
        search_limit = min(len(left) * max_edits // _CELLS_PER_EDIT, max_edits // 4)
        if (
            search_limit >= _MIN_EDITS_TRIED
            and bounded_distance(left, right, search_limit) is not None
        ):
            is_match[i] = True
        elif (
            batches
            and batch_bits < _BITS_PER_SWEEP
            and len(left) <= 1.5 * len(pairs[batches[-1][0]].left)
        ):
            batches[-1].append(i)
            batch_bits += max_edits + 8
        else:
            batches.append([i])
            batch_bits = max_edits
    for batch in batches:
        is_match[batch] = _sweep([pairs[i] for i in batch])
    return is_match


def are_within_distance_by_index(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Run ``are_within_distance`` on many pairs of few texts, given as indices into ``texts``."""
    lengths = np.array(list(map(len, texts)))
    is_match = np.abs(lengths[left] - lengths[right]) <= max_edits
    order = np.flatnonzero(is_match)[np.argsort(max_edits[is_match])]
    widths, start = max_edits[order] + _STRIP_ROWS, 0
    while start < len(order):
        max_width = 3 * widths[start] // 2
        batch = order[start : widths.searchsorted(max_width)][
            : _WORDS_PER_PREFILTER // widths[start] + 1
        ]
        if len(batch) >= _FEWEST_SIEVED:
            is_match[batch] = _prefilter_pairs(
                texts, left[batch], right[batch], max_edits[batch]
            )
        start += len(batch)
    is_match[is_match] = are_within_distance(
        [
            TextPair(texts[left[i]], texts[right[i]], int(max_edits[i]))
            for i in is_match.nonzero()[0]
        ]
    )
    return is_match


def bounded_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two texts in code points, or None if it exceeds ``max_edits``."""
    target_diag = len(right) - len(left)
    if abs(target_diag) > max_edits:
        return None
    left_points = code_points(left, end=-1)
    right_points = code_points(right, end=-2)
    if _edit_distance_lower_bound(left_points[:-1], right_points[:-1]) > max_edits:
        return None
    furthest = np.zeros(1, np.int64)
    diagonals = np.zeros(1, np.int64)
    for edits in range(max_edits + 1):
        _extend_diagonals(left_points, right_points, furthest, diagonals)
        low = diagonals[0] - 1
        high = diagonals[-1] + 1
        remaining = max_edits - edits - 1
        if low < target_diag < high and furthest[target_diag - diagonals[0]] == len(
            left
        ):
            return edits
        padded = np.concatenate([_UNREACHED, furthest, _UNREACHED])
        next_furthest = np.maximum(
            np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2]
        )
        # Keep only diagonals that are inside the matrix and can reach the target with the remaining edits.
        diagonals = np.arange(
            max(low, -len(left), target_diag - remaining),
            min(high, len(right), target_diag + remaining) + 1,
        )
        furthest = np.minimum(
            next_furthest[diagonals - low],
            np.minimum(len(left), len(right) - diagonals),
        )
    return None


def code_points(text: str, end: int) -> np.ndarray:
    """Return the text's code points followed by the sentinel ``end``."""
    return np.append(np.frombuffer(text.encode("utf-32-le"), "<i4"), np.int32(end))


def ngram_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``length`` code points."""
    symbols = points.astype(np.uint64)
    hashes = np.zeros(max(len(points) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= np.uint64(0x100000001B3)
        hashes += symbols[offset : offset + len(hashes)]
    return splitmix64(hashes)


def _most_edits(left: str, right: str, max_edits: int) -> int:
    """Return an upper bound on the edit distance from a greedy alignment.

    After a mismatch, the alignment resyncs at a nearby shared n-gram. It stops once ``max_edits`` is exceeded.
    """
    left_pos = right_pos = edits = 0
    while edits <= max_edits:
        stride = 256
        while stride:
            if (chunk := left[left_pos : left_pos + stride]) and right.startswith(
                chunk, right_pos
            ):
                left_pos = left_pos + len(chunk)
                right_pos = right_pos + len(chunk)
            else:
                stride //= 4
        skipped = 0
        while (
            len(
                ngram := left[
                    left_pos + skipped : left_pos + skipped + _RESYNC_NGRAM_LENGTH
                ]
            )
            == _RESYNC_NGRAM_LENGTH
        ):
            if (
                match_pos := right.find(
                    ngram, right_pos, right_pos + 3 * (skipped + _RESYNC_NGRAM_LENGTH)
                )
            ) >= 0:
                break
            skipped += 2 + skipped // 4
        else:
            break
        min_gap, max_gap = sorted((skipped, match_pos - right_pos))
        left_pos = left_pos + skipped
        right_pos = match_pos
        suffix_length = 0
        while (
            suffix_length < min_gap
            and left[left_pos - suffix_length - 1]
            == right[right_pos - suffix_length - 1]
        ):
            suffix_length += 1
        edits += max_gap - suffix_length
    return edits + max(len(left) - left_pos, len(right) - right_pos)


def _edit_distance_lower_bound(ours: np.ndarray, theirs: np.ndarray) -> int:
    """Return a lower bound from shared n-gram counts, which rejects most unrelated pairs without a search.

    The bound holds because an edit changes only the n-grams that overlap it.
    """
    left, right = (
        np.sort(ngram_hashes(points, _FILTER_NGRAM_LENGTH)) for points in (ours, theirs)
    )
    ngrams, counts = np.unique(left, return_counts=True)
    shared = np.minimum(
        counts, right.searchsorted(ngrams, "right") - right.searchsorted(ngrams)
    ).sum()
    return (max(len(left), len(right)) - shared) // _FILTER_NGRAM_LENGTH


def _sweep(pairs: list[TextPair]) -> list[bool]:
    """Check a batch of pairs against their edit limits using the banded bit-parallel algorithm.

    Each pair occupies a lane of one big integer: one bit per usable diagonal, plus a guard bit for the carry.
    Both texts are padded with the same sentinel, which preserves the distance, so all lanes finish together.
    """
    num_steps = max(len(pair.left) for pair in pairs) + 1
    lanes = []
    target_bits = []
    total_bits = 0
    lane_mask = 0
    vn = 0
    for left, right, max_edits in pairs:
        target_diag = len(right) - len(left)
        band_offset = (max_edits - target_diag) // 2
        lane_bits = (
            (max(max_edits, band_offset + target_diag + num_steps.bit_length()) + 9)
            // 8
            * 8
        )
        left_points, right_points = np.full(num_steps, -1, np.int32), np.full(
            num_steps + lane_bits, -1, np.int32
        )
        left_points[: len(left) + 1] = code_points(left, end=-1)
        (
            right_points[:band_offset],
            right_points[band_offset : band_offset + len(right) + 1],
        ) = -2, code_points(right, end=-1)
        lanes.append(
            (
                left_points[:, None],
                sliding_window_view(right_points, lane_bits)[:num_steps],
            )
        )
        target_bits.append(total_bits + band_offset + target_diag)
        lane_mask |= ((1 << (lane_bits - 1)) - 1) << total_bits
        vn |= ((1 << band_offset) - 1) << total_bits
        total_bits += lane_bits

    vp, target_mask, zero_delta_counts = (
        lane_mask ^ vn,
        sum(1 << bit for bit in target_bits),
        0,
    )
    block_rows = _BITS_PER_BLOCK // total_bits + 1
    for start in range(0, num_steps, block_rows):
        rows = slice(start, start + block_rows)
        for row in np.hstack(
            [
                np.packbits(left_points[rows] == right_points[rows], 1, "little")
                for left_points, right_points in lanes
            ]
        ):
            eq = int.from_bytes(row, "little")
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & lane_mask
            hp = vn | (lane_mask ^ (d0 | vp))
            d0_shifted = (d0 >> 1) & lane_mask
            vp = (d0 & vp) | (lane_mask ^ (d0_shifted | hp))
            vn = d0_shifted & hp
            zero_delta_counts += d0 & target_mask
    counter_mask = (1 << num_steps.bit_length()) - 1
    return [
        abs(len(right) - len(left))
        + num_steps
        - ((zero_delta_counts >> bit) & counter_mask)
        <= max_edits
        for (left, right, max_edits), bit in zip(pairs, target_bits)
    ]


def _prefilter_pairs(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair could be within its edit limit.

    Only the low byte of each code point is compared, which never increases the distance. The band of each DP
    matrix is filled in strips of one machine word. ``pos_deltas`` and ``neg_deltas`` hold the horizontal deltas
    along a strip's bottom row, starting from ``corner_scores``. Both texts are padded equally, as in ``_sweep``.
    """
    text_ids, (left, right) = np.unique([left, right], return_inverse=True)
    lengths = np.array([len(texts[i]) for i in text_ids])
    margin = max_edits.max()
    symbols = np.zeros(
        (len(text_ids), lengths.max() + 2 * (margin + _ROWS_PER_CHECK)), np.uint8
    )
    for row, i in zip(symbols, text_ids):
        row[margin : margin + len(texts[i]) + 1] = code_points(texts[i], end=0)
    windows = sliding_window_view(symbols, margin + _STRIP_ROWS, axis=1)
    target_diag = lengths[right] - lengths[left]
    band_offset = (max_edits - target_diag) // 2
    columns = np.arange(-_STRIP_ROWS, margin + _STRIP_ROWS, dtype=np.int32)[:, None]
    neg_deltas = (columns < band_offset).astype(np.uint64)
    pos_deltas = neg_deltas ^ 1
    corner_scores = band_offset.copy()
    bits = np.uint64(1) << np.arange(_STRIP_ROWS, dtype=np.uint64)
    may_match = np.ones(len(left), bool)
    active = np.arange(len(left))
    rows_done = 0
    while len(active):
        for top in range(
            margin + rows_done, margin + rows_done + _ROWS_PER_CHECK, _STRIP_ROWS
        ):
            masks = np.zeros(256 * len(text_ids), np.uint64)
            mask_indices = (
                256 * np.arange(len(text_ids))[:, None]
                + symbols[:, top : top + _STRIP_ROWS]
            )
            np.add.at(masks, mask_indices.ravel(), np.tile(bits, len(text_ids)))
            _fill_strip(
                masks,
                256 * left[active],
                windows[right[active], top - band_offset[active]].T.copy(),
                pos_deltas,
                neg_deltas,
            )
            corner_scores[active] += _STRIP_ROWS + (
                pos_deltas[:_STRIP_ROWS].sum(axis=0)
                - neg_deltas[:_STRIP_ROWS].sum(axis=0)
            ).view(np.int64)
        rows_done += _ROWS_PER_CHECK
        deltas = pos_deltas[_STRIP_ROWS:].astype(np.int8) - neg_deltas[
            _STRIP_ROWS:
        ].astype(np.int8)
        deltas *= columns[_STRIP_ROWS:] < (band_offset + target_diag)[active].astype(
            np.int32
        )
        may_match[active] = (
            corner_scores[active] + deltas.sum(axis=0, dtype=np.int32)
            <= max_edits[active]
        )
        if not (
            still_active := may_match[active] & (rows_done < lengths[left[active]])
        ).all():
            active = active[still_active]
            pos_deltas = pos_deltas.compress(still_active, axis=1)
            neg_deltas = neg_deltas.compress(still_active, axis=1)
    return may_match


def _fill_strip(
    masks: np.ndarray,
    ours: np.ndarray,
    theirs: np.ndarray,
    pos_deltas: np.ndarray,
    neg_deltas: np.ndarray,
) -> None:
    """Propagate horizontal deltas from the top of a strip to the bottom in place, shifted to the next strip's start."""
    vp = np.full(len(ours), ~np.uint64(0))
    vn = np.zeros(len(ours), np.uint64)
    last_bit = np.array(_STRIP_ROWS - 1, np.uint64)
    for symbol, hp_in, hn_in, hp_out, hn_out in zip(
        theirs,
        pos_deltas[_STRIP_ROWS:],
        neg_deltas[_STRIP_ROWS:],
        pos_deltas,
        neg_deltas,
    ):
        eq = masks.take(ours + symbol) | hn_in
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        np.right_shift(hp, last_bit, out=hp_out)
        np.right_shift(hn, last_bit, out=hn_out)
        hp = hp + hp + hp_in
        vp, vn = (hn + hn + hn_in) | ~(d0 | hp), hp & d0


def _extend_diagonals(
    ours: np.ndarray, theirs: np.ndarray, furthest: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance ``furthest`` in place to each diagonal's next mismatch, in growing strides. Sentinels never match."""
    active = np.flatnonzero(ours[furthest] == theirs[furthest + diagonals])
    stride = 1
    while len(active):
        stride = min(8 * stride, _CELLS_PER_STEP // len(active) + 2)
        positions = furthest[active, None] + np.arange(stride)
        matches = ours.take(positions, mode="clip") == theirs.take(
            positions + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        furthest[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
