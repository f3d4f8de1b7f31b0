"""Use minimizers to select a small set of suffixes that finds all repeated windows of a text (Roberts et al., 2004).

A window's *anchor* is the start of its minimizer: the *seed* (short substring) with the smallest hash. It depends only
on the window's bytes, so identical windows have anchors at the same offset. Adjacent windows usually share an anchor.
"""

import numpy as np

from tagloom.llm.batches import TextBatch, splitmix64

# An anchor's windows span from `behind` bytes before its `position` in the text to `ahead` bytes after it.
ANCHOR_DTYPE = np.dtype(
    [
        ("row", "<i8"),
        ("position", "<i8"),
        ("ahead", "<i8"),
        ("behind", "<i8"),
        ("seed", "<u8"),
    ]
)

# Windows are processed in blocks that fit in the CPU cache; 17 bits index the seeds within a block.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)


def seed_length(window_size: int) -> int:
    """Return a seed length long enough to make chance matches rare, but short enough to give a window many seeds."""
    return max(min(window_size // 3, 32), 1)


def find_anchors(texts: TextBatch, window_size: int) -> np.ndarray:
    """Return `ANCHOR_DTYPE` records that cover every window of `window_size` bytes in every text exactly once."""
    anchor_blocks = [np.zeros(0, ANCHOR_DTYPE)]
    seeds_per_window = window_size - seed_length(window_size) + 1
    splits = np.unique(np.concatenate([texts.bounds, texts.bounds - window_size + 1]))
    for start in range(0, len(texts.data) - window_size + 1, _BLOCK_SIZE):
        hashes = _seed_hashes(
            texts.data[start : start + _BLOCK_SIZE + window_size - 1],
            seed_length(window_size),
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, seeds_per_window):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        is_run_start = np.ones(len(minimizers) + 1, bool)
        is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
        is_run_start[
            splits[slice(*np.searchsorted(splits, [start, start + len(minimizers)]))]
            - start
        ] = True
        run_offsets = np.flatnonzero(is_run_start)
        positions = (minimizers[run_offsets[:-1]] & _POSITION_MASK).astype(np.int64)

        anchors = np.empty(len(positions), ANCHOR_DTYPE)
        anchors["row"] = rows = (
            np.searchsorted(texts.bounds, start + run_offsets[:-1], "right") - 1
        )
        anchors["position"] = start + positions - texts.bounds[rows]
        anchors["ahead"] = run_offsets[1:] - 1 + window_size - positions
        anchors["behind"] = positions - run_offsets[:-1]
        anchors["seed"] = splitmix64(hashes[positions])
        anchor_blocks.append(
            anchors[start + positions + anchors["ahead"] <= texts.bounds[rows + 1]]
        )
    return np.concatenate(anchor_blocks)


def _seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    word_size = 8 if length >= 8 else 1
    hashes = splitmix64(
        np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=1)
    )
    for step in _doubling_steps(word_size, length):
        hashes = (
            hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64))
            + hashes[step:]
        )
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from `width` to `target_width` by combining shifted copies."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
