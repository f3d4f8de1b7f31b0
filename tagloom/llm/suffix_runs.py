"""Front coding and longest common prefix (LCP) merging for sorted runs of byte strings (Ng and Kakehi, 2008)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_EXHAUSTED = (b"", -1)


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts and searches lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with the first `lengths[i]` of `width` columns set in row `i`."""
    return np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length of each matrix row with the previous row, or 0 for the first row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def front_code(
    rows: np.ndarray, lengths: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Front-code consecutive sorted runs of strings, given as padded rows.

    Returns each string's LCP length with the previous string in its run, and the concatenated remaining bytes.
    """
    lcps = np.minimum(
        common_prefix_lengths(rows), np.minimum(lengths, np.roll(lengths, 1))
    )
    lcps[run_starts] = 0
    return (
        lcps,
        rows[prefix_mask(lengths, rows.shape[1]) & ~prefix_mask(lcps, rows.shape[1])],
    )


def read_run(
    lcps: Iterable[int], lengths: Iterable[int], tails: bytes
) -> Iterator[tuple[bytes, int]]:
    """Decode a front-coded run, yielding each string and its LCP length with the previous string."""
    string, end = b"", 0
    for lcp, length in zip(lcps, lengths, strict=True):
        start, end = end, end + length - lcp
        string = string[:lcp] + tails[start:end]
        yield string, lcp


def merge_runs(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[int, int]]:
    """Merge runs with a loser tree, yielding each string's run index and LCP with its predecessor in sorted order.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Once the winner is emitted,
    its successor is only compared with strings whose LCPs are relative to that same winner. The longer LCP wins without
    a byte comparison; on a tie, the comparison starts after the common prefix.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    losers = [-1] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        heads[run], lcp = next(runs[run], _EXHAUSTED)
        node = run + num_runs
        while node := node >> 1:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run < 0:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                head, other_head = heads[run], heads[other_run]
                end = min(len(head), len(other_head))
                suffix = int.from_bytes(head[lcp:end])
                other_suffix = int.from_bytes(other_head[lcp:end])
                loser_lcps[node] = end - (
                    ((suffix ^ other_suffix).bit_length() + 7) >> 3
                )
                if (
                    other_suffix < suffix
                    or other_suffix == suffix
                    and len(other_head) < len(head)
                ):
                    losers[node], run = run, other_run
        return run, lcp

    # While the tree is being built, each insertion stops at the first empty node. Only the last one passes the root.
    winner, lcp = -1, -1
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield winner, lcp
        winner, lcp = advance(winner)
