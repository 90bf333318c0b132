"""Front coding for sorted runs of byte strings, and a k-way merge using a longest common prefix (LCP) loser tree.

Based on Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

_PREFIX_PROBE_BYTES = 16


class FrontCodedRun(NamedTuple):
    """Sorted strings, stored as LCP lengths with their predecessors (``shared``) and remaining bytes (``tails``)."""

    shared: list[int]
    tails: list[bytes]


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if one == other:
        return len(one)
    length = min(len(one), len(other))
    if (
        length > _PREFIX_PROBE_BYTES
        and one[:_PREFIX_PROBE_BYTES] != other[:_PREFIX_PROBE_BYTES]
    ):
        length = _PREFIX_PROBE_BYTES
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def front_code(sorted_strings: Sequence[bytes]) -> FrontCodedRun:
    """Encode sorted strings by removing the prefix that each shares with its predecessor."""
    lcps = list(map(common_prefix, [b"", *sorted_strings], sorted_strings))
    return FrontCodedRun(
        lcps, [string[length:] for string, length in zip(sorted_strings, lcps)]
    )


def merge_runs(runs: Sequence[FrontCodedRun]) -> Iterator[tuple[int, int, int]]:
    """Yield (run index, position in run, LCP length with the previous string) for all strings in sorted order.

    Each candidate is kept front-coded against the string it last lost to. Two candidates are compared only
    when that is the same string, so the one with the longer LCP sorts first and no bytes need to be read. If
    the LCPs are equal, the tails are compared and the matched prefix is trimmed from the loser's tail. Matched
    bytes are therefore never compared again, and no string is ever decoded.
    """
    num_runs = len(runs)
    positions = [-1] * num_runs
    lcps = [0] * num_runs
    tails = [b""] * num_runs

    def advance(run: int) -> None:
        position = positions[run] = positions[run] + 1
        if position < len(runs[run].tails):
            lcps[run], tails[run] = (
                runs[run].shared[position],
                runs[run].tails[position],
            )
        else:
            lcps[run], tails[run] = -1, b""

    def compare_heads(one: int, other: int) -> tuple[int, int]:
        if lcps[one] != lcps[other]:
            return (one, other) if lcps[one] > lcps[other] else (other, one)
        tail_lcp = common_prefix(tails[one], tails[other])
        if tails[one][tail_lcp : tail_lcp + 1] > tails[other][tail_lcp : tail_lcp + 1]:
            one, other = other, one
        lcps[other] += tail_lcp
        tails[other] = tails[other][tail_lcp:]
        return one, other

    for run in range(num_runs):
        advance(run)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1] if runs else None
    while runs and lcps[winner] >= 0:
        yield winner, positions[winner], lcps[winner]
        advance(winner)
        node = num_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
