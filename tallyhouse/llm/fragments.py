"""Alignment of two tokenizations over a byte range, modelled as a monoid.

Each token is stored as a *code*: twice its id, plus 1 if it comes from the second tokenizer, B. The
tokens between two consecutive boundaries shared by both tokenizations form a *group*. A group is
stored as its A codes followed by its B codes, so a sequence of groups needs no delimiters: a new
group starts wherever an A code follows a B code.
"""

from dataclasses import dataclass, field

import numpy as np

CODE_DTYPE = np.dtype("<i4")


def _empty_codes() -> np.ndarray:
    return np.empty(0, CODE_DTYPE)


def interleave_tokens(
    a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray
) -> np.ndarray:
    """Align two tokenizations of the same bytes into groups, given token ids and end offsets."""
    shared_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    group_indices = shared_ends.searchsorted(np.concatenate([a_ends, b_ends]))
    return np.concatenate([2 * a_ids, 2 * b_ids + 1])[
        np.argsort(group_indices, kind="stable")
    ].astype(CODE_DTYPE)


@dataclass(frozen=True, eq=False)
class Fragment:
    """The tokens that end within a byte range. Fragments of adjacent ranges combine with ``+``.

    ``prefix`` extends to the first shared token boundary and may continue a group from the previous
    range. ``closed`` holds the complete groups after it, and ``suffix`` the start of a group that
    ends in a later range. If there is no shared boundary, all tokens are in ``suffix``.
    ``Fragment()`` is the identity element. A fragment whose tokens do not match its bytes
    (``faithful=False``) is the absorbing element.
    """

    prefix: np.ndarray = field(default_factory=_empty_codes)
    closed: np.ndarray = field(default_factory=_empty_codes)
    suffix: np.ndarray = field(default_factory=_empty_codes)
    faithful: bool = True

    @classmethod
    def cut(
        cls, groups: np.ndarray, token_lengths: np.ndarray, start: int, end: int
    ) -> "Fragment":
        """Build a fragment from the tokens that end in the byte range ``(start, end]``.

        ``groups`` holds complete groups, and ``token_lengths`` each token's length in bytes.
        """
        is_b = (groups & 1).astype(bool)
        b_ends = np.cumsum(token_lengths * is_b)
        a_ends = np.cumsum(token_lengths) - b_ends
        ends = np.where(is_b, b_ends, a_ends)
        in_range = (ends > start) & (ends <= end)
        codes = groups[in_range]
        group_ends = np.flatnonzero((a_ends == b_ends)[in_range]) + 1
        if not len(group_ends):
            return cls(suffix=codes)
        return cls(
            codes[: group_ends[0]],
            codes[group_ends[0] : group_ends[-1]],
            codes[group_ends[-1] :],
        )

    def __add__(self, right: "Fragment") -> "Fragment":
        if not (self.faithful and right.faithful):
            return Fragment(faithful=False)
        if not len(right.prefix):
            return Fragment(
                self.prefix, self.closed, _merge_into_group(self.suffix, right.suffix)
            )
        boundary_group = _merge_into_group(self.suffix, right.prefix)
        if not len(self.prefix):
            return Fragment(boundary_group, right.closed, right.suffix)
        closed = np.concatenate([self.closed, boundary_group, right.closed])
        return Fragment(self.prefix, closed, right.suffix)


def _merge_into_group(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    codes = np.concatenate([left, right])
    return codes[np.argsort(codes & 1, kind="stable")]
