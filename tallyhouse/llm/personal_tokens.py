"""Build the nodes, features and edges of the PII conditional random field (CRF) from texts.

Every token is classified. Tokens with no capital, digit or at sign can only be ordinary words, so
they are used as context rather than as nodes. Adjacent nodes that might form one name or number are
grouped into a chain, and all nodes in a chain share the context words around it.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm import personal_words
from tallyhouse.llm.personal_patterns import PII_KINDS, Span
from tallyhouse.llm.personal_words import (
    ABBREVIATIONS,
    LINKING_CLASSES,
    NAME_PART_CLASSES,
    WORD_CLASSES,
)
from tallyhouse.llm.skip_chain import FeatureGraph
from tallyhouse.llm.words import WORD_PATTERN, Words, extend_hash, hash_words

# Label 0 is reserved for non-PII text.
LABELS = {kind: label for label, kind in enumerate(PII_KINDS, start=1)}

# Shape-based classes that supplement the lexicon. "edge" pads context beyond a sentence boundary.
_SHAPE_CLASSES = ("edge", "plain", "capital", "affixed", "initial", "digits", "address")
_CLASS_IDS = {
    name: class_id for class_id, name in enumerate((*_SHAPE_CLASSES, *WORD_CLASSES))
}
_WORD_TO_CLASS_ID = {
    word: _CLASS_IDS[name] for name, words in WORD_CLASSES.items() for word in words
}

_AT_SIGN_PATTERN = re.compile(r"@|[(\[]at[)\]]")
_SURNAME_AFFIX_PATTERN = "^(?:{})...|...(?:{})$".format(
    "|".join(personal_words.SURNAME_PREFIXES), "|".join(personal_words.SURNAME_SUFFIXES)
)
# Marker appended to the last token of each line and then treated as punctuation.
_LINE_END = "\x1e"
_OPENING = "\"'([<«“¿¡"
_CLOSING = "\"')]>»”.,;:!?" + _LINE_END
_STRIP_JOINERS = str.maketrans("", "", "'’-")

# Longer runs of nodes are split into several chains, so a batch boundary is always available.
_MAX_CHAIN_NODES = 64
_LEFT_CONTEXT_WORDS = 5


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) if text else 0


def _hash_feature(
    template_id: int, first: np.ndarray, *others: np.ndarray
) -> np.ndarray:
    return reduce(
        extend_hash, others, extend_hash(first.astype(np.uint64), template_id)
    )


def _is_in_classes(classes: np.ndarray, *names: str) -> np.ndarray:
    return np.isin(list(_CLASS_IDS), names)[classes]


def _extract_token_features(token: str) -> tuple[int, int, int]:
    """Return a token's shape hash, key hash and digit count.

    Tokens with the same key are linked by a skip edge. A key hash of 0 means no key.
    """
    stripped = token.lstrip(_OPENING).rstrip(_CLOSING)
    letters = re.search(r"[^\W\d_]+", stripped)
    digits = "".join(filter("0123456789".count, stripped))
    key = letters[0].casefold() if letters and len(letters[0]) > 1 else ""
    if _AT_SIGN_PATTERN.search(stripped):
        shape = f"address {'.' in _AT_SIGN_PATTERN.split(stripped, maxsplit=1)[1]}"
    elif digits:
        key = digits[-4:] if len(digits) >= 4 else ""
        shape = (
            re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "x", stripped))
            if len(stripped) < 64
            else "long"
        )
    else:
        shape = (
            f"word {stripped.translate(_STRIP_JOINERS).isalpha()} {stripped.isupper()}"
        )
    return _hash_text(shape), _hash_text(key), len(digits)


# Used only for short tokens, to bound the cache's memory usage.
_cached_token_features = lru_cache(maxsize=1 << 16)(_extract_token_features)


class CandidateTokens:
    """Candidate PII tokens (nodes) in a batch of texts, indexed consecutively across the texts."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        marked_texts = pc.replace_substring_regex(
            texts, r"([^\s\v])\r?\n", rf"\1{_LINE_END} "
        )
        self._words = words = Words.split(marked_texts)
        is_node, ends_chain = self._classify(
            pa.concat_arrays([words.distinct, pa.array([""])])
        )
        self._place = np.flatnonzero(is_node[words.codes]).astype(np.int32)
        self._first_node = self._place.searchsorted(words.bounds.astype(np.int32))
        self._follows = self._chained(ends_chain)
        self._extents: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self._place)

    def portions(
        self, pattern_labels: np.ndarray, batch_size: int
    ) -> Iterator[FeatureGraph]:
        """Yield the graph in batches of about ``batch_size`` nodes, given each node's pattern label."""
        split_points = {
            i + self._follows[i:].argmin()
            for i in range(batch_size, len(self), batch_size)
        }
        first_mentions = _FirstMentions()
        for start, end in pairwise([0, *sorted(split_points | {len(self)})]):
            yield self._graph(start, end, pattern_labels[start:end], first_mentions)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return the label of an overlapping span for each node, or 0 if there is none."""
        labels = np.zeros(len(self), np.uint8)
        for text_idx, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                starts, ends = self._extents_in(text_idx)
                text_labels = labels[
                    self._first_node[text_idx] : self._first_node[text_idx + 1]
                ]
                first = ends.searchsorted(np.int32(start), "right")
                text_labels[first : starts.searchsorted(np.int32(end))] = LABELS[kind]
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge chained nodes with the same label into spans per text, trimming punctuation."""
        continues_span = self._follows.copy()
        continues_span[1:-1] &= labels[:-1] == labels[1:]
        first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])
        spans = [[] for _ in range(len(self._texts))]
        for first, last, text_idx in zip(
            first_nodes, last_nodes, self._text_of(first_nodes)
        ):
            if not spans[text_idx]:
                text, (starts, ends) = self._texts[text_idx].as_py(), self._extents_in(
                    text_idx
                )
                node_offset = self._first_node[text_idx]
            start = int(starts[first - node_offset])
            end = ends[last - node_offset]
            spans[text_idx].append(
                _trim_span(PII_KINDS[labels[first] - 1], start, text[start:end])
            )
        return spans

    def _classify(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Store each distinct token's class and return masks of nodes and chain-ending tokens."""

        def matches(values: pa.Array, pattern: str) -> np.ndarray:
            return pc.match_substring_regex(values, pattern).to_numpy(False)

        normalised = pc.utf8_lower(pc.utf8_trim(tokens, _OPENING + _CLOSING))
        normalised = pc.replace_substring(
            pc.replace_substring(normalised, "’", "'"), "'s", ""
        )
        self._folded = normalised
        lexicon_idx = (
            pc.index_in(normalised, pa.array(_WORD_TO_CLASS_ID))
            .fill_null(len(_WORD_TO_CLASS_ID))
            .to_numpy()
        )
        self._class = classes = np.array(
            [*_WORD_TO_CLASS_ID.values(), _CLASS_IDS["plain"]], np.uint8
        )[lexicon_idx]
        is_capitalised = matches(tokens, r"^[^\pL]*\p{Lu}")
        classes[~is_capitalised & _is_in_classes(classes, "given", "surname")] = (
            _CLASS_IDS["plain"]
        )
        is_unlisted = is_capitalised & (classes == _CLASS_IDS["plain"])
        classes[is_unlisted] = _CLASS_IDS["capital"] + matches(
            normalised.filter(is_unlisted), _SURNAME_AFFIX_PATTERN
        )
        classes[matches(tokens, r"^(\p{Lu}\.)+$")] = _CLASS_IDS["initial"]
        classes[(classes == _CLASS_IDS["title"]) & matches(tokens, "[,:!]")] = (
            _CLASS_IDS["role"]
        )
        classes[matches(tokens, "[0-9]")] = _CLASS_IDS["digits"]
        classes[matches(tokens, _AT_SIGN_PATTERN.pattern)] = _CLASS_IDS["address"]
        classes[-1] = _CLASS_IDS["edge"]

        is_abbreviation = pc.is_in(normalised, pa.array(ABBREVIATIONS)).to_numpy(False)
        is_abbreviation |= classes == _CLASS_IDS["initial"]
        self._stops = matches(tokens, f"[.!?][\"')”]*{_LINE_END}?$") & ~is_abbreviation
        ends_chain = (
            matches(tokens, f"([.,;:!?{_LINE_END}]|['’]s)[\"')”]*$") & ~is_abbreviation
        )
        return is_capitalised | _is_in_classes(classes, "digits", "address"), ends_chain

    def _chained(self, ends_chain: np.ndarray) -> np.ndarray:
        """Return whether each node continues the previous node's chain, plus a trailing False."""
        codes = self._words.codes[self._place]
        classes = self._class[codes]
        coarse_classes = _coarsen_classes(classes)
        can_continue = _is_in_classes(
            classes, "capital", "affixed", "initial", "digits", *NAME_PART_CLASSES
        )
        continues_chain = np.zeros(len(self) + 1, bool)
        continues_chain[1:-1] = (can_continue & ~ends_chain[codes])[:-1] & (
            coarse_classes[:-1] == coarse_classes[1:]
        )
        continues_chain[1:-1] &= np.diff(self._place) == 1
        continues_chain[self._first_node] = False
        index_in_chain = np.arange(len(continues_chain), dtype=np.int32)
        index_in_chain -= np.maximum.accumulate(index_in_chain * ~continues_chain)
        return index_in_chain % _MAX_CHAIN_NODES > 0

    def _graph(
        self,
        start: int,
        end: int,
        pattern_labels: np.ndarray,
        first_mentions: "_FirstMentions",
    ) -> FeatureGraph:
        positions = self._place[start:end]
        continues_chain = self._follows[start:end]
        codes = self._words.codes[positions]
        text_indices = self._text_of(np.arange(start, end))
        classes = self._class[codes]
        coarse_classes = _coarsen_classes(self._class[codes])
        shapes, keys, digit_counts = self._described(codes)
        # Link each repeat to its first mention: few edges, and at most two hops between mentions.
        keyed_nodes = np.flatnonzero(keys)
        heads = (
            first_mentions.of(
                extend_hash(keys[keyed_nodes], text_indices[keyed_nodes]),
                start + keyed_nodes,
            )
            - start
        )
        skip_edges = np.stack([heads, keyed_nodes])[:, heads != keyed_nodes]
        is_repeated = np.bincount(skip_edges[1], minlength=len(keys))

        first_nodes = np.flatnonzero(~continues_chain)
        chain_ids = np.cumsum(~continues_chain) - 1
        last_nodes = np.flatnonzero(~self._follows[start + 1 : end + 1])
        length_buckets = np.minimum(last_nodes - first_nodes, 4)[chain_ids]
        digit_counts = np.minimum(np.bincount(chain_ids, digit_counts), 16).astype(
            np.uint8
        )[chain_ids]
        left_codes = self._beside(
            positions[first_nodes], text_indices[first_nodes], -1, _LEFT_CONTEXT_WORDS
        )[:, chain_ids]
        right_codes = self._beside(
            positions[last_nodes], text_indices[last_nodes], 1, 2
        )[:, chain_ids]
        left = self._class[left_codes]
        right = self._class[right_codes]
        is_number_cue = _is_in_classes(left, "calling", "phone", "card", "reference")
        nearest_number_cue = np.take_along_axis(
            left * is_number_cue, is_number_cue.argmax(axis=0)[None], 0
        )[0]
        has_phone_length = (digit_counts >= 7) & (digit_counts <= 12)
        is_linking = _is_in_classes(left, *LINKING_CLASSES)
        is_left_cue = _is_in_classes(left, *personal_words.LEFT_CUE_CLASSES)
        is_right_cue = _is_in_classes(
            right, *personal_words.RIGHT_CUE_CLASSES
        ) & ~_is_in_classes(left[0], "article")
        endpoint_classes = (
            classes[first_nodes][chain_ids],
            classes[last_nodes][chain_ids],
        )
        # These count as positive evidence only with a cue class, or many weak signals would add up.
        class_features = np.stack(
            [
                _hash_feature(4, coarse_classes, left[0]),
                _hash_feature(5, coarse_classes, *left[:2]) * is_linking[0],
                _hash_feature(6, coarse_classes, *left[:3])
                * is_linking[0]
                * is_linking[1],
                _hash_feature(7, coarse_classes, right[0]),
                _hash_feature(8, coarse_classes, *right)
                * _is_in_classes(right[0], *LINKING_CLASSES),
                _hash_feature(9, classes),
                _hash_feature(10, *endpoint_classes, length_buckets > 0),
            ]
        )
        is_name = _is_in_classes(
            np.stack([classes, *endpoint_classes]), "given", "surname"
        )
        has_cue = np.vstack(
            [
                np.logical_or.accumulate(is_left_cue[:3]),
                is_right_cue,
                is_name[0],
                is_name[1:].any(0),
            ]
        )
        positive_features = (
            _hash_feature(1, shapes) * (coarse_classes > 0),
            _hash_feature(2, coarse_classes, pattern_labels) * (pattern_labels > 0),
            _hash_feature(3, nearest_number_cue, has_phone_length) * (digit_counts > 0),
            *class_features * has_cue,
        )
        # Represent lexicon words by their class only, to avoid overfitting to individual words.
        negative_features = (
            *extend_hash(class_features, 0) * ~has_cue,
            _hash_feature(11, shapes),
            _hash_feature(12, self._hashed(codes)) * (classes < len(_SHAPE_CLASSES)),
            _hash_feature(13, coarse_classes, self._hashed(left_codes[0]))
            * (left[0] < len(_SHAPE_CLASSES)),
            _hash_feature(
                14, classes[last_nodes][chain_ids], length_buckets, digit_counts
            ),
            _hash_feature(
                15, coarse_classes, is_repeated, continues_chain, left[0] > 0
            ),
        )
        chain_edges = np.flatnonzero(continues_chain) - np.array([[1], [0]])
        text_ids = (
            text_indices[0]
            if len(text_indices) and text_indices[0] == text_indices[-1]
            else text_indices
        )
        return FeatureGraph(
            np.stack(positive_features),
            np.stack(negative_features),
            chain_edges,
            skip_edges,
            text_ids,
        )

    def _text_of(self, nodes: np.ndarray) -> np.ndarray:
        return self._first_node.searchsorted(nodes, "right") - 1

    def _described(self, codes: np.ndarray) -> np.ndarray:
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        tokens = self._words.distinct.take(unique_codes).to_pylist()
        features = [
            (_cached_token_features if len(token) < 64 else _extract_token_features)(
                token
            )
            for token in tokens
        ]
        return np.array(features, np.uint64).reshape(-1, 3)[inverse].T

    def _hashed(self, codes: np.ndarray) -> np.ndarray:
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        return hash_words(self._folded.take(unique_codes))[inverse]

    def _beside(
        self,
        positions: np.ndarray,
        text_indices: np.ndarray,
        step: int,
        window_size: int,
    ) -> np.ndarray:
        """Return context token codes on one side, a row per offset, padded beyond the sentence."""
        codes = self._words.codes
        offsets = self._words.bounds
        rows = []
        in_sentence = np.ones(len(positions), bool)
        for _ in range(window_size):
            in_sentence &= ~self._stops[
                codes.take(positions + min(step, 0), mode="clip")
            ]
            positions = positions + step
            in_sentence &= (positions >= offsets[text_indices]) & (
                positions < offsets[text_indices + 1]
            )
            rows.append(
                np.where(
                    in_sentence,
                    codes.take(positions, mode="clip"),
                    len(self._class) - 1,
                )
            )
        return np.stack(rows)

    def _extents_in(self, text_idx: int) -> np.ndarray:
        """Return the start and end character offsets of the nodes in one text."""
        if text_idx not in self._extents:
            start, end = self._words.bounds[text_idx : text_idx + 2]
            is_node = np.zeros(end - start, bool)
            is_node[
                self._place[self._first_node[text_idx] : self._first_node[text_idx + 1]]
                - start
            ] = True
            node_matches = compress(
                re.finditer(WORD_PATTERN, self._texts[text_idx].as_py() or ""),
                is_node.tobytes(),
            )
            char_offsets = np.fromiter(
                chain.from_iterable(map(re.Match.span, node_matches)), np.int32
            )
            self._extents[text_idx] = char_offsets.reshape(-1, 2).T.copy()
        return self._extents[text_idx]


class _FirstMentions:
    """Track the first node at which each key occurs, across batches."""

    def __init__(self):
        self._subjects = np.empty(0, np.uint64)
        self._nodes = np.empty(0, np.int64)

    def of(self, keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        unique_keys, first_indices = np.unique(keys, return_index=True)
        insert_positions = self._subjects.searchsorted(unique_keys)
        is_new = self._subjects.searchsorted(unique_keys, "right") == insert_positions
        self._subjects = np.insert(
            self._subjects, insert_positions[is_new], unique_keys[is_new]
        )
        self._nodes = np.insert(
            self._nodes, insert_positions[is_new], nodes[first_indices[is_new]]
        )
        return self._nodes[self._subjects.searchsorted(keys)]


def _coarsen_classes(classes: np.ndarray) -> np.ndarray:
    """Keep the "digits" and "address" classes and map all others to 0."""
    return classes * _is_in_classes(classes, "digits", "address")


def _trim_span(kind: str, start: int, span_text: str) -> Span:
    """Strip surrounding punctuation from a span, keeping parentheses that are part of a number."""
    right_trimmed = span_text.rstrip(_CLOSING).removesuffix("'s").removesuffix("’s")
    trimmed = right_trimmed.lstrip(
        _OPENING.replace("(", "") if ")" in right_trimmed else _OPENING
    )
    return Span(
        kind, start + len(right_trimmed) - len(trimmed), start + len(right_trimmed)
    )
