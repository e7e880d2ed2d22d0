"""Tokenizers whose tokens map to the bytes of a text, so that two tokenizations can be aligned.

Both tokenizer types encode independently on either side of the boundaries found by a
``WordSplitter``. Encoding word by word or chunk by chunk therefore produces the same ids as
encoding the whole text.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.words import INT_LIST_TYPE, lengths_to_offsets

_SPACE_MARKER = "▁"
_PROBE_TEXT = "  It's one\ttest ,\r\n\n of  12 words "

# Appending this protobuf field to a serialised SentencePiece model disables its leading space.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Special cases in the byte-level pre-tokenizer regex: contractions and Unicode whitespace.
_CONTRACTIONS = b"'s 't 're 've 'm 'll 'd".split()
_WHITE_SPACE = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]

_CONTINUATION_BYTES = range(0x80, 0xC0)


class Vocabulary(ABC):
    """Base class for a tokenizer loaded from a file that only needs to exist on the driver."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    @abstractmethod
    def encode(self, words: list[str]) -> pa.ListArray:
        """Encode each word as is, with no prefix space or special token handling."""

    @property
    @abstractmethod
    def surfaces(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    def __getstate__(self) -> dict:
        # The underlying tokenizers lose their settings when pickled, so each worker loads its own.
        return {"_definition": self._definition}


class ByteLevelVocabulary(Vocabulary):
    """A byte-level tokenizer from the ``tokenizers`` library with the default pre-tokenizer regex."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        config = json.loads(self._definition)
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        if (
            any(pre_tokenizer.get(name) != value for name, value in expected.items())
            or config["normalizer"]
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")

    def encode(self, words: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.int32)
        )

    @cached_property
    def surfaces(self) -> pa.Array:
        # Printable Latin-1 bytes map to themselves; the rest to consecutive code points from U+0100.
        printable_bytes = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
        )
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(codepoint_to_byte).encode(
                "latin-1", "replace"
            )
        return pa.array(token_bytes, pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class PieceVocabulary(Vocabulary):
    """A SentencePiece model that prepends a space to each text and preserves all whitespace."""

    def __init__(self, model_file: str):
        super().__init__(model_file)
        model = SentencePieceProcessor(model_proto=self._definition)
        if model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(f"{model_file} does not add one space and keep all others")

    def encode(self, words: list[str]) -> pa.ListArray:
        return pa.array(self._model.encode(words, num_threads=1), INT_LIST_TYPE)

    @cached_property
    def surfaces(self) -> pa.Array:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        is_byte = self._model.is_byte
        token_bytes = (
            (
                bytes.fromhex(piece[3:5])
                if is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )
        return pa.array(token_bytes, pa.binary())

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._definition + _DISABLE_DUMMY_PREFIX
        )


class WordSplitter:
    """Finds byte offsets where text can be split without changing any given tokenizer's output.

    A token cannot span two bytes that are never adjacent in a vocabulary entry. The pre-tokenizer
    regex does not look across such a boundary either, unless it follows whitespace or precedes an
    apostrophe. This splits at spaces and most punctuation, and also within texts that have neither.
    """

    def __init__(self, vocabularies: Iterable[Vocabulary]):
        self._may_cut = np.ones((256, 256), bool)
        for tokens in (
            pa.array(_CONTRACTIONS),
            *(vocabulary.surfaces for vocabulary in vocabularies),
        ):
            data = np.frombuffer(b"".join(tokens.to_pylist()), np.uint8)
            token_indices = np.repeat(
                np.arange(len(tokens)), pc.binary_length(tokens).to_numpy()
            )
            is_same_token = token_indices[:-1] == token_indices[1:]
            self._may_cut[data[:-1][is_same_token], data[1:][is_same_token]] = False
        self._may_cut[:, [ord("'"), *_CONTINUATION_BYTES]] = False
        self._may_end_space = np.zeros((256, 256), bool)
        for *leading_bytes, last_byte in map(str.encode, _WHITE_SPACE):
            self._may_end_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True

    def starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts over all offsets in UTF-8 ``data``, including the end offset."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._may_cut.ravel()[byte_pairs]
        is_start[2:-1] &= ~self._may_end_space.ravel()[byte_pairs[:-1]]
        is_start[1:-1][:1] = False
        return is_start
