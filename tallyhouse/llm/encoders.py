"""Text encoding with a tokenizer from the ``tokenizers`` library."""

import re
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.words import INT_LIST_TYPE, WordCache, Words

_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Letters followed by punctuation. Apostrophes are excluded because tokenizers special-case them.
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN1_LETTERS}]*)([!-&(-/:;?]*)")
_PROBE_TEXT = f"It's  one\ttest,\n\nof 12 words?! ́ CamelCase. {_LATIN1_LETTERS} "


class Encoder:
    """A tokenizer loaded from a file that only needs to exist on the driver.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each run of letters independently.
    Each distinct word is then encoded only once, which produces the same ids many times faster.
    """

    def __init__(self, tokenizer_path: str, by_word: bool = False):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._by_word = by_word
        self._memo = WordCache()
        tokenizer = self._load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        if by_word and not _WordEncoder(tokenizer).is_faithful():
            raise ValueError(
                f"the tokens of {tokenizer_path} depend on white space or on context"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, untruncated and without adding special tokens.

        A null text produces an empty list.
        """
        if self._by_word:
            words = Words.split(texts)
            return words.joined(
                self._memo.lists(words.distinct, self._word_encoder.encode_all)
            )
        return pa.array(
            [_ids(self._tokenizer, text or "") for text in texts.to_pylist()],
            INT_LIST_TYPE,
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _word_encoder(self) -> "_WordEncoder":
        return _WordEncoder(self._tokenizer)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder:
    """Encodes individual words.

    The library spends most of its time tracking offsets through the normaliser and pre-tokenizer.
    For plain words, their output is precomputed per letter and the model is called directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._spelt(letter) for letter in _LATIN1_LETTERS
        }
        self._punctuation = lru_cache(4096)(
            lambda punctuation: _ids(tokenizer, punctuation)
        )

    def encode_all(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            [self.encode(word) for word in words.to_pylist()], INT_LIST_TYPE
        )

    def encode(self, word: str) -> list[int]:
        if plain_match := _PLAIN_WORD_PATTERN.fullmatch(word):
            tokens = self._tokenize(plain_match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._punctuation(plain_match[2])
        return _ids(self._tokenizer, word)

    def is_faithful(self) -> bool:
        """Return whether a probe text encodes as in the library and no added token is missed."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        per_word_ids = [
            id_ for word in _PROBE_TEXT.split() for id_ in self.encode(word)
        ]
        misses_added_tokens = any(map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens))
        return (
            per_word_ids == _ids(self._tokenizer, _PROBE_TEXT)
            and not misses_added_tokens
        )

    def _spelt(self, letter: str) -> str:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normaliser.normalize_str(letter) if normaliser else letter
        if pre_tokenizer is None:
            return letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
