"""Tokenization of text columns with the ``tokenizers`` library."""

import json
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm import arrays
from barloom.llm.pieces import PieceEncoder

_PIECES_PER_STRING = 256


class LibraryTokenizer:
    """A tokenizer that is built lazily from its JSON ``definition`` in the task that uses it."""

    def __init__(self, definition: str):
        self._definition = definition
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        config = json.loads(definition)
        self.largest_id = max(vocabulary.values())
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                map(
                    config["model"].get,
                    ("continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @cached_property
    def encode(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function from texts to token ids and offsets. Encodes each distinct word once if that gives the same ids."""
        if self._is_plain_byte_level:
            return PieceEncoder(self._encode_pieces)
        return lambda texts: self._encode_each(texts.fill_null("").to_pylist())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[str]) -> arrays.Ragged:
        """Encode one text per call, because a task has one core and the library would run a batch on all cores."""
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return arrays.Ragged(ids, arrays.lengths_to_offsets(list(map(len, encoded))))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Concatenate pieces where the pre-tokenizer will re-split them, encode, and map ids to pieces by byte length."""
        split_indices = [
            index
            for index, (previous, piece) in enumerate(pairwise(pieces), 1)
            if index % _PIECES_PER_STRING == 0
            or piece[0] != " "
            or previous[-1].isspace()
        ]
        ids, _ = self._encode_each(
            [
                "".join(pieces[start:stop])
                for start, stop in pairwise([0, *split_indices, len(pieces)])
            ]
        )
        piece_offsets = arrays.lengths_to_offsets(
            arrays.value_lengths(pa.array(pieces))
        )
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), piece_offsets
        )
        return arrays.byte_strings(arrays.to_binary(ids, id_offsets))
