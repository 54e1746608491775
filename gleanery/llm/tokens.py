"""Tokenize documents using a Hugging Face ``tokenizers`` tokenizer file."""

import os
import string
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gleanery.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    split_words,
)

ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 800_000

# A plain word consists of Latin-1 letters followed by optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_SHORT_WORD_BYTES = 32
_ENCODE_BATCH_SIZE = 256
_SEPARATOR = "~"


class Encoder:
    """Encode texts on the executors, appending ``end_id`` to each text and adding no other special tokens.

    The tokenizer file is read on the driver and broadcast. If a probe shows that the tokenizer drops whitespace, is
    case-insensitive and splits letters from punctuation, texts are encoded word by word, with ``Word,`` treated as
    ``word`` plus a comma. Each worker then caches the ids of the first ``REMEMBERED_WORDS`` short words it sees, which
    include the frequent ones, and calls the library only on cache misses. This produces identical ids much faster.
    Other tokenizers receive the full texts. As in the library, a special token that appears literally in a text is
    encoded as that token.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        definition = Path(tokenizer_file).read_text("utf-8")
        cached_tokenizer = _CachedTokenizer(definition)
        self.end_id = end_id
        self.largest_id = max(end_id, *cached_tokenizer.tokenizer.get_vocab().values())
        self.by_words = cached_tokenizer.encodes_by_words()
        # Workers reuse a broadcast value across tasks, so anything a task caches in it is available to later tasks.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text's ids."""
        worker_state = self._shared.value
        if "vocabulary" not in worker_state:
            worker_state["vocabulary"] = _CachedTokenizer(worker_state["definition"])
        tokenizer = worker_state["vocabulary"]
        ids, offsets = (
            tokenizer.word_by_word(texts)
            if self.by_words
            else tokenizer.whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` if it is an absolute path, otherwise resolve it against the ``TOKENIZER_DIR`` directory."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class _CachedTokenizer:
    """A tokenizer with a per-word cache of token ids."""

    def __init__(self, definition: str) -> None:
        # Disable parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._separator = self.whole([_SEPARATOR])[0]

    def encodes_by_words(self) -> bool:
        words = (
            f"{letter}ab{letter}{punct} Te{letter}st{punct}{punct}."
            for letter, punct in zip(_LETTERS, cycle(_PUNCTUATION))
        )
        probe = " It's  12 3,\t«done»\r\n\x0b\x0c-- " + " ".join(words)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            token.split() != [token] or not token.strip(_LETTERS + _PUNCTUATION)
            for token in added_tokens
        ):
            return False
        return np.array_equal(
            self.whole([probe])[0], self.word_by_word(pa.array([probe]))[0]
        )

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _split_into_batches(texts)
        )
        id_lists = [encoding.ids for batch in encoded_batches for encoding in batch]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), ID_DTYPE, offsets[-1]),
            offsets,
        )

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        suffixes = pc.utf8_ltrim(words.vocabulary, _LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)),
            words.vocabulary,
        )
        part_ids = self._recall(
            pa.concat_arrays([stems, pc.if_else(is_plain, suffixes, "")])
        )
        encoded = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], b""
        )
        ids, word_offsets = from_binary_array(encoded.take(words.codes), ID_DTYPE)
        return ids, word_offsets[words.offsets]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding only the words that are not cached."""
        dict_array = words.dictionary_encode()
        indices = pc.index_in(self._words, dict_array.dictionary)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_words = dict_array.dictionary.take(miss_indices)
        new_ids = (
            to_binary_array(*self._as_one_text(batch.to_pylist()))
            for batch in _split_into_batches(new_words)
        )
        ids = pa.concat_arrays([cached_ids, *new_ids])
        if len(self._words) < REMEMBERED_WORDS:
            is_short = pc.less_equal(pc.binary_length(new_words), _SHORT_WORD_BYTES)
            self._words = pa.concat_arrays([self._words, new_words.filter(is_short)])
            self._ids = pa.concat_arrays(
                [self._ids, ids[len(hit_indices) :].filter(is_short)]
            )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                dict_array.indices.to_numpy()
            ]
        )

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one joined text to cut overhead. Fall back to :meth:`whole` if any has the separator's id."""
        ids = self.whole([f" {_SEPARATOR} ".join([*words, ""])])[0]
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(separator_indices) != len(words):
            return self.whole(words)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


def _split_into_batches(items: list | pa.Array) -> list:
    return [
        items[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(items), _ENCODE_BATCH_SIZE)
    ]
