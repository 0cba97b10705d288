"""Published tokenizers as column expressions."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column

from mergemart.llm.batches import as_bytes, as_strings, map_texts

# How byte-level BPE vocabularies in rank files expect a text to be split before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words repeat more often within a larger slice, and each is encoded once per slice.
ENCODING_SLICE_BYTES = 8 << 20
# A run of a million blanks would overflow the stack of the pattern matcher.
_MAX_WORD_BYTES = 1 << 19
# Parts words that are encoded in one call. No word holds it, since a word is cut at such a space.
_WORD_SEPARATOR = "\0~ ~\0"


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file: BPE ranks (``.tiktoken``), a ``tokenizers`` file (``.json``) or SentencePiece (``.model``).

    Its content goes to the executors with the tasks. No special tokens are added, and their spellings in a text
    are ordinary text. Null and empty texts have no tokens. With BPE ranks, no token spans the cuts that are made
    every 512 KiB in a longer word or run of blanks.
    """

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Read a file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
        if path.suffix not in _ENCODER_BUILDERS:
            raise ValueError(
                f"{file_name}: expected one of {', '.join(_ENCODER_BUILDERS)}"
            )
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file's name and a digest of its content, so that a changed vocabulary is another version."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def encode(self, text: Column | str) -> Column:
        """The token ids of each whole text."""
        return map_texts(
            text,
            lambda parts: map(self.encoder(), parts),
            "array<int>",
            ENCODING_SLICE_BYTES,
        )

    def count(self, text: Column | str) -> Column:
        """The number of tokens in each whole text."""

        def compute(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(self.encoder(), parts):
                yield pc.list_value_length(ids).cast(pa.int64())

        return map_texts(text, compute, "long", ENCODING_SLICE_BYTES)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """A function from texts to their ids. It is slow to make, so a task makes it once."""
        return _ENCODER_BUILDERS[Path(self.file_name).suffix](self.content)


def _build_tiktoken_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    parting = max(ranks.values()) + 1
    special = {_WORD_SEPARATOR: parting}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def encode(words: pa.Array) -> pa.ListArray:
        between = pa.scalar(_WORD_SEPARATOR.encode(), words.type)
        [listed] = as_strings(
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), between)
        )
        ids = encoding.encode_to_numpy(
            _WORD_SEPARATOR + listed + _WORD_SEPARATOR, allowed_special="all"
        ).view(np.int32)
        breaks = np.flatnonzero(ids == parting)
        return pa.ListArray.from_arrays(
            (breaks - np.arange(len(breaks))).astype(np.int32), ids[ids != parting]
        )

    return lambda texts: _encode_by_word(texts, encode)


def _build_huggingface_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: _to_list_array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in as_strings(texts)
        ]
    )


def _build_sentencepiece_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: _to_list_array(
        processor.encode(as_strings(texts), num_threads=1)
    )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once. ``SPLIT_PATTERN`` always cuts ahead of a space with visible ASCII beside it."""
    encoded = as_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_bounds = np.cumsum([0, *map(len, encoded)])
    visible = (data > 0x20) & (data < 0x7F)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-2] = (data[1:-1] == 0x20) & (visible[:-2] | visible[2:])
    # A space that ends a text has nothing on its right, whatever the next text starts with.
    cuts[text_bounds[text_bounds > 0] - 1] = False
    cuts[text_bounds] = True
    word_bounds = _split_long_words(data, np.flatnonzero(cuts))
    buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_bounds) - 1, buffers
    ).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_bounds, text_bounds)), ids.values
    )


def _split_long_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    long = np.flatnonzero(np.diff(bounds) > _MAX_WORD_BYTES)
    cuts = np.array(
        [
            cut
            for at in long
            for cut in range(*bounds[at : at + 2], _MAX_WORD_BYTES)[1:]
        ],
        np.int64,
    )
    for _ in range(3):
        # Back to the first byte of a character.
        cuts -= data[cuts] >> 6 == 0b10
    return np.insert(bounds, np.searchsorted(bounds, cuts), cuts)


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
    )


_ENCODER_BUILDERS = {
    ".tiktoken": _build_tiktoken_encoder,
    ".json": _build_huggingface_encoder,
    ".model": _build_sentencepiece_encoder,
}
