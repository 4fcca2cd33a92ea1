"""Tokenize text with a public ``tokenizers`` file, encoding each distinct word only once."""

import json
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from holdfast.llm.ragged import Ragged, lengths_to_offsets, weighted_slices
from holdfast.llm.tasks import Columns, WordCache, map_batches

# Use large blocks because each block is matched against the entire word cache.
TOKENIZER_BLOCK_BYTES = 2**22

_BYTES_PER_CALL = 2**15

# Lookup table of the UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Sample text with word boundaries next to constructs that tokenizers special-case.
_PROBE_TEXT = (
    "It's a  Test,\nof 12 345 cuts.\n\n  Naïve.. (é ?!\nx)   in the end, 'll 語 \n"
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def find_word_boundaries(
    texts: Ragged, added_token_lead_bytes: tuple[int, ...] = ()
) -> np.ndarray:
    """Return byte offsets that no byte-level BPE token spans, including all text boundaries.

    Boundaries fall before a space or newline that precedes a word, and between an ASCII letter and
    a comma or period. The tokenizer extracts added tokens first, so whitespace followed by one of
    ``added_token_lead_bytes`` is not treated as a boundary.
    """
    is_word_start = ~_IS_WHITESPACE_LEAD_BYTE & ~np.isin(
        np.arange(256), added_token_lead_bytes
    )
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[space_indices] = is_word_start[data[space_indices + 1]]
    # The last byte of a text never precedes a word, regardless of how the next text starts.
    is_boundary[texts.offsets - 1] = False
    pre_punct_indices = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    prev_lowercase = data[pre_punct_indices] | 0x20
    is_boundary[pre_punct_indices + 1] = (prev_lowercase >= ord("a")) & (
        prev_lowercase <= ord("z")
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer, so executors do not need access to the tokenizer file."""

    definition: str = field(repr=False)
    end_id: int
    id_type: str

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load a tokenizer that uses ``end_id`` as its end-of-document token.

        ``id_type`` is ``<u2`` if every token id fits in 16 bits, and ``<u4`` otherwise.
        """
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(end_id, *ids, *(token["id"] for token in config["added_tokens"]))
        return cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4")

    @cached_property
    def openers(self) -> tuple[int, ...]:
        """The lead bytes of the tokenizer's added tokens."""
        added_tokens = json.loads(self.definition)["added_tokens"]
        return tuple(
            {byte for token in added_tokens for byte in token["content"].encode()[:1]}
        )

    @cached_property
    def by_word(self) -> bool:
        """Whether splitting at :func:`find_word_boundaries` preserves the probe text's token ids.

        If not, texts are encoded without splitting.
        """
        probe = Ragged.of_bytes(pa.array([_PROBE_TEXT]))
        full_text_ids, per_word_ids = (
            b"".join(_encode_texts(self, texts.to_binary()).to_pylist())
            for texts in (
                probe,
                Ragged(probe.values, find_word_boundaries(probe, self.openers)),
            )
        )
        return full_text_ids == per_word_ids

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text and append ``end_id``, without adding any other special tokens."""
        boundaries = (
            find_word_boundaries(texts, self.openers)
            if self.by_word
            else np.unique(texts.offsets)
        )
        encoded_words, word_indices = _get_word_cache(self).look_up(
            Ragged(texts.values, boundaries).to_binary()
        )
        words_by_text = pa.ListArray.from_arrays(
            boundaries.searchsorted(texts.offsets), encoded_words.take(word_indices)
        )
        concatenated = Ragged.of_bytes(pc.binary_join(words_by_text, b""))
        ids = concatenated.values.view(self.id_type)
        offsets = concatenated.offsets // ids.itemsize
        return Ragged(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


def cast_ids_to_uint32(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Cast the packed ``ids`` column from the encoder's dtype to little-endian uint32."""

    def cast_batch(batch: pa.RecordBatch) -> Columns:
        id_bytes = Ragged.of_bytes(batch["ids"])
        ids = id_bytes.values.view(encoder.id_type)
        uint32_ids = Ragged(
            ids.astype("<u4"), id_bytes.offsets // ids.itemsize
        ).to_binary()
        return [
            uint32_ids if name == "ids" else batch[name] for name in batch.schema.names
        ]

    return map_batches(df, lambda batches: map(cast_batch, batches), df.schema.toDDL())


@lru_cache(maxsize=1)
def _get_word_cache(encoder: Encoder) -> WordCache:
    """Return this Python worker's word cache, which is reused across tasks."""
    return WordCache(partial(_encode_texts, encoder))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(encoder: Encoder, texts: pa.Array) -> pa.Array:
    """Encode each text as packed token ids. Invalid UTF-8 is decoded as replacement characters."""
    tokenizer = _load_tokenizer(encoder.definition)
    id_type = encoder.id_type
    chunks = [pa.array([], pa.large_binary())]
    for row_slice in weighted_slices(Ragged.of_bytes(texts).lengths, _BYTES_PER_CALL):
        strings = [
            text.decode(errors="replace") for text in texts[row_slice].to_numpy(False)
        ]
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        chunks.append(
            Ragged(np.fromiter(chain.from_iterable(ids), id_type), offsets).to_binary()
        )
    return pa.concat_arrays(chunks)
