"""Batch tokenization with a byte-level BPE tokenizer file.

Token ids match the ``tokenizers`` library without added special tokens, at about a tenth of the cost: texts are split
into segments on pre-token boundaries, and only the distinct segments in a batch are encoded with ``tiktoken``.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from nextread.llm.arrays import (
    SPACE,
    Ragged,
    as_byte_rows,
    expand_counts,
    factorize,
    lengths_to_offsets,
)
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
# The split regex of the ByteLevel pre-tokenizer.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Larger batches have a higher fraction of duplicate segments.
BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer for use in Spark tasks. The vocabulary is broadcast, so each Python worker builds it once."""

    encoding: Broadcast
    token_bytes: np.ndarray
    # Lookup table by byte value: true if a space followed by that byte always starts a new pre-token.
    opens_segment: np.ndarray
    special_tokens: frozenset[str]

    def segment_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark the bytes before which text can be split without changing its tokens, regardless of preceding text."""
        is_start = data == SPACE
        is_start[:-1] &= self.opens_segment.take(data[1:])
        is_start[-1:] = False
        return is_start

    def encode_one(self, text: str) -> np.ndarray:
        return self.encoding.value.encode_to_numpy(
            text, allowed_special=self.special_tokens, disallowed_special=()
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids for each row of UTF-8 bytes."""
        segments, token_ids = self._encode_segments(texts)
        token_counts = token_ids.lengths[segments.values]
        segment_idx, token_idx = expand_counts(token_counts)
        token_idx += token_ids.offsets[segments.values][segment_idx]
        return Ragged(
            token_ids.values[token_idx],
            lengths_to_offsets(token_counts)[segments.offsets],
        )

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the token count for each row of UTF-8 bytes."""
        segments, token_ids = self._encode_segments(texts)
        return Ragged(token_ids.lengths[segments.values], segments.offsets).sums()

    def _encode_segments(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return each text as indices into the distinct segments, and the token ids of each distinct segment."""
        is_boundary = np.append(self.segment_starts(texts.values), True)
        is_boundary[texts.offsets[texts.offsets > 0] - 1] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_ids, distinct_segments = factorize(
            Ragged(texts.values, boundaries).to_bytes()
        )
        data, offsets = as_byte_rows(distinct_segments)
        # Encode the distinct segments in contiguous runs. Only a segment that started a text needs a new run.
        can_concat = self.segment_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        runs = Ragged(
            data, np.unique([0, *offsets[:-1][~can_concat], len(data)])
        ).to_bytes(pa.string())
        token_ids = np.concatenate(
            [np.zeros(0, np.uint32), *map(self.encode_one, runs.to_pylist())]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[token_ids]), offsets
        )
        return Ragged(segment_ids, np.searchsorted(boundaries, texts.offsets)), Ragged(
            token_ids, token_offsets
        )


def load_tokenizer(
    spark: SparkSession, path: str | None = None, *, match_special_tokens: bool = True
) -> ByteBpe:
    """Load a ``tokenizers`` JSON file on the driver, by default from the ``$TOKENIZER_DIR`` directory.

    As in that library, special token strings in the input are encoded as their special ids. If
    ``match_special_tokens`` is false, they are encoded as ordinary text.
    """
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    spec = json.loads(file.read_text(encoding="utf-8"))
    splitter = spec.get("pre_tokenizer") or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not spec.get("normalizer")
    )
    if (
        spec["model"]["type"] != "BPE"
        or not is_plain
        or splitter.get("add_prefix_space")
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    to_latin1 = _byte_alphabet()
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        file.stem,
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
    token_bytes = np.zeros(encoding.n_vocab, np.int32)
    token_bytes[[*ranks.values(), *special.values()]] = [
        *map(len, ranks),
        *(len(name.encode()) for name in special),
    ]
    opens_segment = np.arange(256) > SPACE
    opens_segment[
        [*MULTIBYTE_SPACE_LEAD_BYTES, *(name.encode()[0] for name in special)]
    ] = False
    allowed_special = frozenset(special if match_special_tokens else ())
    return ByteBpe(
        spark.sparkContext.broadcast(encoding),
        token_bytes,
        opens_segment,
        allowed_special,
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the space and non-printable Latin-1 bytes they represent in vocabulary files."""
    escaped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}
