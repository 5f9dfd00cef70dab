"""Byte-level BPE vocabularies, read from rank files or from `tokenizers` files."""

import base64
import json
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

# Pre-tokenization pattern for byte-level BPE. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed into binary columns using this dtype.
ID_TYPE = np.dtype("<u4")

# tiktoken's built-in pre-tokenizer overflows the stack on very long runs of whitespace.
_MAX_SAFE_TEXT_LENGTH = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, which are also merge ranks, and the ids of special tokens that are never split."""

    ranks: dict[bytes, int]
    special: dict[str, int] = field(default_factory=dict)


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a `.tiktoken` or `.json` file from `directory`, which defaults to `$TOKENIZER_DIR`.

    The file only needs to exist on the driver.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.suffix == ".json":
        return _from_tokenizers(json.loads(path.read_bytes()))
    entries = map(bytes.split, path.read_bytes().splitlines())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


class Encoder:
    """Encodes text as packed token ids on executors. Each worker process loads the ranks once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        def build_encoding(pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "vocabulary",
                pat_str=pattern,
                mergeable_ranks=vocabulary.ranks,
                special_tokens=vocabulary.special,
            )

        self._of_texts = spark.sparkContext.broadcast(build_encoding(SPLIT_PATTERN))
        self._of_pieces = spark.sparkContext.broadcast(build_encoding(r"(?s).+"))
        self._special = list(vocabulary.special)

    def __call__(self, text: str) -> bytes:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            encoding, parts = self._of_texts.value, [text]
        else:
            encoding, parts = self._of_pieces.value, self._pre_tokens(text)
        encoded = (
            encoding.encode_to_numpy(part, allowed_special="all") for part in parts
        )
        return b"".join(ids.astype(ID_TYPE).tobytes() for ids in encoded)

    def _pre_tokens(self, text: str) -> list[str]:
        parts = (
            regex.split(r"(\L<names>)", text, names=self._special)
            if self._special
            else [text]
        )
        return [
            piece
            for part in parts
            for piece in (
                [part] if part in self._special else regex.findall(SPLIT_PATTERN, part)
            )
        ]


def _from_tokenizers(config: dict) -> Vocabulary:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or config["normalizer"] or not is_supported:
        raise ValueError(
            "only byte-level BPE without a normaliser or a prefix space can be read"
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in pairs]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            "the ids of this vocabulary do not follow the order of its merges"
        )

    # The format stores printable non-space bytes as is and maps the rest to U+0100 and above.
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = dict(enumerate(remapped, 256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return Vocabulary(ranks, special_tokens)
