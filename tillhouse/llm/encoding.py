"""Encode text into token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# tiktoken's regex engine overflows its stack on a run of about a million whitespace characters.
MAX_WHITESPACE_RUN = 1 << 16
LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{MAX_WHITESPACE_RUN}}}")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
    extra_code_points = count(256)
    byte_to_code_point = [
        byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points)
        for byte in range(256)
    ]
    tokens = [
        *map(chr, byte_to_code_point),
        *("".join(pair).replace(" ", "") for pair in model["merges"]),
    ]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(byte_to_code_point)
    }
    return {
        token.translate(code_point_to_byte).encode("latin-1"): id_
        for token, id_ in zip(tokens, ids)
    }


class Encoder:
    """Encodes text without truncating it or adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids five times as fast. Other tokenizers, and
    texts that contain a special token or a very long whitespace run, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._general = Tokenizer.from_str(tokenizer_json)
        self._general.no_truncation()
        self._general.no_padding()
        self._special = [
            token.content for token in self._general.get_added_tokens_decoder().values()
        ]
        ranks = _merge_ranks(json.loads(tokenizer_json))
        self._fast = ranks and tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        has_long_whitespace = len(
            text
        ) >= MAX_WHITESPACE_RUN and LONG_WHITESPACE_PATTERN.search(text)
        if (
            not self._fast
            or has_long_whitespace
            or any(token in text for token in self._special)
        ):
            return self._general.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


def encode_rows(rows: Iterable[tuple], tokenizer: Broadcast) -> Iterator[tuple]:
    """Replace the text in each row's last column with its token ids. Empty partitions skip loading the tokenizer."""
    encoder = None
    for *columns, text in rows:
        encoder = encoder or Encoder(tokenizer.value)
        yield *columns, encoder.encode(text)
