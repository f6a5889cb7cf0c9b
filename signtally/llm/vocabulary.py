"""Byte-level BPE vocabularies, loaded from tiktoken and Hugging Face tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


class Vocabulary:
    """The bytes of each token id, and the merges (left id, right id, merged id) in rank order."""

    def __init__(
        self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        merge_ids = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self.merges = np.array(merge_ids, np.int32).reshape(-1, 3)
        keys = _pair_keys(self.merges[:, 0], self.merges[:, 1])
        self._ranks = np.append(keys.argsort(), -1).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_rank_file(path: str | Path) -> Vocabulary:
    """Read a tiktoken file; each line holds a base64 token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merged_tokens = [token for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    return Vocabulary(ranks, [_last_merge(token, ranks) for token in merged_tokens])


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Read a Hugging Face tokenizers file; special tokens are treated as ordinary text."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_supported
        or config.get("normalizer")
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    # The format encodes bytes that are not visible Latin-1 characters as code points from 256 up.
    escaped_bytes = [
        value
        for value in range(256)
        if value == ord(" ") or not chr(value).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    token_bytes = {
        token: token.translate(byte_decoder).encode("latin-1")
        for token in model["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = {token_bytes[token]: token_id for token, token_id in model["vocab"].items()}
    return Vocabulary(
        ids, [(token_bytes[left], token_bytes[right]) for left, right in pairs]
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Recover the pair that merges into ``token`` by applying lower-ranked merges to its bytes."""
    token_rank = ranks[token]
    parts = [token[idx : idx + 1] for idx in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[idx] >= token_rank:
            raise ValueError(f"no merge of earlier tokens gives {token!r}")
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts[0], parts[1]
