"""A byte-level BPE tokenizer that can repair the boundaries between separately encoded chunks."""

import functools
import json
from array import array
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

# The pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken is faster, but it backtracks and fails on extremely long runs of one character class.
_MAX_FAST_TEXT_LENGTH = 2**15
ID_BYTES = 4


def _build_char_to_byte_map() -> dict[int, int]:
    return dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported = [
        definition["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer["use_regex"],
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in definition["added_tokens"]:
        unsupported += map(token.get, ("lstrip", "rstrip", "single_word"))
        unsupported += map(str.isspace, token["content"])
    if any(unsupported):
        return False
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))


class Tokenizer:
    """Encodes and decodes like the ``tokenizers`` library given the same JSON definition.

    Text is UTF-8, and token ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "Only plain byte-level BPE with ids in merge order is supported."
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = _build_char_to_byte_map()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._specials = set(special_tokens)
        self._fast = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        tokens = [
            self._fast.decode_single_token_bytes(rank)
            for rank in range(self._fast.n_vocab)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        whitespace_last_bytes = {
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        }
        self._ends_word = [token[-1] not in whitespace_last_bytes for token in tokens]
        self._starts_gap = [token[:1].isspace() for token in tokens]

    @functools.cached_property
    def _unhurried(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: bytes) -> bytes:
        """Encode text to token ids. Special token strings are encoded as those tokens."""
        if len(text) > _MAX_FAST_TEXT_LENGTH:
            ids = self._unhurried.encode(text.decode(), add_special_tokens=False).ids
        else:
            ids = self._fast.encode_to_numpy(
                text.decode(), allowed_special=self._specials, disallowed_special=()
            )
        return np.asarray(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """Decode token ids to text, including special tokens. Invalid UTF-8 becomes U+FFFD."""
        tokens = self._tokens.take(np.frombuffer(ids, "<u4"))
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    def _next_word_end(self, ids: array, position: int, step: int) -> int:
        """Scan in direction ``step`` to where whitespace follows a word, or to the text boundary."""
        position += step
        while 0 < position < len(ids):
            if self._starts_gap[ids[position]] and self._ends_word[ids[position - 1]]:
                return position
            position += step
        return min(max(position, 0), len(ids))

    def join(self, chunks: Sequence[bytes]) -> bytes:
        """Merge the token ids of consecutive chunks into the token ids of the full text.

        The tokens around each chunk boundary are re-encoded in a window that grows by one word on
        each side until re-encoding changes nothing. The window stops only at word ends, which no
        token or pre-tokenizer lookahead crosses, so the tokens outside it are already correct.
        """
        input_ids = array("I", b"".join(chunks))
        ids = array("I")
        consumed = 0
        for boundary in accumulate(len(chunk) // ID_BYTES for chunk in chunks[:-1]):
            if boundary <= consumed:
                continue
            ids += input_ids[consumed:boundary]
            start = len(ids)
            consumed = boundary
            converged = False
            while not converged:
                start = self._next_word_end(ids, start, -1)
                end = self._next_word_end(input_ids, consumed, 1)
                window = ids[start:] + input_ids[consumed:end]
                consumed = end
                reencoded = array("I", self.encode(self._fast.decode_bytes(window)))
                ids[start:], converged = reencoded, reencoded == window
        return (ids + input_ids[consumed:]).tobytes()


@functools.lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Build the tokenizer for a JSON definition, cached per process."""
    return Tokenizer(definition)
