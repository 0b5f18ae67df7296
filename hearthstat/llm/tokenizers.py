"""Token ids of texts, as a tokenizer file gives them."""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np

# The split pattern of byte-level BPE tokenizers.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def version(path: str) -> str:
    """Digest of the tokenizer file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _plain_byte_level(spec: dict) -> bool:
    """Whether ids depend on the vocabulary and the standard split pattern alone."""
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    return (model.get("type") == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
            and before.get("use_regex", True) and not spec.get("normalizer") and not model.get("dropout")
            and not model.get("ignore_merges") and not model.get("continuing_subword_prefix")
            and not model.get("end_of_word_suffix")
            and not any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in spec["added_tokens"]))


def _library(path: str, special: bool):
    """Encoder of a ``.json`` file by ``tokenizers``."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    model.encode_special_tokens = not special
    return lambda text: np.array(model.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def encoder(path: str, special: bool = True):
    """A function from a text to the array of its ids, without added begin or end tokens.

    Special strings inside a text are read as the file's library reads them by
    default or, without ``special``, as plain text. Byte-level BPE files are run by
    ``tiktoken`` on the vocabulary of the file itself: the ids are the same and
    come several times faster. Runs of about a million blanks, which its split
    pattern can't take, go to ``tokenizers``, as do other ``.json`` files.
    ``.model`` files are run by ``sentencepiece``.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.array(model.encode(text), np.uint32)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _plain_byte_level(spec):
        return _library(path, special)
    import tiktoken

    named = {a["content"]: a["id"] for a in spec["added_tokens"]}
    byte_of = _byte_of_character()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in named}
    model = tiktoken.Encoding(path, pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=named)
    allowed = "all" if special else set()

    def encode(text: str) -> np.ndarray:
        try:
            return model.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:  # the split pattern ran out of stack
            return slow()(text)

    slow = lru_cache(maxsize=1)(lambda: _library(path, special))
    return encode


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for, of a byte-level ``.json`` or a ``.model`` file."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace("\u2581", " ").encode() for i in ids]
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    byte_of = _byte_of_character()
    named = {a["id"]: a["content"].encode() for a in spec["added_tokens"]}
    found = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in named} | named
    return [found.get(i, b"") for i in range(max(found) + 1)]
