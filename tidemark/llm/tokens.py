"""Token ids and counts from a tokenizer file, each distinct piece of text encoded once per worker."""

from __future__ import annotations

import gc
from functools import lru_cache

from tidemark.llm.pretokens import PieceCache


def byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 signs stand for themselves, all other bytes for the signs from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceCache:
    """Encoder of a byte-level BPE tokenizer file; special tokens in a text are ordinary text.

    The pieces come split, so they go straight to the file's merge model.
    """
    from tokenizers import Tokenizer

    model, signs = Tokenizer.from_file(path).model, byte_signs()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        gc.disable()  # many short-lived tokens, none of them in a cycle
        try:
            return [[token.id for token in model.tokenize(piece.decode("latin-1").translate(signs))] for piece in pieces]
        finally:
            gc.enable()

    return PieceCache(encode)
