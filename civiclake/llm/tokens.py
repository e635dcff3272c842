"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civiclake.llm.batches import (
    Lexicon,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    release_arrow_memory,
)

# Bytes of text to encode per chunk. Cached pieces are looked up again for every chunk, so avoid much smaller values.
ENCODING_CHUNK_BYTES = 4 << 20

_REMEMBERED_BYTES = 10 << 20
_PIECES_PER_CALL = 2048

# Latin and Cyrillic letters whose normalisation is context-independent and whose lowercase form is still alphabetic.
_PLAIN_LETTERS = "".join(
    chr(code)
    for code in (*range(0x250), *range(0x400, 0x460))
    if chr(code).lower().isalpha()
)

# Punctuation that is split from the preceding word. Excludes apostrophes and the brackets used in special tokens.
_PUNCTUATION = '.,!?:;"()#$%&*'
_IS_PUNCTUATION = bytes(chr(code) in _PUNCTUATION for code in range(256))

# Synthetic text covering the contexts in which splitting could change a tokenizer's output.
_PROBE_TEXT = "It's a.m., we'll  go.\n\nNo,no...\n  x\n\ty  z \n 12 345,6 e.g.'s (ΟΔΟΣ. é́ 中文 文) a,\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Tokenizers that pre-tokenize into words never merge across word boundaries, so texts are split there and each task
    encodes every distinct piece once. Plain words go directly to the tokenizer's model. Texts are encoded whole if the
    tokenizer fails a compatibility check or `by_piece` is false. The tokenizer definition is serialized with the tasks,
    so executors do not need access to its file.
    """

    def __init__(self, path: str, end_id: int | None = None, by_piece: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        tokenizer = self._load()
        self.vocabulary_size = max(*tokenizer.get_vocab().values(), end_id or 0) + 1
        self._spelling = _build_char_mapping(tokenizer)
        self._by_piece = by_piece and _supports_piecewise_encoding(
            tokenizer, self._spelling
        )
        self._memory = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. The end id, if set, is appended to each text."""
        if self._memory is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._memory = _PieceCache(
                self._load(), self._spelling if self._by_piece else None
            )
        data, text_offsets = flatten_bytes(texts)
        split_points = (
            _find_word_boundaries(data, text_offsets)
            if self._by_piece
            else np.unique(text_offsets)
        )
        token_ids, piece_offsets = self._memory.ids_of(
            to_binary_array(data, split_points)
        )
        offsets = piece_offsets[np.searchsorted(split_points, text_offsets)]
        if self._end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _PieceCache:
    """Caches the token ids of each piece. The cache is cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer, char_mapping: dict[int, str] | None):
        self._tokenizer = tokenizer
        self._spelling = char_mapping
        self._forget()

    def ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.entries.nbytes > _REMEMBERED_BYTES:
            self._forget()
        piece_indices = self._pieces.number(pieces)
        batch_starts = range(
            len(self._ids), len(self._pieces.entries), _PIECES_PER_CALL
        )
        encoded_batches = (
            self._encode(self._pieces.entries.slice(start, _PIECES_PER_CALL))
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        token_bytes, byte_offsets = flatten_bytes(self._ids.take(piece_indices))
        release_arrow_memory()
        return token_bytes.view("<u4"), byte_offsets // 4

    def _forget(self) -> None:
        self._pieces, self._ids = Lexicon(), pa.array([], pa.binary())

    def _encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as bytes."""
        is_plain = np.array(
            pc.match_substring_regex(
                pieces.view(pa.string()), f"^ ?[{_PLAIN_LETTERS}]+$"
            )
        )
        is_plain &= self._spelling is not None
        token_ids, token_counts = [], []
        if is_plain.any():
            words = (
                b"\0".join(pieces.filter(is_plain).to_numpy(zero_copy_only=False))
                .decode()
                .translate(self._spelling)
            )
            for tokens in map(self._tokenizer.model.tokenize, words.split("\0")):
                token_counts.append(len(tokens))
                token_ids += [token.id for token in tokens]
        other_pieces = [
            piece.decode(errors="replace")
            for piece in pieces.filter(~is_plain).to_numpy(zero_copy_only=False)
        ]
        for encoding in self._tokenizer.encode_batch_fast(
            other_pieces, add_special_tokens=False
        ):
            token_counts.append(len(encoding))
            token_ids += encoding.ids
        result_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return to_binary_array(
            np.array(token_ids, "<u4"), sizes_to_offsets(token_counts)
        ).take(result_indices)


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter, and the space before a word, to its normalised and pre-tokenized form."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    return {0: "\0", ord(" "): preprocess(" a")[:-1]} | {
        ord(letter): preprocess(letter) for letter in _PLAIN_LETTERS
    }


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits fall between texts, before a space or line feed that follows a word, and between a letter and a
    `_PUNCTUATION` character. A single line feed is also split from the following word.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_space = prev_bytes > 0x20
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        is_non_space[1:] &= prev_bytes[:-1] != byte
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_line_end = is_non_space & (next_bytes == ord("\n"))
    is_boundary[1:-1] = is_non_space & (next_bytes == ord(" ")) | is_line_end
    is_boundary[1:-1] |= is_letter & np.frombuffer(
        next_bytes.tobytes().translate(_IS_PUNCTUATION), bool
    )
    is_boundary[2:-2] |= is_line_end[:-2] & is_letter[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_piecewise_encoding(
    tokenizer: Tokenizer, char_mapping: dict[int, str]
) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation_cases = (
        f"so{char} so{char}{char}so{char}\nSo\nso" for char in _PUNCTUATION
    )
    probe_text = " ".join(
        [_PROBE_TEXT, _PLAIN_LETTERS, *punctuation_cases, *added_tokens]
    )
    data, offsets = flatten_bytes(pa.array([probe_text]))
    piecewise_ids, _ = _PieceCache(tokenizer, char_mapping).ids_of(
        to_binary_array(data, _find_word_boundaries(data, offsets))
    )
    return (
        piecewise_ids.tolist()
        == tokenizer.encode(probe_text, add_special_tokens=False).ids
    )
