"""Compact binary encodings for long arrays that Spark only stores and shuffles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from loadshift.llm.arrays import flatten_bytes


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, downcast to the smallest dtype and byte-shuffled for a better ratio."""
    downcast = numbers.ravel().astype(np.min_scalar_type(numbers.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return zstandard.compress(bytes([downcast.itemsize]) + byte_planes.tobytes(), 1)


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode the output of :func:`pack_numbers` into a flat array."""
    data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
    return (
        np.ascontiguousarray(data[1:].reshape(data[0], -1).T)
        .view(f"u{data[0]}")
        .ravel()
        .astype(np.int64)
    )


def pack_words(words: pa.StringArray) -> bytes:
    """Compress words as space-delimited text. The words must not contain spaces."""
    return zstandard.compress(
        flatten_bytes(pc.binary_join_element_wise(words, "", " "))[0].tobytes(), 3
    )


def unpack_words(packed: pa.BinaryScalar) -> pa.StringArray:
    """Decode the output of :func:`pack_words` into a string array."""
    return (
        pc.split_pattern(pa.array([zstandard.decompress(packed.as_py())]), b" ")
        .values[:-1]
        .view(pa.string())
    )


def pack_tokens(words: pa.StringArray, token_ids: np.ndarray) -> bytes:
    """Dictionary-encode and compress a sequence of indices into ``words``, storing each distinct word once."""
    encoded = pa.array(token_ids).dictionary_encode()
    packed_vocab = pack_words(words.take(encoded.dictionary))
    return (
        len(packed_vocab).to_bytes(4, "little")
        + packed_vocab
        + pack_numbers(encoded.indices.to_numpy())
    )


def unpack_tokens(packed: pa.BinaryScalar) -> tuple[pa.StringArray, np.ndarray]:
    """Decode the output of :func:`pack_tokens` into a vocabulary and each token's index in it."""
    data = packed.as_py()
    vocab_end = 4 + int.from_bytes(data[:4], "little")
    return unpack_words(pa.scalar(data[4:vocab_end])), unpack_numbers(
        pa.scalar(data[vocab_end:])
    )
