"""Encode texts as trigrams of integer token ids, with no limit on vocabulary size.

Frequent tokens get a small id based on their index in the frequent-token list. Every other token is
rare and gets a negative hash of its text, with the token shape stored in the lowest bits.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from funnelhouse.llm.arrays import offsets_to_row_indices, mix_hash64
from funnelhouse.llm.words import TokenizedTexts, byte_classes, split_words

BEGIN, END, FIRST_WORD = 0, 1, 2
FREQUENT_IDS = (1 << 16) - 1
MAX_FREQUENT = FREQUENT_IDS - FIRST_WORD

_TOKEN_BYTES = byte_classes(rb"[A-Za-z\x80-\xFF]", rb"[0-9]", rb"[!-~]", rb"\n")
_SHAPE_PREDICATES = ("utf8_is_lower", "utf8_is_title", "utf8_is_upper", "utf8_is_digit")
SHAPES = len(_SHAPE_PREDICATES) + 1
SHAPE_BITS = 0b111


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into tokens, one per run of letters, digits, punctuation or line breaks."""
    return split_words(texts, _TOKEN_BYTES)


def classify_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Return each token's first matching shape: lower, title or upper case, digits, or other."""
    masks = [
        pc.call_function(f, [tokens]).to_numpy(zero_copy_only=False)
        for f in _SHAPE_PREDICATES
    ]
    return np.select(masks, range(len(masks)), len(masks))


def extract_trigrams(
    texts: pa.Array, frequent: pa.Array
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the trigram columns u, v, w and the number of trigrams per text.

    Each text is padded as `BEGIN BEGIN tokens... END BEGIN`.
    """
    tokens = tokenize(texts)
    vocab_indices = pc.index_in(tokens.distinct, frequent).fill_null(-1).to_numpy()
    rare_tokens = tokens.distinct.filter(vocab_indices < 0)
    rare_bytes = rare_tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, rare_bytes), np.uint64, len(rare_tokens)
    ).view(np.int64)
    ids = vocab_indices.astype(np.int64) + FIRST_WORD
    ids[vocab_indices < 0] = (
        np.iinfo(np.int64).min
        | hashes & ~SHAPE_BITS
        | classify_token_shapes(rare_tokens)
    )

    end_positions = tokens.bounds[1:] + 3 * np.arange(len(texts)) + 2
    padded = np.full(end_positions[-1] + 2, BEGIN, np.int64)
    padded[
        np.arange(len(tokens.codes)) + 3 * offsets_to_row_indices(tokens.bounds) + 2
    ] = ids[tokens.codes]
    padded[end_positions] = END
    is_valid = padded[:-2] != END
    columns = [padded[:-2][is_valid], padded[1:-1][is_valid], padded[2:][is_valid]]
    return columns, np.diff(tokens.bounds) + 2


def hash_ngram(prefix: np.ndarray, *token_columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram.

    `prefix` holds either the first token or the precomputed hash of the leading tokens.
    """
    for tokens in token_columns:
        prefix = mix_hash64(prefix).view(np.int64) + tokens
    return prefix
