"""Token ids and token counts of texts as columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from rostersync.llm.vocabularies import ranked_bytes, utf8_values, word_pairs


def token_ids(text: Column, vocabulary: bytes) -> Column:
    """The byte-level token ids of a text, as array<int>; null counts as empty.

    ``vocabulary`` is a rank file's content.  Special tokens' strings are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = ranked_bytes(vocabulary).encode(utf8_values(texts))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))

    return encode(text)


def token_text(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that an array of byte-level token ids stands for; null stays null, an unknown id is an error."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return ranked_bytes(vocabulary).decode_lists(lists)

    return decode(ids)


def token_count(text: Column, vocabulary: bytes) -> Column:
    """How many tokens a tokenizers file gives for a text; null counts as empty.

    No begin or end tokens are added; special tokens' strings inside a text count as one token.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(word_pairs(vocabulary).count(utf8_values(texts)))

    return count(text)
