"""A Bloom filter over a column of hashes, built with Spark and probed with NumPy.

The filter is capped at ``MAX_WORDS`` 64-bit words, so it can always be broadcast. Exceeding its capacity only
increases the false positive rate.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_WORDS = 2**22
# The low bits of a hash select a word; the six-bit fields at these offsets select four bits within that word.
HASH_BIT_OFFSETS = (34, 40, 46, 52)


def broadcast_bloom_filter(rows: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a Bloom filter of the 64-bit hashes in ``hash_col``."""
    n_words = min(1 << rows.count().bit_length(), MAX_WORDS)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
            for offset in HASH_BIT_OFFSETS
        )
    )
    word_index = col(hash_col).bitwiseAND(n_words - 1).alias("place")
    nonzero_words = (
        rows.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    candidate_indices = np.arange(len(hashes))
    probed_words = words[(hashes & (len(words) - 1)).view(np.int64)]
    for offset in HASH_BIT_OFFSETS:
        hits = np.flatnonzero((probed_words >> ((hashes >> offset) & 63)) & 1)
        candidate_indices = candidate_indices[hits]
        probed_words = probed_words[hits]
        hashes = hashes[hits]
    return candidate_indices
