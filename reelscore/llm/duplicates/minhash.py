"""MinHash document fingerprints (Broder, 1997), which estimate the Jaccard index of two sets of shingles.

`classes.duplicate_classes(docs, MinHash())` joins on the LSH bands of these signatures and verifies the candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence, substring, transform

from reelscore.llm.duplicates.shingles import Shingles, Sketch
from reelscore.llm.runtime import per_text
from reelscore.llm.text.blocks import TextBlock
from reelscore.llm.text.hashing import combine

VALUE_TYPE = np.dtype(">u4")


class MinHash(Sketch):
    """Each signature value is the minimum of a different multiply-add-shift hash function over a text's shingles.

    This hash family is strongly universal on 32-bit keys (Dietzfelbinger, 1996).
    """

    def signatures(self, shingles: Shingles) -> np.ndarray:
        multipliers, addends = combine(np.arange(2 * self.n_hashes), self.seed).reshape(
            2, -1
        )
        keys = shingles.hashes >> 32
        permuted, min_hashes = np.empty_like(keys), []
        for multiplier, addend in zip(multipliers, addends, strict=True):
            np.multiply(keys, multiplier, out=permuted)
            permuted += addend
            min_hashes.append(np.minimum.reduceat(permuted, shingles.bounds[:-1]))
        return (np.stack(min_hashes, axis=1) >> 32).astype(np.uint32)

    def elements(self, shingles: Shingles) -> list[np.ndarray]:
        return np.split(shingles.hashes, shingles.bounds[1:-1])

    def fingerprint(self, text: Column | str) -> Column:
        """Return the full text's signature as bytes. Case and whitespace are normalised; null is treated as empty."""
        return per_text(self._fingerprints, "binary", text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two fingerprints, from 0 to 1."""
        size = VALUE_TYPE.itemsize
        positions = sequence(lit(1), lit(size * self.n_hashes), lit(size))

        def count_matches(pair: Column) -> Column:
            return F.size(
                F.filter(
                    positions,
                    lambda i: substring(pair[0], i, size)
                    == substring(pair[1], i, size),
                )
            )

        # Wrap the pair in a single-element array so each fingerprint is evaluated once rather than once per value.
        return transform(array(array(left, right)), count_matches)[0] / self.n_hashes

    def _fingerprints(self, block: TextBlock) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in self.signatures(self.shingles(block)).astype(VALUE_TYPE)
            ]
        )
