"""Binary quantization of randomly rotated vectors for approximate inner products.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search" (2024).
"""

import math
from typing import NamedTuple, Self

import numpy as np

_MIN_BITS = 128
_CODES_PER_STEP = 4096
# Allows for floating-point error when quantization error is zero, e.g. for a vector at the centre.
_ROUNDING = 1e-9


class QuantizedVectors(NamedTuple):
    """Bit-packed vector signs, stored as one row of 64-bit words and two scalars per vector.

    ``scales`` makes the estimate unbiased, and ``errors`` is its standard error for a unit query.
    """

    words: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


class Quantizer(NamedTuple):
    """A binary quantizer that subtracts ``centre`` from each vector, then applies ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int, min_bits: int = _MIN_BITS) -> Self:
        """Create a quantizer with a random rotation about ``centre``.

        Low-dimensional vectors are rotated in a higher-dimensional space for tighter error bounds.
        """
        num_bits = max(min_bits, 64 * math.ceil(len(centre) / 64))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(centre)))
        )
        return cls(centre, q * np.sign(r.diagonal()))

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of ``vectors``."""
        num_bits = len(self.rotation)
        rotated = (vectors - self.centre) @ self.rotation.T
        squared_norms = np.square(rotated).sum(axis=1)
        projections = np.abs(rotated).sum(axis=1) / math.sqrt(num_bits)
        scales = np.divide(
            squared_norms,
            projections,
            out=np.zeros(len(vectors)),
            where=projections > 0,
        )
        errors = np.sqrt(
            np.maximum(np.square(scales) - squared_norms, 0) / (num_bits - 1)
        )
        errors += _ROUNDING * np.linalg.norm(vectors, axis=1)
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1).view(np.uint64), scales, errors
        )

    def stand_ins(self, codes: QuantizedVectors) -> np.ndarray:
        """Decode each code into a vector whose inner product with any query is the estimate.

        The signs are rotated back and rescaled, so query batches do not need to be rotated.
        """
        basis = (self.rotation / math.sqrt(len(self.rotation))).astype(np.float32)
        chunks = np.array_split(
            codes.words.view(np.uint8), len(codes.words) // _CODES_PER_STEP + 1
        )
        sign_chunks = (
            np.unpackbits(chunk, axis=1) * np.float32(2) - 1 for chunk in chunks
        )
        return (
            np.concatenate([signs @ basis for signs in sign_chunks])
            * codes.scales[:, None]
            + self.centre
        )
