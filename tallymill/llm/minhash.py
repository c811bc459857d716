"""NumPy kernels that compute shingle sets, MinHash LSH bands and odd sketches of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches",
2014) flips one bit of a bitmap for each MinHash sample. Samples shared by two texts cancel out in the XOR of
their bitmaps, so the result encodes only the few samples that differ. For similar texts, a 128-byte sketch is
therefore almost as accurate as the full 2,048-byte MinHash signature.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.texts import (
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    make_struct_array,
)

SKETCH_TYPE = (
    "n_shingles bigint, digest binary, bands array<bigint>, parity array<bigint>"
)

# A candidate pair is dropped only if its estimated similarity is this many standard errors below the threshold.
_MARGIN = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and kernels for near-duplicate detection.

    Two texts are near-duplicates if their sets of shingles (``shingle_words`` consecutive words) have a Jaccard
    similarity of at least ``threshold``. Each of the ``bands`` uses as many rows as possible while keeping the
    false negative probability for a pair exactly at the threshold at or below ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 512
    bands: int = 36
    miss_chance: float = 1e-6
    parity_words: int = 16

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1 and threshold above 0 and at most 1"
            )
        if not self.band_rows():
            raise ValueError("so low a threshold needs more bands")

    def band_rows(self) -> int:
        band_sizes = range(1, self.samples // self.bands + 1)
        valid_sizes = [
            rows
            for rows in band_sizes
            if (1 - self.threshold**rows) ** self.bands <= self.miss_chance
        ]
        return max(valid_sizes, default=0)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.codes]
        word_counts = words.count()
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        offsets = sizes_to_offsets(shingle_counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            words.offsets[:-1] - offsets[:-1], shingle_counts
        )
        text_lengths = np.repeat(word_counts, shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for word_idx in range(self.shingle_words):
            hashes = _splitmix64(
                hashes
                + word_hashes.take(starts + word_idx, mode="clip")
                * (word_idx < text_lengths)
            )

        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = np.diff(offsets_to_segment_ids(offsets), prepend=-1) > 0
        distinct_mask[1:] |= hashes[1:] != hashes[:-1]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(distinct_mask)[offsets],
            hashes[distinct_mask].view(np.int64),
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest, LSH band keys and odd sketch."""
        shingle_sets = self.shingle_sets(texts)
        hashes = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        signatures = self._samples(hashes, offsets)
        banded = signatures[:, : self.bands * self.band_rows()].reshape(
            len(texts), self.bands, -1
        )
        return make_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            bands=_to_list_array(banded.sum(axis=2)),
            parity=_to_list_array(self._folded(signatures)),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity between two matrices of odd sketches."""
        n_bits = 64 * self.parity_words
        hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
        return 1 + n_bits / (4 * self.samples) * np.log(
            np.maximum(1 - 2 * hamming_distance / n_bits, 1 / n_bits)
        )

    def lowest_plausible_estimate(self) -> float:
        return self.threshold - _MARGIN * math.sqrt(
            self.threshold * (1 - self.threshold) / self.samples
        )

    def _samples(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature: the minimum under each permutation, hashed with its permutation ID."""
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64) << np.uint64(32)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty_idx].astype(np.intp)
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        shingles = hashes.astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        min_hashes = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(
            min_hashes, _splitmix64(seeds).astype(np.uint32) | 1
        ):
            row[non_empty_idx] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
        return _splitmix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def _folded(self, signatures: np.ndarray) -> np.ndarray:
        n_bits = 64 * self.parity_words
        bit_indices = (signatures % np.uint64(n_bits)).astype(
            np.int64
        ) + n_bits * np.arange(len(signatures))[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=n_bits * len(signatures)
        )
        return (
            np.packbits(flip_counts % 2 == 1)
            .view(np.uint64)
            .reshape(len(signatures), -1)
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )
