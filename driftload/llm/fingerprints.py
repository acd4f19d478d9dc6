"""Document fingerprints by consistent weighted sampling (weighted MinHash).

Each sample selects one of a document's terms and a quantized level within that term's weight. The
underlying gamma and uniform variates depend only on the term and the sample index, so two
documents' samples match with probability sum(min(weights)) / sum(max(weights)), their generalized
Jaccard similarity (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010).

A fingerprint is binary, four bytes per sample. It depends only on its own row, so no shuffle is
needed and identical texts have identical fingerprints in any table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from driftload.functions.columns import let, struct_of
from driftload.llm.corpus import sanitize_text, use_small_batches
from driftload.llm.hashing import mix_hash64

_SAMPLE_BYTES = 4


@dataclass(frozen=True)
class Sampler:
    """Weighted MinHash sampler. Similarity estimates have standard error <= 0.5 / sqrt(samples).

    Fingerprints are comparable only if they use the same ``samples`` and ``seed``.
    """

    samples: int = 64
    seed: int = 0

    def __post_init__(self):
        if self.samples < 1:
            raise ValueError("samples must be positive")

    def sign(
        self, n_rows: int, row_ids: np.ndarray, terms: pa.Array, weights: np.ndarray
    ) -> pa.Array:
        """Compute ``n_rows`` fingerprints from each term's row index and positive weight.

        Weights of duplicate terms within a row are summed.
        """
        signatures = np.zeros((n_rows, self.samples), ">u4")
        if len(terms):
            encoded = terms.dictionary_encode()
            unique_terms = encoded.dictionary.cast(pa.binary()).to_pylist()
            hashes = np.array(
                [xxh3_64_intdigest(term, self.seed) for term in unique_terms], np.uint64
            )
            row_term_keys, inverse = np.unique(
                row_ids * len(hashes) + encoded.indices, return_inverse=True
            )
            row_ids, term_ids = np.divmod(row_term_keys, len(hashes))
            offsets = np.flatnonzero(np.diff(row_ids, prepend=-1))
            total_weights = np.bincount(inverse, weights)
            signatures[row_ids[offsets]] = self._winners(
                offsets, hashes[term_ids], total_weights
            )
        return pa.array([signature.tobytes() for signature in signatures], pa.binary())

    def _winners(
        self, offsets: np.ndarray, hashes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sample the rows starting at ``offsets``, scoring each distinct (term, weight) once."""
        pair_hashes = mix_hash64(hashes) ^ weights.view(np.uint64)
        _, unique_indices, inverse = np.unique(
            pair_hashes, return_index=True, return_inverse=True
        )
        hashes, log_weights = hashes[unique_indices], np.log(weights[unique_indices])
        min_scores = [
            np.minimum.reduceat(
                _packed_scores(hashes, log_weights, sample_index)[inverse], offsets
            )
            for sample_index in range(self.samples)
        ]
        return np.column_stack(min_scores).astype(np.uint32)


def with_fingerprint(
    docs: DataFrame,
    sampler: Sampler = Sampler(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each text's lowercased words, weighted by term frequency.

    Texts without words, including nulls, get all-zero fingerprints and match only each other.
    """

    @F.arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        is_word = pc.not_equal(words.flatten(), "")
        row_ids = pc.list_parent_indices(words).filter(is_word).to_numpy()
        return sampler.sign(
            len(texts), row_ids, words.flatten().filter(is_word), np.ones(len(row_ids))
        )

    use_small_batches(docs.sparkSession)
    return docs.withColumn(output_col, compute_fingerprints(sanitize_text(text_col)))


def weighted_fingerprint(weights: Column, sampler: Sampler = Sampler()) -> Column:
    """Compute the fingerprint of a map from terms to arbitrary weights, such as TF-IDF.

    Terms whose weight is not finite and positive are ignored. A null map is treated as empty.
    """

    @F.arrow_udf("binary")
    def compute_fingerprints(terms: pa.Array, values: pa.Array) -> pa.Array:
        flat_weights = values.flatten().to_numpy(zero_copy_only=False)
        is_valid = np.isfinite(flat_weights) & (flat_weights > 0)
        row_ids = pc.list_parent_indices(terms).to_numpy()[is_valid]
        return sampler.sign(
            len(terms),
            row_ids,
            terms.flatten().filter(is_valid),
            flat_weights[is_valid],
        )

    weights = weights.cast("map<string,double>")
    return compute_fingerprints(F.map_keys(weights), F.map_values(weights))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples. Null if either input is null."""

    def match_fraction(pair: Column) -> Column:
        def samples_match(start: Column) -> Column:
            size = F.lit(_SAMPLE_BYTES)
            return pair["one"].substr(start, size) == pair["other"].substr(start, size)

        starts = F.sequence(F.lit(1), F.length(pair["one"]), F.lit(_SAMPLE_BYTES))
        return F.array_size(F.filter(starts, samples_match)) / (
            F.length(pair["other"]) / _SAMPLE_BYTES
        )

    return let(struct_of(one=left, other=right), match_fraction)


def _packed_scores(
    hashes: np.ndarray, log_weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Pack each term's score (high 32 bits) and (term, level) hash (low 32 bits) for one sample.

    Positive floats sort in the same order as their bits, so the minimum has the lowest score.
    """
    random_bits = [
        mix_hash64(hashes, 3 * sample_index + stream).view(np.uint32)
        for stream in range(3)
    ]
    u1, u2, u3 = ((bits + 0.5) / 2**32 for bits in random_bits)
    # Both are Gamma(2, 1), generated as the sum of two exponential variates.
    step, scale = (-np.log(uniform[::2] * uniform[1::2]) for uniform in (u1, u2))
    phase = u3[::2]
    level = np.floor(log_weights / step + phase)
    score = (scale * np.exp(step * (phase - level - 1))).astype(np.float32)
    sample_hash = mix_hash64(hashes ^ level.view(np.uint64), -1 - sample_index) >> 32
    return score.view(np.uint32).astype(np.uint64) << 32 | sample_hash
