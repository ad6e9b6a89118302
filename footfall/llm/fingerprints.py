"""Document fingerprints using one-permutation MinHash, implemented as native column expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled from non-empty ones by optimal densification
(Shrivastava, 2017). Only a few low bits of each bin are stored, and the similarity estimate is
corrected for chance collisions (Li and König, 2010). Everything is computed per row, with no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import evaluate_once, null_to_empty

# Number of bins probed to fill an empty bin before falling back to ranking all non-empty bins.
_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints of ``bins`` bins of ``bits`` bits each, over lowercased word ``n``-grams.

    With the defaults, a fingerprint is 128 bytes and the similarity estimate has a standard error
    of about 0.03.
    """

    n: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        are_powers_of_two = self.bins.bit_count() == self.bits.bit_count() == 1
        if not (are_powers_of_two and self.bits <= 32 and self.bins * self.bits >= 64):
            raise ValueError(
                "Bins and bits (up to 32) must be powers of two that fill 64 bits."
            )

    def add_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from ``text``. Duplicate rows are preserved."""
        return docs.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a text, packed into an array of 64-bit words.

        A text of fewer than ``n`` words is a single shingle, so null, empty and blank texts all
        have the same fingerprint.
        """
        return evaluate_once(
            evaluate_once(self._minima(self._shingles(text)), self._densify), self._pack
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
            )
            any_bit_set = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return F.bit_count(
                any_bit_set.bitwiseAND(low_bit_mask) if self.bits > 1 else any_bit_set
            )

        xor_words = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        n_mismatches = F.aggregate(
            xor_words, F.lit(0), lambda acc, word: acc + count_mismatches(word)
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    @property
    def _bin_shift(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._bin_shift)

    def _shingles(self, text: Column | str) -> Column:
        """Hash each shingle, clearing the lowest bit so that every hash is even."""
        words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\S+"), 0)

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                shingle = (
                    F.get(word_hashes, start + offset) for offset in range(self.n)
                )
                return F.xxhash64(F.lit(self.n), *shingle).bitwiseAND(-2)

            last_start = F.greatest(F.size(word_hashes) - self.n, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

        return evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
        )

    def _minima(self, shingles: Column) -> Column:
        """Return the minimum hash of each bin in bin order, with null for empty bins."""
        # Add each bin's maximum value as a sentinel. It is odd, and sorts first only in an empty bin.
        bin_ids = range(-self.bins // 2, self.bins // 2)
        sentinels = ", ".join(
            f"{((bin_id + 1) << self._bin_shift) - 1}L" for bin_id in bin_ids
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return ~self._bin(value).eqNullSafe(
                    self._bin(F.get(sorted_hashes, index - 1))
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        sorted_hashes = F.sort_array(F.concat(shingles, F.expr(f"array({sentinels})")))
        minima = evaluate_once(sorted_hashes, take_first_per_bin)
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(1) == 0, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        The sequence depends only on the bin indices, so two texts copy from the same bin whenever
        possible.
        """

        def fill_empty_bins(non_empty: Column) -> Column:
            def fill_bin(bin_min: Column, index: Column) -> Column:
                probes = (F.hash(index, F.lit(attempt)) for attempt in range(_PROBES))
                probed_values = (
                    F.get(minima, probe.bitwiseAND(self.bins - 1)) for probe in probes
                )
                ranked = F.transform(
                    non_empty,
                    lambda value: F.struct(
                        F.hash(index, self._bin(value)), value.alias("of")
                    ),
                )
                return F.coalesce(bin_min, *probed_values, F.array_min(ranked)["of"])

            return F.transform(minima, fill_bin)

        return evaluate_once(
            F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins
        )

    def _pack(self, minima: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bin(word: Column, index: Column) -> Column:
            # Rehash with the bin index so that chance collisions of copied values are independent.
            low_bits = F.xxhash64(F.get(minima, index), index).bitwiseAND(
                2**self.bits - 1
            )
            return F.shiftleft(word, self.bits).bitwiseOR(low_bits)

        def pack_word(first_bin: Column) -> Column:
            bin_indices = F.sequence(first_bin, first_bin + bins_per_word - 1)
            return F.aggregate(bin_indices, F.lit(0).cast("long"), append_bin)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)), pack_word
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
