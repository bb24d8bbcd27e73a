"""Fuzzy hashing with the binary Golay code, which maps words within Hamming distance 2 to a common key.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its 23 single-bit neighbours yields either one or six codewords. Two words within Hamming distance 2
share a neighbour, and therefore a codeword.

See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing", The Computer
Journal 43, 2000.
"""

from functools import cache, reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, lit, shiftright, split, transform

LENGTH, CHECK_BITS, CORRECTED_BITS = 23, 11, 3
NUM_NEARBY_CODEWORDS = 6

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def nearby_codewords(word: Column) -> Column:
    """Return the indices of the codewords that a 23-bit word and its neighbours decode to.

    The array always has six elements, with the word's own codeword first. A codeword's index is its upper 12 bits. The
    code is linear, so the corrections depend only on the syndrome.
    """
    # Pass the lookup table as a string so that it takes a single call to declare. Spark constant-folds it into an array.
    serialized_table = " ".join(
        str(correction)
        for row in corrections()
        for correction in row * (NUM_NEARBY_CODEWORDS // len(row))
    )
    lookup_table = split(lit(serialized_table), " ").cast("array<bigint>")
    parity_masks = (
        sum((syndrome(1 << bit) >> check_bit & 1) << bit for bit in range(LENGTH))
        for check_bit in range(CHECK_BITS)
    )
    syndrome_bits = (
        bit_count(word.bitwiseAND(mask)) % 2 * 2**check_bit
        for check_bit, mask in enumerate(parity_masks)
    )
    word_corrections = F.slice(
        lookup_table,
        reduce(add, syndrome_bits) * NUM_NEARBY_CODEWORDS + 1,
        NUM_NEARBY_CODEWORDS,
    )
    return transform(
        word_corrections,
        lambda correction: shiftright(word, CHECK_BITS).bitwiseXOR(correction),
    )


@cache
def corrections() -> list[list[int]]:
    """Return, per syndrome, the distinct XOR masks on a word's upper bits that decode the word, then its neighbours."""
    error_positions = (
        bits
        for weight in range(CORRECTED_BITS + 1)
        for bits in combinations(range(LENGTH), weight)
    )
    error_by_syndrome = {
        syndrome(error): error
        for error in (sum(1 << bit for bit in bits) for bits in error_positions)
    }
    syndrome_by_flip = {
        flip: syndrome(flip) for flip in (0, *(1 << bit for bit in range(LENGTH)))
    }
    return [
        list(
            dict.fromkeys(
                (flip ^ error_by_syndrome[word_syndrome ^ delta]) >> CHECK_BITS
                for flip, delta in syndrome_by_flip.items()
            )
        )
        for word_syndrome in range(2**CHECK_BITS)
    ]


def syndrome(word: int) -> int:
    """Return the word, as a polynomial, modulo the generator polynomial. The result is zero for codewords."""
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word
