"""Order MinHash (Marçais et al., 2019): locality-sensitive fingerprints for edit distance.

Standard MinHash operates on sets, so it ignores repeated and reordered passages. Here each
k-mer is tagged with its occurrence number. Each coordinate selects the first few tagged k-mers
under a random permutation and hashes them in the order they appear in the text.

The permutations are rotations of a single hash: coordinate ``j`` starts at its own offset on
the hash ring. Each permutation is still uniform, and only one sort per text is needed for all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let
from tillroll.llm.documents import WORD, deduplicate_documents
from tillroll.llm.expressions import null_to_empty

# Each k-mer is packed into a positive long: hash in the high bits, text position in the low bits.
_HASH_BITS, _PLACE_BITS = 33, 30
_POSITION_MASK = (1 << _PLACE_BITS) - 1
_HASH_MASK = ((1 << _HASH_BITS) - 1) << _PLACE_BITS


def fingerprint_documents(docs: DataFrame, **settings: int | str) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, passing ``settings`` to :func:`order_minhash`.

    Fingerprinting needs no shuffle. Edge cases are handled as described in :mod:`tillroll.llm`.
    """
    fingerprint = order_minhash(F.col("text"), **settings)
    return deduplicate_documents(docs).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def order_minhash(
    text: Column, k: int = 2, picks: int = 2, coordinates: int = 64, unit: str = WORD
) -> Column:
    """Return an array of ``coordinates`` integers, each the hash of ``picks`` k-mers in text order.

    A k-mer is ``k`` consecutive matches of the ``unit`` regex (words by default); k-mers at the
    end of a text are shorter. All texts with no match, including null, get the same fingerprint.
    """

    def build_kmers(tokens: Column) -> Column:
        def encode_kmer(pos: Column) -> Column:
            return _pack_entry(
                F.xxhash64(*(F.get(tokens, pos + i) for i in range(k))), pos
            )

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0))), encode_kmer
        )

    def compute_signature(hash_ring: Column) -> Column:
        def compute_coordinate(start: Column) -> Column:
            start_index = _bisect_left(hash_ring, start)
            return let(
                start_index, lambda index: _hash_in_text_order(hash_ring, index, picks)
            )

        starts = [
            (j << _HASH_BITS) // coordinates << _PLACE_BITS for j in range(coordinates)
        ]
        return F.transform(
            F.array(*(F.lit(start).cast("long") for start in starts)),
            compute_coordinate,
        )

    by_kmer = F.sort_array(
        let(F.regexp_extract_all(null_to_empty(text), F.lit(unit), 0), build_kmers)
    )
    return let(F.sort_array(let(by_kmer, _rehash_repeated_kmers)), compute_signature)


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of coordinates on which two fingerprints match, from 0 to 1."""
    matches = F.filter(
        F.zip_with(fingerprint, other, lambda a, b: a == b), lambda equal: equal
    )
    return F.size(matches) / F.size(fingerprint)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per coordinate."""
    hex_values = F.transform(fingerprint, lambda value: F.format_string("%08x", value))
    return F.array_join(hex_values, "")


def _pack_entry(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _rehash_repeated_kmers(by_kmer: Column) -> Column:
    """Rehash each repeat of a k-mer with the number of times it has already occurred."""

    def rehash_if_repeated(entry: Column, index: Column) -> Column:
        kmer_hash = entry.bitwiseAND(_HASH_MASK)
        occurrence = index - _bisect_left(by_kmer, kmer_hash)
        rehashed = _pack_entry(
            F.xxhash64(kmer_hash, occurrence), entry.bitwiseAND(_POSITION_MASK)
        )
        return F.when(F.get(by_kmer, index - 1) >= kmer_hash, rehashed).otherwise(entry)

    return F.transform(by_kmer, rehash_if_repeated)


def _bisect_left(sorted_values: Column, value: Column) -> Column:
    """Binary search a non-empty sorted array for the leftmost insertion point of ``value``."""

    def advance(low: Column, bit: Column) -> Column:
        candidate = low + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            low
        )

    highest_bit = F.log2(F.size(sorted_values) + 0.5).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def _hash_in_text_order(hash_ring: Column, start_index: Column, picks: int) -> Column:
    def repack_by_position(entry: Column) -> Column:
        shifted_position = F.shiftleft(entry.bitwiseAND(_POSITION_MASK), _HASH_BITS)
        return shifted_position.bitwiseOR(F.shiftright(entry, _PLACE_BITS))

    selected = F.array(
        *(hash_ring[(start_index + i) % F.size(hash_ring)] for i in range(picks))
    )
    by_position = F.sort_array(F.transform(selected, repack_by_position))
    return F.hash(
        F.transform(by_position, lambda entry: entry.bitwiseAND((1 << _HASH_BITS) - 1))
    )
