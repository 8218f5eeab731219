"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint keeps the ``SIZE`` smallest distinct 64-bit hashes of a text's
five-word shingles. Those of two parts merge into that of the whole, and two
fingerprints tell how alike their texts are, how much of one is contained in
the other, and how many distinct shingles a text has. All functions are column
expressions over built-in functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.spans import evaluated_once

#: Hashes in a fingerprint. The standard error of a likeness is at most 0.5 / sqrt(SIZE).
SIZE = 128
SHINGLE_WORDS = 5


def fingerprint(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Ascending array of the smallest shingle hashes of a text.

    Words are separated by white space and compared in lower case. A text with
    fewer words than a shingle has one shingle, a null or blank text has none.
    """
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    hashes = F.transform(F.split(plain, r"[ \t\n\x0B\f\r]+"), lambda x: F.xxhash64(x))

    def shingles(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - words + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, F.lit(words))))

    found = evaluated_once(hashes, shingles)
    none = F.array().cast("array<bigint>")
    return F.when(plain == "", none).otherwise(F.slice(F.sort_array(F.array_distinct(found)), 1, size))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of two texts, 0 to 1; two texts without words are alike."""

    def share(both: Column) -> Column:
        common = evaluated_once(
            F.struct(F.array_intersect(a, b).alias("shared"), F.element_at(both, -1).alias("last")),
            lambda x: F.size(F.filter(x["shared"], lambda y: y <= x["last"])),
        )
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return evaluated_once(merged(a, b, size), share)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 when ``a`` has none."""
    together = distinct_shingles(merged(a, b, size), size)
    common = resemblance(a, b, size) * together
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")
