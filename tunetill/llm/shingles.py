"""Convert text to sets of shingles (word n-grams), each represented by a 64-bit hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.llm.words import null_to_empty

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PROFILE_FIELDS = {"size": pa.int64(), "fingerprint": pa.binary()}


def text_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes for :func:`shingle_set`, treating null as empty."""
    return null_to_empty(text).cast("binary")


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of ``width``-word shingles, lowercasing ASCII letters.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_count = max(len(words) - width + 1, min(len(words), 1))
    shingles = np.zeros(shingle_count, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = (
            shingles * _GOLDEN_GAMMA + word_hashes[offset : offset + shingle_count]
        )
    shingles = np.sort(mix64(shingles))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def shingle_profile(text: Column | str, width: int) -> Column:
    """Return a struct with the ``size`` and 128-bit ``fingerprint`` of each text's shingle set."""

    @F.arrow_udf("size long, fingerprint binary")
    def profile_shingles(texts: pa.Array) -> pa.Array:
        profiles = [
            _compute_profile(shingle_set(text.as_py(), width)) for text in texts
        ]
        return pa.array(profiles, pa.struct(_PROFILE_FIELDS))

    return profile_shingles(text_bytes(text))


def pack_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return (size, fingerprint, shingles) for each ``text``, deduplicated within each partition.

    Map-side deduplication shrinks heavily duplicated input before a shuffle groups identical sets.
    """
    row_type = pa.struct(_PROFILE_FIELDS | {"shingles": pa.binary()})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_profiles = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                if (profile := _compute_profile(shingles)) not in seen_profiles:
                    seen_profiles.add(profile)
                    rows.append((*profile, shingles.tobytes()))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    texts_df = docs.select(text_bytes("text").alias("text"))
    return texts_df.mapInArrow(
        pack_partition, "size long, fingerprint binary, shingles binary"
    )


def unpacked(shingles: pa.BinaryScalar) -> np.ndarray:
    """Deserialise a ``shingles`` value from :func:`pack_shingle_sets` into an array of hashes."""
    return np.frombuffer(shingles.as_py(), np.uint64)


def _compute_profile(shingles: np.ndarray) -> tuple[int, bytes]:
    return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes())
