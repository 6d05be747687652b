"""Activity log helpers for identifying plays and listeners and joining plays to songs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill import schemas
from tunetill.functions.text import is_non_empty
from tunetill.operators.skew import salted_join
from tunetill.sources.archive import read_table

PLAY_PAGE = "NextSong"
SESSION_KEY = ("userid", "sessionid")
TRACK_KEY = ("artist", "song")
# Join keys between songs and plays, mapping song record columns to log columns.
SONG_JOIN_KEYS = {"artist_name": "artist", "title": "song", "duration": "length"}
# Bloom filter size in 64-bit words. Gives a 3% false positive rate with a million tracks.
BITMAP_WORDS = 1 << 19


def read_log(spark: SparkSession, archive: str) -> DataFrame:
    """Read all activity log rows from the archive."""
    return read_table(spark, archive, "log_data")


def read_songs(spark: SparkSession, archive: str) -> DataFrame:
    """Read all song records from the archive."""
    return read_table(spark, archive, "song_data")


def is_play() -> Column:
    """Return whether a log row is a song play. The page name must match exactly."""
    return F.col("page") == PLAY_PAGE


def listener_id() -> Column:
    """Return ``userid``, or null for logged-out users."""
    return F.nullif(F.col("userid"), F.lit(""))


def filter_plays(log: DataFrame, *required_columns: str) -> DataFrame:
    """Return the song plays with no nulls in ``required_columns``."""
    for column in required_columns:
        log = log.filter(F.col(column).isNotNull())
    return log.filter(is_play())


def filter_logged_in_plays(log: DataFrame, *required_columns: str) -> DataFrame:
    """Apply :func:`filter_plays` and keep only plays by logged-in users."""
    return filter_plays(log, *required_columns).filter(is_non_empty(F.col("userid")))


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Remove duplicate events within and across delivery dates."""
    return log.select(*schemas.LOG_SCHEMA.names).distinct()


def join_plays_to_songs(
    plays: DataFrame,
    songs: DataFrame,
    play_columns: Sequence[str],
    song_columns: Sequence[str],
) -> DataFrame:
    """Join plays to all song records that match exactly on artist, title and length.

    Both sides are pruned to the requested columns first, and song records are deduplicated so that
    duplicates do not multiply rows. The join is salted to spread popular songs across tasks.
    """
    join_keys = list(SONG_JOIN_KEYS.values())
    records = (
        songs.withColumnsRenamed(SONG_JOIN_KEYS)
        .select(*join_keys, *song_columns)
        .distinct()
    )
    return salted_join(plays.select(*join_keys, *play_columns), records, join_keys)


def with_may_match(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``may_match``, which is false only where :func:`join_plays_to_songs` would find no match.

    The song keys are hashed into a single-hash Bloom filter that is broadcast, so plays are not
    shuffled. Its size is bounded; a larger catalogue only raises the false positive rate.
    """

    def get_bit_position(keys: Iterable[str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*keys)
        bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
        return word_index, F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index
        )

    word_index, bit_mask = get_bit_position(SONG_JOIN_KEYS)
    bitmap = songs.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = get_bit_position(SONG_JOIN_KEYS.values())
    may_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    joined = plays.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined.select(*plays.columns, may_match.alias("may_match"))
