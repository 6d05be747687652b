"""Tests for the music reports using hand-computed cases: ties, nulls and boundary values."""

import re
from datetime import date, timedelta
from functools import partial

import pytest

from tests.support import (
    DAY,
    to_multiset,
    make_df,
    to_epoch_ms,
    get_physical_plan,
    make_play_event,
    song,
)
from tunetill.functions.times import DAY_MS
from tunetill.music import affinity, audience, audits, catalogue, charts, star
from tunetill.session import settings

# DAY is a Monday.
MIDNIGHT = to_epoch_ms("2025-01-06")
NEXT_DAY = DAY + timedelta(1)
NEXT_WEEK = DAY + timedelta(7)


@pytest.fixture
def log(spark):
    return lambda *rows: make_df(spark, rows, "log_data").coalesce(1)


@pytest.fixture
def songs(spark):
    return lambda *rows: make_df(spark, rows, "song_data").coalesce(1)


def on_day(days, **fields):
    return make_play_event(ts=MIDNIGHT + days * DAY_MS, **fields)


def make_session_events(column, *sessions):
    """Build one session per string, with a play per character, in order, stored in `column`."""
    return [
        make_play_event(sessionid=session_id, ts=ts, **{column: value})
        for session_id, values in enumerate(sessions)
        for ts, value in enumerate(values)
    ]


def test_level_history_breaks_timestamp_ties_by_max_level(log):
    levels = [
        (1, "free"),
        (2, "free"),
        (2, "paid"),
        (3, "paid"),
        (4, None),
        (5, "free"),
    ]
    log_df = log(
        *[make_play_event(ts=ts, level=level, page="Home") for ts, level in levels],
        make_play_event(userid=""),
    )
    assert to_multiset(audience.build_level_history(log_df)) == to_multiset(
        [("7", 1, "free", 1, 2), ("7", 2, "paid", 2, 5), ("7", 3, "free", 5, None)]
    )


def test_active_listener_windows_span_exactly_7_and_28_days(log):
    log_df = log(
        on_day(0, userid="1"), on_day(3, userid=""), *map(on_day, [6, 7, 27, 28, 28])
    )
    counts_by_day = {
        0: (1, 1, 1, 1),
        6: (1, 2, 2, 1),
        7: (1, 1, 2, 0),
        27: (1, 1, 2, 0),
        28: (1, 1, 1, 0),
    }
    expected = [
        (DAY + timedelta(days), *counts) for days, counts in counts_by_day.items()
    ]
    assert to_multiset(audience.count_active_listeners(log_df)) == to_multiset(expected)


def test_retention_omits_inactive_weeks_and_starts_weeks_on_monday(log):
    log_df = log(on_day(0), on_day(14), on_day(6, userid="8"), on_day(7, userid="9"))
    assert to_multiset(audience.compute_cohort_retention(log_df)) == to_multiset(
        [(DAY, 0, 2, 2, 1.0), (DAY, 2, 1, 2, 0.5), (NEXT_WEEK, 0, 1, 1, 1.0)]
    )


def test_funnel_steps_require_strictly_increasing_timestamps(log):
    steps = [dict(), dict(page="Plans"), dict(page="Subscribe"), dict(level="paid")]
    offsets_by_user = {
        "a": (0, 1, 2, 3),
        "b": (0, 1, 2, 2),
        "c": (0, 1, 1, 3),
        "d": (0, 0, 2, 3),
    }
    events = [
        make_play_event(userid=user, ts=MIDNIGHT + offset_ms, **step)
        for user, offsets in offsets_by_user.items()
        for offset_ms, step in zip(offsets, steps)
    ]
    assert to_multiset(audience.compute_conversion_funnel(log(*events))) == to_multiset(
        [(DAY, 4, 3, 2, 1)]
    )


def test_peak_concurrency_uses_half_open_intervals_and_spans_midnight(log):
    before_midnight = MIDNIGHT + DAY_MS - 500
    intervals = [
        (MIDNIGHT, 1.0),
        (MIDNIGHT, 1.0),
        (MIDNIGHT + 1000, 0.1),
        (MIDNIGHT + 1999, 5.0),
    ]
    intervals += [
        (before_midnight, 1.0),
        (before_midnight + 1, 1.0),
        (before_midnight, 0.0),
        (before_midnight, 86_400.5),
    ]
    log_df = log(*[make_play_event(ts=ts, length=length) for ts, length in intervals])
    assert to_multiset(audience.compute_daily_peak_concurrency(log_df)) == to_multiset(
        [(DAY, 2, MIDNIGHT + 1999), (NEXT_DAY, 2, MIDNIGHT + DAY_MS)]
    )


def test_cube_distinguishes_null_level_from_rollup(log, songs):
    fact_df = star.build_songplay_fact(
        log(make_play_event(), make_play_event(level=None, userid="")), songs(song())
    )
    cube_df = charts.build_plays_cube(fact_df).filter("rolled_up IN (0, 3, 7)")
    assert to_multiset(cube_df) == to_multiset(
        [(0, "free", 2, 12, 1, 1), (0, None, 2, 12, 1, 0), (7, None, None, None, 2, 1)]
        + [(3, "free", None, None, 1, 1), (3, None, None, None, 1, 0)]
    )


def test_chart_breaks_ties_by_lowest_id_and_keeps_previous_rank_outside_top_n(
    log, songs
):
    play_song_two = partial(on_day, song="Two")
    log_df = log(
        on_day(0),
        play_song_two(6),
        play_song_two(6),
        play_song_two(7),
        play_song_two(8, userid=""),
        on_day(21),
    )
    chart_df = charts.build_weekly_song_chart(
        log_df, songs(song(), song(song_id="S2", title="Two")), places=1
    )
    assert to_multiset(chart_df) == to_multiset(
        [(DAY, 1, "S1", 1, 1, None), (NEXT_WEEK, 1, "S2", 2, 1, 2)]
        + [(DAY + timedelta(21), 1, "S1", 1, 1, None)]
    )


def test_royalties_count_reissues_once_and_share_is_null_without_paid_plays(log, songs):
    log_df = log(
        on_day(0, level="paid"),
        on_day(1, userid=""),
        on_day(2, level="paid", song="Two"),
    )
    songs_df = songs(song(), song(song_id="again"), song(title="Two", artist_id="AR2"))
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert to_multiset(
        charts.build_royalty_statement(log_df.union(log(on_day(26))), songs_df)
    ) == to_multiset(
        [("AR1", january, 2, 1, 1, 401.0, 0.5), ("AR2", january, 1, 1, 1, 200.5, 0.5)]
        + [("AR1", february, 1, 0, 1, 200.5, None)]
    )


def test_grid_cells_round_down_and_invalid_coordinates_map_to_null(log, songs):
    coordinates = [(-0.1, 180.0), (90.5, 1.0), (5.0, None)]
    songs_df = songs(
        *[song(artist_latitude=lat, artist_longitude=lon) for lat, lon in coordinates]
    )
    assert to_multiset(
        charts.aggregate_plays_by_grid_cell(
            log(make_play_event(), make_play_event()), songs_df
        )
    ) == to_multiset([(-5, 180, 1, 1, 1), (None, None, 1, 1, 1)])


def test_related_artists_require_three_shared_sessions_and_break_ties_by_name(log):
    log_df = log(*make_session_events("artist", "abcd", "abcda", "abc", "a"))
    assert to_multiset(affinity.find_related_artists(log_df, count=1)) == to_multiset(
        [("a", 1, "b", 3, 0.75), ("b", 1, "c", 3, 1.0), ("c", 1, "b", 3, 1.0)]
    )


def test_support_counts_only_sessions_with_a_known_song(log, songs):
    log_df = log(*make_session_events("song", "abc", "cbaa", "ab", "d", "x"))
    songs_df = songs(*[song(song_id=title, title=title) for title in "abcd"])
    assert to_multiset(
        affinity.find_frequent_song_sets(log_df, songs_df, min_sessions=2)
    ) == to_multiset(
        [("a", "b", None, 3, 0.75), ("a", "c", None, 2, 0.5), ("b", "c", None, 2, 0.5)]
        + [("a", "b", "c", 2, 0.5)]
    )


def test_song_sets_ignore_null_keys_and_duplicates_but_keep_empty_user_id(log, songs):
    session_keys = [("7", 1), ("8", 1), ("", 1), (None, 1), ("7", None)]
    events = [
        make_play_event(userid=user, sessionid=n, song=title)
        for user, n in session_keys
        for title in "abcx"
    ]
    events += [make_play_event(userid=user, song=None) for user, _ in session_keys]
    events += [
        make_play_event(sessionid=n, song=title) for n in (2, 3, 4) for title in "ad"
    ]
    song_rows = [song(song_id=title, title=title) for title in "abcd"]
    song_rows += [song(song_id=None, title="x"), song(title=None)]
    assert to_multiset(
        affinity.find_frequent_song_sets(
            log(*events * 2), songs(*song_rows * 2), min_sessions=3
        )
    ) == to_multiset(
        [
            *[(*pair, None, 3, 0.5) for pair in ("ab", "ac", "bc", "ad")],
            ("a", "b", "c", 3, 0.5),
        ]
    )


def test_song_triples_reuse_sessions_and_shuffle_pairs_as_numeric_ids(
    spark, log, songs
):
    log_df = log(*make_session_events("song", "abc", "abc")).repartition(2)
    songs_df = songs(*[song(song_id=title, title=title) for title in "abc"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            affinity.find_frequent_song_sets(log_df, songs_df, min_sessions=2)
        )
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput.*", plan))
    assert "id_2#" in exchange_inputs and "low#" not in exchange_inputs
    assert "hashpartitioning(item#" not in plan


def test_listener_similarity_threshold_is_inclusive_and_requires_five_artists(log):
    artists_by_user = {
        "10": "abcdefg",
        "9": "abcdxyz",
        "8": "abcd",
        "7": "abcmnop",
        "": "abcdefg",
    }
    log_df = log(
        *[
            make_play_event(userid=user, artist=name)
            for user, artists in artists_by_user.items()
            for name in artists
        ]
    )
    assert to_multiset(
        affinity.like_minded_listeners(log_df, exhaustive=True)
    ) == to_multiset([("10", "9", 4, 0.4)])


def test_uniqueness_audit_treats_null_and_empty_ids_as_missing_keys(songs):
    song_ids = ["S1", "S1", "S2", "", None, None]
    dimension_df = songs(
        *[song(song_id=song_id, year=year) for year, song_id in enumerate(song_ids)]
    )
    assert to_multiset(
        audits.audit_key_uniqueness(dimension_df, "songs")
    ) == to_multiset([("songs", 6, 3, 2, 1, 2)])


def test_play_is_assigned_first_applicable_match_outcome(log, songs):
    cases = {
        "incomplete": [
            make_play_event(ts=None),
            make_play_event(length=None),
            make_play_event(song=None),
        ],
        "matched": [make_play_event()],
        "other_shard": [make_play_event(song="Two")],
        "length_differs": [make_play_event(length=200.0)],
        "text_differs": [make_play_event(artist=" KIT", length=1.0)],
        "unknown_song": [make_play_event(song="One\t")],
    }
    songs_df = songs(song(), song(shard="B/B/B"), song(title="Two", shard="B/B/B"))
    expected = [
        (DAY, outcome, len(events), len(events) / 8)
        for outcome, events in cases.items()
    ]
    assert to_multiset(
        audits.count_match_outcomes(log(*sum(cases.values(), [])), songs_df)
    ) == to_multiset(expected)


def test_delivery_health_counts_new_events_once_and_next_day_arrivals_as_late(log):
    missing_key_event = make_play_event(ts=None, userid="", file_date=NEXT_WEEK)
    log_df = log(
        make_play_event(),
        make_play_event(),
        make_play_event(file_date=NEXT_DAY),
        missing_key_event,
    )
    assert to_multiset(audits.audit_delivery_health(log_df)) == to_multiset(
        [(DAY, 2, 1, 1, 0, 0, 0, 0), (NEXT_DAY, 1, 0, 1, 1, 1, 0, 0)]
        + [(NEXT_WEEK, 1, 1, 0, 0, None, 1, 1)]
    )


def test_arrival_curve_uses_earliest_delivery_of_each_event(log):
    log_df = log(
        make_play_event(),
        make_play_event(file_date=NEXT_DAY),
        make_play_event(userid="8", file_date=NEXT_WEEK),
    )
    assert to_multiset(audits.compute_arrival_curve(log_df)) == to_multiset(
        [(DAY, 0, 1, 0.5), (DAY, 7, 1, 1.0)]
    )


def test_artist_golden_record_uses_coordinates_of_selected_location(songs):
    artist_variants = [
        ("Kit", "Rome", 1.0),
        ("Kat", "Oslo", None),
        ("", "Oslo", 3.0),
        ("", "Oslo", 2.0),
    ]
    song_rows = [
        song(
            artist_name=name,
            artist_location=location,
            artist_latitude=lat,
            artist_longitude=9.0,
        )
        for name, location, lat in artist_variants
    ]
    incomplete_row = song(artist_id="AR2", artist_name=None, song_id=None)
    result = catalogue.build_artist_golden_records(
        songs(*song_rows, song_rows[0] | dict(shard="B/B/B"), incomplete_row)
    )
    assert to_multiset(result) == to_multiset(
        [("AR1", "Kat", "Oslo", 2.0, 9.0, 1), ("AR2", *[None] * 4, 0)]
    )


def test_tracks_resolve_within_two_seconds_and_break_ties_by_lowest_id(log, songs):
    candidates = [("S2", 100.0), ("S1", 102.0), (None, 101.0)]
    result = catalogue.resolve_tracks(
        log(
            *[
                make_play_event(song=" CAFÉ", length=length)
                for length in (101.0, 98.0, 98.0, 104.5)
            ]
        ),
        songs(
            *[
                song(song_id=song_id, title="café", duration=length)
                for song_id, length in candidates
            ]
        ),
    )
    assert to_multiset(result.drop("artist", "song")) == to_multiset(
        [(101.0, 1, "S1", 102.0), (98.0, 2, "S2", 100.0), (104.5, 1, None, None)]
    )


def test_missing_tracks_are_grouped_by_normalized_title(log, songs):
    log_df = log(
        make_play_event(song="ONE "),
        make_play_event(song="two"),
        *[make_play_event(song="Two", file_date=NEXT_DAY)] * 2,
    )
    assert to_multiset(
        catalogue.find_missing_tracks(log_df, songs(song()))
    ) == to_multiset([("Kit", "Two", 2, 3, DAY)])
