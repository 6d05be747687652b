"""Tests for models and approximations, evaluated on held-out data or against exact results."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    to_multiset,
    make_df,
    to_epoch_ms,
    make_play_event,
    run_sql,
    song,
)
from tunetill.functions.times import DAY_MS, HOUR_MS
from tunetill.landing.profiles import feed_column_profile
from tunetill.learning import churn, forecast, grades, recommendations, segments
from tunetill.music import affinity, sketches
from tunetill.music.events import read_log
from tunetill.registry import load_sql_spec
from tunetill.retail import salesmen
from tunetill.retail.tables import RetailTables, read_retail
from tunetill.schemas import ARCHIVE_TABLES, STRING

LISTENS_SQL = """
    SELECT DISTINCT userid, song_id, artist, ts FROM log_data
    JOIN song_data ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> '' AND song_id IS NOT NULL
"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def fetch_sql_rows(archive: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(archive, sql).to_pylist()]


def generate_community_log(
    num_communities: int = 4, community_size: int = 12
) -> list[dict]:
    """Generate sessions that each play artists from one community plus a shared hub artist."""
    rng, events = random.Random(3), []
    for session_id in range(240):
        community = session_id % num_communities
        session_artists = [
            f"{community}-{i}" for i in rng.sample(range(community_size), 5)
        ] + ["Star"]
        events += [
            make_play_event(sessionid=session_id, ts=ts, artist=artist)
            for ts, artist in enumerate(session_artists)
        ]
    return events


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_archive):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, song_id, _, ts in fetch_sql_rows(large_archive, LISTENS_SQL):
        (train if ts < to_epoch_ms("2025-01-18") else holdout)[user].add(song_id)
    listener_counts = Counter(song_id for songs in train.values() for song_id in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )

    result = to_pandas(recommendations.song_recommendations(spark, large_archive))
    recommended = result.groupby("user_id").song_id.agg(set).to_dict()
    assert recommended.keys() == train.keys()
    assert all(len(recommended[user] - train[user]) == 10 for user in train)

    def recommend_by_popularity(user):
        return set(
            [s for s in popular_songs[: len(train[user]) + 10] if s not in train[user]][
                :10
            ]
        )

    hits = sum(bool(recommended[user] & holdout[user]) for user in train)
    baseline_hits = sum(
        bool(recommend_by_popularity(user) & holdout[user]) for user in train
    )
    assert hits > 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, small_archive):
    listens = [
        row
        for row in fetch_sql_rows(small_archive, LISTENS_SQL)
        if row[3] < to_epoch_ms("2025-01-18")
    ]
    play_counts = Counter((user, song_id) for user, song_id, _, _ in listens)
    artist_by_song = {
        song_id: name
        for _, song_id, name, _ in sorted(listens, key=lambda r: r[2])[::-1]
    }
    listener_counts = Counter()
    artist_popularity = Counter()
    artist_affinity = Counter()
    for (user, song_id), count in play_counts.items():
        listener_counts[song_id] += 1
        artist_popularity[artist_by_song[song_id]] += 1
        artist_affinity[user, artist_by_song[song_id]] += count**0.5

    def score(user, song_id):
        normalized_affinity = (
            artist_affinity[user, artist_by_song[song_id]]
            / artist_popularity[artist_by_song[song_id]]
        )
        return (
            normalized_affinity + recommendations.PRIOR_WEIGHT / len(play_counts)
        ) * listener_counts[song_id]

    result = to_pandas(recommendations.song_recommendations(spark, small_archive))
    for user in {user for user, _ in play_counts}:
        expected_scores = sorted(
            (score(user, s) for s in listener_counts if (user, s) not in play_counts),
            reverse=True,
        )
        recommended = result[result.user_id == user].sort_values("rank")
        assert list(recommended.score) == pytest.approx(expected_scores[:10], rel=1e-5)


def test_recommends_all_candidates_when_few_remain(spark):
    songs = [song(song_id=title, title=title) for title in "abc"]
    titles_by_user = {"all": "abc", "most": "ab", "new": "a", "": "c"}
    events = [
        make_play_event(userid=user, song=title)
        for user, titles in titles_by_user.items()
        for title in titles
    ]
    result = recommendations.recommend_songs(
        make_df(spark, events, "log_data"), make_df(spark, songs, "song_data")
    )
    assert to_multiset(result.drop("score")) == to_multiset(
        [("most", 1, "c"), ("new", 1, "b"), ("new", 2, "c")]
    )


def test_churn_model_meets_auc_threshold(spark, large_archive):
    result = to_pandas(churn.listener_churn_model(spark, large_archive))
    cutoff = to_epoch_ms("2025-01-11")
    labels_sql = f"""
        SELECT userid, NOT bool_or(ts >= {cutoff} AND ts < {cutoff + 21 * DAY_MS}) FROM log_data
        WHERE page = 'NextSong' AND userid <> '' GROUP BY userid HAVING min(ts) < {cutoff}
    """
    assert dict(zip(result.user_id, result.churned)) == dict(
        fetch_sql_rows(large_archive, labels_sql)
    )
    assert result.churn_probability.between(0, 1).all()
    num_churned = result.churned.sum()
    num_retained = (~result.churned).sum()
    mann_whitney_u = (
        result.churn_probability.rank()[result.churned].sum()
        - num_churned * (num_churned + 1) / 2
    )
    assert mann_whitney_u / (num_churned * num_retained) >= 0.8


def test_churn_predictions_ignore_events_at_or_after_cutoff(spark, medium_archive):
    log_df = read_log(spark, medium_archive)
    cutoff = date(2025, 1, 11)
    full_log_predictions = churn.predict_churn(log_df, cutoff)
    pre_cutoff_predictions = churn.predict_churn(
        log_df.where(F.col("ts") < to_epoch_ms("2025-01-11")), cutoff
    )
    assert to_multiset(full_log_predictions.drop("churned")) == to_multiset(
        pre_cutoff_predictions.drop("churned")
    )


@pytest.mark.parametrize("size", ["medium_archive", "large_archive"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, request, size):
    archive = request.getfixturevalue(size)
    plays_sql = """
        SELECT DISTINCT userid, ts, hour(epoch_ms(ts)) AS hour FROM log_data
        WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> ''
    """
    plays = run_sql(archive, plays_sql).to_pandas()
    counts = pd.crosstab(plays.userid, plays.hour).loc[
        lambda table: table.sum(axis=1) >= 10
    ]
    result = to_pandas(segments.listener_segments(spark, archive)).set_index("user_id")
    assert result.n_plays.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = result.segment[counts.index].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance_ratio = (
        squared_distances[np.arange(len(labels)), labels].sum()
        / ((profiles - profiles.mean(0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert unexplained_variance_ratio <= 0.8


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_each_distinct_profile_gets_its_own_segment(spark, profiles):
    hours = [0] * 200 + list(range(profiles))
    events = [
        make_play_event(userid=str(user), ts=hour * HOUR_MS + offset_ms)
        for user, hour in enumerate(hours)
        for offset_ms in range(10)
    ]
    result = to_pandas(segments.segment_listeners(make_df(spark, events, "log_data")))
    assert result.segment.nunique() == profiles


@pytest.mark.parametrize("size", ["medium_archive", "large_archive"])
def test_grade_model_beats_majority_class_baseline(spark, request, size):
    result = to_pandas(
        grades.customer_grade_model(spark, request.getfixturevalue(size))
    )
    labeled = result.dropna(subset="known_grade")
    assert result.customer_id.is_unique
    assert set(result.predicted_grade) <= set(labeled.known_grade)
    accuracy = (labeled.known_grade == labeled.predicted_grade).mean()
    assert accuracy >= labeled.known_grade.value_counts(normalize=True).max() + 0.15


def test_grade_prediction_has_no_target_leakage(spark, small_archive):
    tables = read_retail(spark, small_archive)
    before = grades.predict_grades(tables).orderBy("customer_id").first()
    is_changed = F.col("customer_id") == before.customer_id
    relabeled_df = tables.customers.withColumn(
        "grade", F.when(is_changed, 999).otherwise(F.col("grade"))
    )
    after = grades.predict_grades(
        RetailTables(relabeled_df, tables.salesmen, tables.orders)
    )
    assert after.where(is_changed).first() == (
        before.customer_id,
        999,
        before.predicted_grade,
    )


@pytest.mark.parametrize("graded, expected", [(19, None), (20, 100)])
def test_grade_prediction_requires_twenty_labeled_examples(spark, graded, expected):
    customers = [
        dict(customer_id=n, grade=100 if n < graded else None) for n in range(25)
    ]
    orders = [
        dict(customer_id=n, purch_amt=float(n - 3), file_date=DAY) for n in range(25)
    ]
    tables = RetailTables(
        make_df(spark, customers, "customer_lo"),
        None,
        make_df(spark, orders, "retail_orders"),
    )
    assert to_multiset(grades.predict_grades(tables).select("predicted_grade")) == {
        (expected,): 25
    }


def test_grade_model_predicts_rarest_of_many_classes(spark):
    labels = [n % 55 for n in range(1650)] + [999] * 15
    customers = [dict(customer_id=n, grade=grade) for n, grade in enumerate(labels)]
    orders = [
        row | dict(purch_amt=1e6 if row["grade"] == 999 else 5.0) for row in customers
    ]
    tables = RetailTables(
        make_df(spark, customers, "customer_lo"),
        None,
        make_df(spark, orders, "retail_orders"),
    )
    rare_class_df = grades.predict_grades(tables).where("known_grade = 999")
    assert to_multiset(rare_class_df.select("predicted_grade")) == {(999,): 15}


def test_forecast_learns_from_orders_older_than_a_year(spark):
    orders = [
        dict(
            salesman_id=1,
            order_date=DAY - timedelta(weeks=n),
            purch_amt=1.0 if n < 53 else 8.0,
        )
        for n in range(1, 120)
    ]
    salesmen_df = make_df(spark, [(1, "Sam", "Rome", None)], "salesman_lo")
    tables = RetailTables(None, salesmen_df, make_df(spark, orders, "retail_orders"))
    assert forecast.forecast_city_sales(tables, DAY, days=1).first().forecast == 8


def test_forecast_beats_city_mean_baseline(spark, large_archive):
    start = date(2025, 1, 4)
    daily_sales = to_pandas(
        salesmen.compute_daily_city_sales(read_retail(spark, large_archive))
    )
    history = daily_sales[daily_sales.day < start].groupby("city")
    city_means = history.amount.sum().astype(float) / history.day.min().map(
        lambda first_day: (start - first_day).days
    )

    result = to_pandas(forecast.city_sales_forecast(spark, large_archive))
    assert result.groupby("city").day.nunique().to_dict() == dict.fromkeys(
        city_means.index, 28
    )
    sales_by_city_day = dict(
        zip(zip(daily_sales.city, daily_sales.day), daily_sales.amount)
    )
    assert all(
        row.actual == sales_by_city_day.get((row.city, row.day), 0)
        for row in result.itertuples()
    )
    actual = result.actual.astype(float)
    relative_mae = (actual - result.forecast).abs().sum() / (
        actual - result.city.map(city_means)
    ).abs().sum()
    assert relative_mae <= 0.9


def test_forecast_has_no_lookahead_and_covers_new_and_dormant_cities(spark):
    salesman_rows = [
        (1, "Sam", "New", None),
        (2, "Tai", "Dormant", None),
        (3, "Uma", "Future", None),
    ]
    sales = [(1, -1, 10.0), (1, 0, 999.0), (2, -900, 5.0), (3, 1, 7.0)]
    orders = [
        dict(
            salesman_id=salesman_id,
            order_date=DAY + timedelta(days),
            purch_amt=amount,
            file_date=DAY,
        )
        for salesman_id, days, amount in sales
    ]
    tables = RetailTables(
        None,
        make_df(spark, salesman_rows, "salesman_lo"),
        make_df(spark, orders, "retail_orders"),
    )
    result = forecast.forecast_city_sales(tables, DAY, days=1)
    assert to_multiset(result) == to_multiset(
        [("New", DAY, 999, 10.0), ("Dormant", DAY, 0, 0.0)]
    )


def test_planted_communities_are_detected_despite_hub_artist(spark):
    log_df = make_df(
        spark,
        [*generate_community_log(), make_play_event(sessionid=999, artist="Alone")],
        "log_data",
    )
    communities = (
        to_pandas(affinity.detect_artist_communities(log_df))
        .groupby("community")
        .artist.agg(set)
    )
    expected = [{f"{community}-{i}" for i in range(12)} for community in range(4)]
    assert sorted(sorted(members - {"Star"}) for members in communities) == [
        *map(sorted, expected),
        ["Alone"],
    ]


def test_single_shared_session_links_artists_into_one_community(spark):
    log_df = make_df(
        spark, [make_play_event(artist=f"A{i}") for i in range(15)], "log_data"
    )
    assert to_multiset(affinity.detect_artist_communities(log_df).drop("artist")) == {
        ("A0", 15): 15
    }


def test_artist_communities_meet_modularity_threshold(spark, large_archive):
    result = to_pandas(affinity.artist_communities(spark, large_archive))
    assert (
        result.groupby("community").artist.transform("size") == result.community_size
    ).all()
    cooccurrence_sql = """
        WITH heard AS (
            SELECT DISTINCT userid, sessionid, artist FROM log_data WHERE page = 'NextSong'
        )
        SELECT a.artist AS one, b.artist AS other, count(*) AS weight
        FROM heard a JOIN heard b USING (userid, sessionid) WHERE one <> other GROUP BY ALL
    """
    edges = run_sql(large_archive, cooccurrence_sql).to_pandas()
    community_by_artist = dict(zip(result.artist, result.community))
    normalized_weights = edges.weight / edges.weight.sum()
    source_community = edges.one.map(community_by_artist)
    modularity = (
        normalized_weights[
            source_community == edges.other.map(community_by_artist)
        ].sum()
        - (normalized_weights.groupby(source_community).sum() ** 2).sum()
    )
    assert modularity >= 0.3


@pytest.mark.parametrize("size", ["odd_archive", "medium_archive", "large_archive"])
def test_similar_listeners_has_no_false_positives_and_high_recall(spark, request, size):
    archive = request.getfixturevalue(size)
    exact_pairs = to_multiset(
        fetch_sql_rows(archive, load_sql_spec(affinity.like_minded_listeners))
    )
    approx_pairs = to_multiset(affinity.similar_listeners(spark, archive))
    assert approx_pairs <= exact_pairs and len(approx_pairs) >= 0.95 * len(exact_pairs)


@pytest.mark.parametrize("size", ["odd_archive", "medium_archive"])
def test_listener_sketches_are_exact_at_low_cardinality(spark, request, size):
    archive = request.getfixturevalue(size)
    exact_sql = """
        SELECT artist, date_trunc('month', epoch_ms(ts))::DATE AS month, count(DISTINCT userid)
        FROM log_data WHERE page = 'NextSong' AND ts NOTNULL AND artist NOTNULL AND userid <> ''
        GROUP BY GROUPING SETS ((artist, month), (artist))
    """
    assert to_multiset(sketches.approx_artist_listeners(spark, archive)) == to_multiset(
        fetch_sql_rows(archive, exact_sql)
    )


@pytest.mark.parametrize("size", ["empty_archive", "odd_archive", "large_archive"])
def test_column_profiles_are_exact_except_for_approx_distinct_counts(
    spark, request, size
):
    archive = request.getfixturevalue(size)
    profiles = {
        row[:2]: row[2:] for row in feed_column_profile(spark, archive).collect()
    }
    for table in {name for name, _ in profiles}:
        arrow_table = pq.read_table(f"{archive}/{table}.parquet")
        for field in ARCHIVE_TABLES[table]:
            values = arrow_table[field.name].to_pylist()
            non_null = [value for value in values if value is not None]
            numbers = [value for value in non_null if isinstance(value, int | float)]
            dates = [value for value in non_null if isinstance(value, date)]
            lengths = [len(value) for value in non_null if isinstance(value, str)]
            assert profiles[table, field.name] == (
                len(values),
                len(values) - len(non_null),
                pytest.approx(len(set(non_null)), rel=0.05, abs=2),
                *[
                    agg(typed_values, default=None)
                    for typed_values in (numbers, dates)
                    for agg in (min, max)
                ],
                lengths.count(0) if field.dataType == STRING else None,
                max(lengths, default=None),
            )
    assert len(profiles) == 48


def test_listener_sketches_have_bounded_size_and_ignore_duplicates(spark):
    log_df = spark.range(300_000).selectExpr(
        "'NextSong' AS page",
        "'Kit' AS artist",
        "string(id % 100000) AS userid",
        "id * 500 AS ts",
    )
    daily_sketches = sketches.build_daily_listener_sketches(log_df)
    assert max(len(row.sketch) for row in daily_sketches.collect()) < 2**17
    estimates = to_multiset(sketches.estimate_distinct_listeners(daily_sketches))
    assert [row[2] for row in estimates] == pytest.approx([100_000] * 2, rel=0.05)
    duplicated_log_sketches = sketches.build_daily_listener_sketches(
        log_df.union(log_df).repartition(5)
    )
    assert (
        to_multiset(sketches.estimate_distinct_listeners(duplicated_log_sketches))
        == estimates
    )


def test_heavy_hitter_error_bounds_hold_beyond_sketch_capacity(spark):
    total, threshold_divisor = 200_000, 100
    title = (
        F.floor(F.pow(1e5, F.col("id") * 7919 % total / total))
        .cast("string")
        .alias("song")
    )
    log_df = spark.range(total).select(
        F.lit("NextSong").alias("page"), F.lit('K"\\').alias("artist"), title
    )
    exact_counts = {
        (row.artist, row.song): row[2]
        for row in log_df.groupBy("artist", "song").count().collect()
    }
    estimates = {
        (row.artist, row.song): row[2]
        for row in sketches.find_heavy_hitter_tracks(
            log_df, threshold_divisor
        ).collect()
    }
    assert len(exact_counts) > 30 * 11 * threshold_divisor
    assert {
        track
        for track, count in exact_counts.items()
        if count >= total / threshold_divisor
    } <= estimates.keys()
    assert all(
        exact_counts[track] >= total / threshold_divisor / 2 for track in estimates
    )
    assert all(
        abs(estimates[track] - exact_counts[track]) <= total / threshold_divisor / 4
        for track in estimates
    )


@pytest.mark.parametrize("size", ["odd_archive", "large_archive"])
def test_heavy_hitter_counts_are_exact_within_sketch_capacity(spark, request, size):
    archive = request.getfixturevalue(size)
    exact_sql = """
        SELECT artist, song, count(*) FROM log_data
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
        QUALIFY count(*) * 5000 >= sum(count(*)) OVER ()
    """
    assert to_multiset(sketches.approx_heavy_songs(spark, archive)) == to_multiset(
        fetch_sql_rows(archive, exact_sql)
    )


@pytest.mark.parametrize("size", ["odd_archive", "large_archive"])
def test_order_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, size
):
    archive = request.getfixturevalue(size)
    groups = defaultdict(list)
    amounts_sql = "SELECT salesman_id, purch_amt FROM retail_orders WHERE purch_amt NOTNULL ORDER BY 2"
    for salesman_id, amount in fetch_sql_rows(archive, amounts_sql):
        groups["salesman", salesman_id].append(amount)
        groups["all", None].append(amount)
    result = salesmen.approx_order_quantiles(spark, archive).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*key, len(v)) for key, v in groups.items()
    )
    for row in result:
        amounts = groups[row[:2]]
        tolerance = 0.005 * row.n_orders + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_orders
                <= max_rank + tolerance
            )
