"""Tests for models on held-out data and synthetic cases."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from logwake.functions.times import utc_date
from logwake.models import (
    anomalies,
    bots,
    forecast,
    recommendations,
    segments,
    templates,
)
from logwake.plans import models
from logwake.plans.clients import PATH_SCANNERS_SQL
from logwake.plans.inputs import read_log_requests
from logwake.sources.tables import SCHEMAS, read_table
from tests.comparison import as_pandas, run_reference_query
from tests.logs import BASE_TIME, make_df, line, make_requests_df, collect_sorted_rows

DAY = 86_400
CUTOFF = f"DATE '{models.TRAINING_CUTOFF}'"
VERDICTS_SQL = """SELECT ip, is_bot, reviewed_on FROM ip_verdicts SEMI JOIN requests USING (ip)
    WHERE is_bot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY reviewed_on DESC, verdict_id DESC) = 1"""


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def read_requests_before_cutoff(spark, data_dir):
    is_before_cutoff = utc_date("event_time") < lit(models.TRAINING_CUTOFF)
    return read_log_requests(spark, data_dir).where(is_before_cutoff)


def test_classifier_detects_bots_without_label_leakage(spark, shop_dir):
    scores = as_pandas(models.bot_classifier(spark, shop_dir).toArrow())
    labelled = scores.merge(run_reference_query(shop_dir, VERDICTS_SQL))
    assert len(scores) == len(
        run_reference_query(shop_dir, "SELECT DISTINCT ip FROM requests")
    )
    assert (scores.role != "unlabelled").sum() == len(labelled)
    assert (
        (labelled.role == "test") == (labelled.reviewed_on >= models.VERDICT_CUTOFF)
    ).all()
    held_out = labelled[labelled.role == "test"]
    assert area_under_roc(held_out.bot_score, held_out.is_bot) >= 0.85

    is_test = col("ip").isin(list(held_out.ip))
    verdicts = read_table(spark, shop_dir, "ip_verdicts")
    flipped_verdicts = verdicts.withColumn("is_bot", col("is_bot") != is_test)
    rescored = bots.score_bots(
        read_log_requests(spark, shop_dir), flipped_verdicts, models.VERDICT_CUTOFF
    )
    merged = scores.merge(as_pandas(rescored.toArrow()), on="ip")
    assert np.allclose(merged.bot_score_x, merged.bot_score_y, rtol=0, atol=1e-9)


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.5), (True, 1.0), (False, 0.0)])
def test_scores_are_constant_without_both_classes(spark, verdict, score):
    verdicts = make_df(
        spark, [(1, "a", verdict, BASE_TIME.date())], SCHEMAS["ip_verdicts"]
    )
    requests = make_requests_df(
        spark, [line(ip="a"), line(ip="b").replace("Oct", "Okt")]
    )
    scored = bots.score_bots(requests, verdicts, models.VERDICT_CUTOFF)
    assert collect_sorted_rows(scored.select("ip", "bot_score")) == [
        ("a", score),
        ("b", score),
    ]


def test_segments_are_compact_and_features_match_reference(spark, shop_dir):
    result = models.client_segments(spark, shop_dir)
    actual = as_pandas(result.toArrow()).set_index("ip").sort_index()
    expected = run_reference_query(
        shop_dir,
        """SELECT ip, count(*) AS requests, avg((code >= 400)::INT) AS failed_share,
            avg((method = 'GET')::INT) AS get_share, count(DISTINCT path) / count(*) AS path_variety
        FROM requests GROUP BY ip""",
    ).set_index("ip")
    pd.testing.assert_frame_equal(actual.drop(columns="segment"), expected.sort_index())

    features = expected.assign(requests=np.log(expected.requests)).sort_index()
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(actual.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.9
    inertia = squared_distances[np.arange(len(actual)), actual.segment].sum()
    assert inertia <= 0.5 * (standardized**2).to_numpy().sum()


def test_identical_clients_share_a_segment(spark):
    requests = make_requests_df(spark, [line(ip=ip) for ip in "abc"])
    assert segments.segment_clients(requests).select("segment").distinct().count() == 1


def test_forecast_beats_mean_baseline_without_data_leakage(spark, shop_dir):
    result = as_pandas(models.traffic_forecast(spark, shop_dir).toArrow()).set_index(
        "start_time"
    )
    hourly_counts = run_reference_query(
        shop_dir,
        "SELECT date_trunc('hour', event_time) AS hour, count(*) AS n FROM timed GROUP BY 1",
    )
    hour_index = pd.date_range(
        models.TRAINING_CUTOFF - datetime.timedelta(14), periods=504, freq="h"
    )
    counts = hourly_counts.set_index("hour").n.reindex(hour_index, fill_value=0)
    result = result.sort_index()
    assert list(result.actual.items()) == list(counts[336:].items())
    baseline_mae = (result.actual - counts[:336].mean()).abs().mean()
    assert (result.actual - result.forecast).abs().mean() <= 0.7 * baseline_mae

    train_only_result = forecast.traffic_forecast(
        read_requests_before_cutoff(spark, shop_dir), models.TRAINING_CUTOFF
    )
    assert [row[2] for row in collect_sorted_rows(train_only_result)] == pytest.approx(
        list(result.forecast), rel=1e-12
    )


def test_forecast_learns_weekly_seasonality_despite_outlier_timestamp(spark):
    lines = [line(-40 * DAY)] + [
        line(day * DAY + hour * 3600)
        for day in range(-14, 0)
        for hour in range(24)
        for _ in range(3 if day % 7 == 5 else 1)
    ]
    predicted = forecast.traffic_forecast(
        make_requests_df(spark, lines), BASE_TIME.date()
    )
    expected = [3.0 if hour // 24 == 5 else 1.0 for hour in range(168)]
    assert [row[2] for row in collect_sorted_rows(predicted)] == pytest.approx(expected)


def test_forecast_uses_older_history(spark):
    def predict(lines):
        rows = collect_sorted_rows(
            forecast.traffic_forecast(make_requests_df(spark, lines), BASE_TIME.date())
        )
        return [row[2] for row in rows]

    old_lines = [
        line(day * DAY + hour * 3600) for day in range(-80, -58) for hour in range(24)
    ] * 3
    recent_lines = [
        line(day * DAY + hour * 3600) for day in range(-7, 0) for hour in range(24)
    ] * 2
    assert predict(old_lines) == pytest.approx([3] * 168)
    assert all(
        2.1 < prediction < 2.5 for prediction in predict(old_lines + recent_lines)
    )


def test_forecast_is_zero_for_weekday_without_traffic(spark):
    lines = [line(day * DAY) for day in range(-14, 0) if day % 7 != 6]
    predicted = collect_sorted_rows(
        forecast.traffic_forecast(make_requests_df(spark, lines), BASE_TIME.date())
    )
    daily_totals = [
        sum(row[2] for row in predicted[hour : hour + 24]) for hour in range(0, 168, 24)
    ]
    assert daily_totals == pytest.approx([1] * 6 + [0])


def test_recommendations_beat_popularity_baseline_without_data_leakage(spark, shop_dir):
    views = run_reference_query(
        shop_dir,
        f"SELECT DISTINCT ip, product, log_date < {CUTOFF} AS early FROM product_views",
    )
    train_views = views[views.early].groupby("ip")["product"].agg(set)
    test_views = views[~views.early].groupby("ip")["product"].agg(set)
    popularity = views[views.early]["product"].value_counts()
    popular_products = sorted(
        popularity.index, key=lambda product: (-popularity[product], product)
    )

    rows = collect_sorted_rows(models.product_recommendations(spark, shop_dir))
    recommended = (
        pd.DataFrame(rows, columns=["ip", "position", "product"])
        .groupby("ip")
        .agg(list)
    )
    assert set(recommended.index) == set(train_views.index)
    hits = baseline_hits = 0
    for ip, (positions, products) in recommended.iterrows():
        unseen = [
            product for product in popular_products if product not in train_views[ip]
        ]
        assert positions == list(range(1, len(unseen[:5]) + 1))
        assert len(set(products) & set(unseen)) == len(positions)
        hits += bool(test_views.get(ip, set()) & set(products))
        baseline_hits += bool(test_views.get(ip, set()) & set(unseen[:5]))
    assert hits >= 2 * baseline_hits

    train_requests = read_requests_before_cutoff(spark, shop_dir)
    train_only_result = recommendations.recommend_products(
        train_requests, models.TRAINING_CUTOFF
    )
    assert collect_sorted_rows(train_only_result) == rows


def test_recommendations_prefer_same_category_and_exclude_viewed_products(spark):
    views_by_ip = {
        "all": ["tea/1", "tea/2", "toys/3", "x/3"],
        "tea": ["tea/1"],
        "toys": ["toys/3"],
    }
    lines = [
        line(-1, ip=ip, url=f"/shop/{page}")
        for ip, pages in views_by_ip.items()
        for page in pages
    ]
    recommended = recommendations.recommend_products(
        make_requests_df(spark, lines), BASE_TIME.date()
    )
    assert collect_sorted_rows(recommended) == [
        ("tea", 1, "2"),
        ("tea", 2, "3"),
        ("toys", 1, "1"),
        ("toys", 2, "2"),
    ]


def test_synthetic_attackers_rank_first_with_their_anomalous_hour(spark):
    lines = [
        line(client_id * 50 + step * 20, 200, f"person{client_id}", url)
        for client_id in range(150)
        for step, url in enumerate(
            ["/", "/static/a.css", f"/shop/a/{client_id}"][: 1 + client_id % 3]
        )
    ]
    lines += [
        line(7200 + step, 401, "guesser", "/account/signin", "POST")
        for step in range(40)
    ]
    lines += [line(3600 + step, 404, "scanner", f"/{step}.php") for step in range(40)]
    lines += [line(0, ip="scanner"), line(0, 404, "unlucky")]
    ranked = anomalies.rank_anomalous_clients(make_requests_df(spark, lines))
    top_clients = ranked.where("position <= 2").select(
        "ip", "start_time", "requests", "unusual_hours"
    )
    assert collect_sorted_rows(top_clients) == [
        ("guesser", 7200, 40, 1),
        ("scanner", 3600, 40, 1),
    ]


def test_anomaly_scores_detect_scanners_and_bots_without_labels(spark, shop_dir):
    ranked = as_pandas(models.unusual_clients(spark, shop_dir).toArrow())
    scanners = run_reference_query(shop_dir, f"SELECT ip FROM ({PATH_SCANNERS_SQL})")
    assert sorted(ranked.position) == list(range(1, len(ranked) + 1))
    assert area_under_roc(ranked.score, ranked.ip.isin(scanners.ip)) >= 0.9
    labelled = ranked.merge(run_reference_query(shop_dir, VERDICTS_SQL))
    assert area_under_roc(labelled.score, labelled.is_bot) >= 0.7


def test_templates_generalize_variable_segments_and_preserve_static_paths(spark):
    words = [letter * 3 for letter in "abcdefghij"]
    served_urls = [
        *(f"/{word}" for word in words),
        *(f"/users/{word}/orders/{order_id}" for order_id, word in enumerate(words)),
        *(f"/assets/{word}.css?v=1" for word in words),
        *(f"/docs/{language}/{word}" for language in words for word in words),
        *("/help/returns", "/help/contact", "/" + "deep/" * 500),
    ]
    lines = [line(url=url) for url in served_urls] + [
        line(0, 404, url=f"/help/{w}") for w in words
    ]
    lines.append(line(0, 404, url="/assets/deleted.css"))
    actual = templates.infer_url_templates(make_requests_df(spark, lines))
    assert dict(collect_sorted_rows(actual.select("template", "requests"))) == {
        **{f"/{word}": 1 for word in words},
        "/users/*/orders/:id": 10,
        "/assets/*.css": 11,
        "/docs/*/*": 100,
        "/help/returns": 1,
        "/help/contact": 1,
        "/help/*": 10,
        "/" + "deep/" * 500: 1,
    }


def test_small_template_set_covers_all_shop_requests(spark, shop_dir):
    actual = as_pandas(models.url_templates(spark, shop_dir).toArrow())
    totals = run_reference_query(
        shop_dir,
        "SELECT count(*) AS requests, count(DISTINCT path) AS paths FROM requests",
    )
    assert (actual.requests.sum(), actual.paths.sum()) == (
        totals.requests[0],
        totals.paths[0],
    )
    assert len(actual) < 60
    expected = {
        "/",
        "/search",
        "/checkout/pay",
        "/shop/*",
        "/shop/*/:id",
        "/static/*.css",
    }
    assert expected <= set(actual.template)
