"""Tests for fitted models, using held-out data and dense linear algebra reference implementations."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from macrotide.operators.bayes import classify_tags, fit_tag_model
from macrotide.operators.rows import create_small_df
from macrotide.plans.funding.companies import OUTCOMES
from macrotide.plans.models.companies import (
    company_outcome_model,
    company_sector_model,
    predict_outcomes,
    predict_sectors,
)
from macrotide.plans.models.economies import (
    ECONOMIC_REGIMES,
    FEATURE_INDICATORS,
    crisis_signal_model,
    economic_regime_clusters,
    cluster_regimes,
    indicator_common_factors,
    similar_economic_years,
)
from macrotide.plans.models.registry import MODEL_SCORES
from macrotide.plans.models.trends import (
    backtest_inflation,
    inflation_forecast_backtest,
    series_trend_cycle,
)
from macrotide.plans.series.levels import get_level_readings
from macrotide.sources.tables import SourceTables
from tests.support import collect_sorted_rows, run_sql, table

PROBABILITY_COLUMNS = [f"p_{outcome}" for outcome in OUTCOMES]


def reference_moves(data_dir):
    return (
        run_sql(data_dir, "yearly_moves", rest="ORDER BY ALL")
        .to_pandas()
        .set_index(["area_code", "year"])
    )


def reference_vectors(data_dir):
    changes = reference_moves(data_dir)
    return ((changes - changes.mean()) / changes.std(ddof=0)).clip(-3, 3)


def read_reported_scores(warehouse):
    (row,) = warehouse.read(MODEL_SCORES).collect()
    return row.score, row.baseline


def list_saved_models(warehouse):
    return [path.parent.name for path in Path(warehouse.location).glob("models/*/*")]


def test_outcome_model_beats_class_prior_baseline_on_test_set(
    spark, data_dir, warehouse
):
    predictions = company_outcome_model(spark, data_dir, warehouse.location).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    log_loss = -np.log([row[f"p_{row.status}"] for _, row in test.iterrows()]).mean()
    baseline = -np.log(
        test.status.map(train.status.value_counts(normalize=True))
    ).mean()
    assert len(test) >= 500 and log_loss <= 0.95 * baseline
    assert read_reported_scores(warehouse) == pytest.approx(
        (log_loss, baseline), rel=1e-3
    )
    assert list_saved_models(warehouse) == ["company_outcome"]


def test_every_company_with_funding_date_gets_valid_probabilities(spark, any_dir):
    actual = company_outcome_model(spark, any_dir).toPandas()
    split_expr = f"CASE WHEN status IN {OUTCOMES} THEN if(day(funded_on) % 5 = 0, 'test', 'train') ELSE 'unlabelled' END"
    expected = run_sql(
        any_dir, "dated_companies", split_expr, "WHERE funded_on IS NOT NULL"
    )[0].to_pylist()
    assert sorted(actual.split) == sorted(expected)
    assert (actual[PROBABILITY_COLUMNS] > 0).all(axis=None) and np.allclose(
        actual[PROBABILITY_COLUMNS].sum(axis=1), 1, rtol=1e-12
    )


def test_outcome_probabilities_are_uniform_without_training_data(spark, warehouse):
    companies_df = table(
        spark, "companies", [{"first_funding_at": "2020-01-05", "status": "closed"}]
    )
    predictions_df = predict_outcomes(
        warehouse,
        companies_df,
        table(spark, "market_gics", []),
        table(spark, "economic_events", []),
    )
    assert collect_sorted_rows(predictions_df, *PROBABILITY_COLUMNS) == [
        pytest.approx((1 / 3,) * 3)
    ]


def test_sector_model_beats_majority_class_baseline_on_test_set(
    spark, data_dir, warehouse
):
    predictions = company_sector_model(spark, data_dir, warehouse.location).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    accuracy = (test.predicted_sector == test.lookup_sector).mean()
    baseline = (test.lookup_sector == train.lookup_sector.mode()[0]).mean()
    assert len(test) >= 200 and accuracy >= baseline + 0.3
    assert (
        predictions.predicted_sector.isin(train.lookup_sector).all()
        and predictions.confidence.between(0, 1).all()
    )
    assert read_reported_scores(warehouse) == pytest.approx((accuracy, baseline))
    assert list_saved_models(warehouse) == ["company_sector"]


@pytest.mark.parametrize(
    ("lookup", "expected"), [([("Apps", "Tech")], ("Tech", 1.0)), ([], (None, None))]
)
def test_predicts_sector_for_unseen_tags_if_training_data_exists(
    spark, warehouse, lookup, expected
):
    rows = [
        {"market": "Apps", "category_list": "|a|"},
        {"category_list": "|unseen|"},
        {"category_list": "| |"},
    ]
    predictions_df = predict_sectors(
        warehouse, table(spark, "companies", rows), table(spark, "market_gics", lookup)
    )
    assert (
        collect_sorted_rows(predictions_df, "predicted_sector", "confidence")
        == [expected] * 2
    )


def test_tag_model_retains_rare_tags_in_large_vocabulary(spark, tmp_path):
    train_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS label", "array(concat('tag', id)) AS tags"
    )
    fit_tag_model(train_df, str(tmp_path))
    predictions_df = classify_tags(
        train_df.withColumnRenamed("label", "given"), str(tmp_path)
    )
    assert predictions_df.where("label = given").count() == 300_000


def test_similar_years_match_exact_nearest_neighbours_among_prior_years(spark, any_dir):
    vectors, expected = reference_vectors(any_dir), []
    for (area, year), vector in vectors.iterrows():
        candidates = vectors[vectors.index.get_level_values("year") < year]
        nearest = sorted(
            zip(np.linalg.norm(candidates - vector, axis=1), candidates.index)
        )[:5]
        expected += [
            (area, year, rank, *match, pytest.approx(distance))
            for rank, (distance, match) in enumerate(nearest, 1)
        ]
    assert collect_sorted_rows(similar_economic_years(spark, any_dir)) == expected


def test_regime_clusters_are_compact_and_numbered_by_size(spark, data_dir, warehouse):
    vectors = reference_vectors(data_dir)
    actual = (
        economic_regime_clusters(spark, data_dir, warehouse.location)
        .toPandas()
        .set_index(["area_code", "year"])
    )
    actual = actual.sort_index()
    centroids = vectors.groupby(actual.regime).mean()
    sizes = actual.groupby("regime").size()
    distances = np.linalg.norm(vectors.values[:, None] - centroids.values, axis=2)
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(vectors)), actual.regime - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.regime).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.65 * (
        (vectors - vectors.mean()) ** 2
    ).values.sum()
    np.testing.assert_allclose(
        collect_sorted_rows(warehouse.read(ECONOMIC_REGIMES)),
        np.c_[sizes.index, sizes, centroids],
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_regime_count_is_distinct_vector_count_capped_at_four(
    spark, warehouse, distinct
):
    points = [
        [0.1**index] * 5
        for index in range(distinct)
        for _ in range(200 if index < 2 else 1)
    ]
    schema = "area_code string, year int, vector array<double>"
    actual_df = cluster_regimes(
        warehouse,
        create_small_df(spark, [("A", *point) for point in enumerate(points)], schema),
    )
    regimes = [row.regime for row in actual_df.collect()]
    assert len(regimes) == len(points) and set(regimes) == set(
        range(1, min(distinct, 4) + 1)
    )


def test_crisis_model_meets_auc_threshold_on_test_years(spark, data_dir, warehouse):
    predictions = crisis_signal_model(spark, data_dir, warehouse.location).toPandas()
    test = predictions[predictions.split == "test"]
    margins = (
        test.crisis_score[test.is_event_year].values[:, None]
        - test.crisis_score[~test.is_event_year].values
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert len(test) >= 150 and (test.year >= 2010).all() and auc >= 0.75
    assert read_reported_scores(warehouse) == pytest.approx((auc, 0.5), abs=1e-3)
    assert list_saved_models(warehouse) == ["crisis_signal"]


def test_every_area_year_gets_a_crisis_score(spark, any_dir):
    actual = collect_sorted_rows(
        crisis_signal_model(spark, any_dir), "area_code", "year", "crisis_score"
    )
    assert [row[:2] for row in actual] == list(reference_moves(any_dir).index)
    assert all(0 <= score <= 1 for *_, score in actual)


def test_factors_reconstruct_correlation_matrix(spark, data_dir):
    factors = indicator_common_factors(spark, data_dir).toPandas()
    loadings = factors.pivot(index="factor_no", columns="indicator", values="loading")[
        list(FEATURE_INDICATORS)
    ].values
    eigenvalues = 5 * factors.groupby("factor_no").explained_share.first()
    assert (
        eigenvalues.is_monotonic_decreasing
        and (loadings.max(axis=1) == np.abs(loadings).max(axis=1)).all()
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-12)
    np.testing.assert_allclose(
        loadings.T @ np.diag(eigenvalues) @ loadings,
        reference_moves(data_dir).corr(),
        atol=1e-12,
    )


@pytest.mark.parametrize(
    "query",
    [indicator_common_factors, inflation_forecast_backtest, economic_regime_clusters],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_inflation_forecast_beats_naive_baseline(spark, data_dir, warehouse):
    backtest = inflation_forecast_backtest(
        spark, data_dir, warehouse.location
    ).toPandas()
    errors = [
        (backtest[name] / backtest.actual_cpi - 1).abs().median()
        for name in ("forecast_cpi", "naive_cpi")
    ]
    assert backtest.actual_cpi.count() >= 2000 and errors[0] < errors[1]
    assert read_reported_scores(warehouse) == pytest.approx(errors, rel=1e-2)


def test_forecast_origins_cover_every_month_with_a_year_of_history(spark, any_dir):
    monthly = run_sql(
        any_dir,
        "readings",
        rest="WHERE indicator = 'cpi' AND value > 0 AND day(observation_date) = 1",
    )
    cpi = {
        (row["area_code"], row["observation_date"]): row["value"]
        for row in monthly.to_pylist()
    }
    expected = []
    for (area, month), value in sorted(cpi.items()):
        prior_year_cpi, next_year_cpi = (
            cpi.get((area, month.replace(year=month.year + offset)))
            for offset in (-1, 1)
        )
        if prior_year_cpi and month.year >= 2010:
            expected.append(
                (area, month, value * value / prior_year_cpi, next_year_cpi)
            )
    actual = collect_sorted_rows(inflation_forecast_backtest(spark, any_dir))
    assert [row[:4] for row in actual] == expected and all(
        0 < row[4] < np.inf for row in actual
    )


def test_forecast_has_no_lookahead_bias(spark, data_dir, warehouse):
    readings_df = get_level_readings(
        SourceTables(spark, data_dir)["series_observations"], ["cpi"]
    )

    def get_forecasts(history_df):
        forecasts_df = backtest_inflation(warehouse, history_df).where(
            col("origin_month") == "2015-06-01"
        )
        return dict(collect_sorted_rows(forecasts_df, "area_code", "forecast_cpi"))

    with_future_data = get_forecasts(readings_df)
    assert with_future_data
    without_future_data = get_forecasts(
        readings_df.where(col("observation_date") <= "2015-06-01")
    )
    assert without_future_data == pytest.approx(with_future_data, rel=1e-11)


def test_trends_minimise_hodrick_prescott_objective(spark, any_dir):
    indicators = "('cpi', 'sp500', 'nasdaq', 'gold', 'dollar_index', 'debt_to_gdp')"
    levels = run_sql(
        any_dir,
        "series_monthly_levels",
        rest=f"WHERE level > 0 AND indicator IN {indicators} ORDER BY ALL",
    )
    actual = (
        series_trend_cycle(spark, any_dir)
        .toPandas()
        .sort_values(["area_code", "indicator", "observation_date"])
    )
    assert list(actual.level) == levels["level"].to_pylist()
    np.testing.assert_allclose(actual.cycle_ratio, actual.level / actual.trend)
    for _, series in actual.groupby(["area_code", "indicator"]):
        second_diff = np.diff(np.eye(len(series)), 2, axis=0)
        expected_log_cycle = (
            14_400 * second_diff.T @ (second_diff @ np.log(series.trend.values))
        )
        np.testing.assert_allclose(
            np.log(series.cycle_ratio), expected_log_cycle, atol=1e-8
        )
