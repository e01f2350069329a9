"""Test fitted models against brute-force reference fits, ground truth and held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epibrief.plans.cases.feed import case_days
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.plans.models import (
    case_dynamics,
    curve_clusters,
    forecast,
    missed_reports,
    smoothing,
    unreported,
    waves,
)
from epibrief.sources.feeds import DAILY_CASES, LAB_REPORTS
from tests.made_up import case_row, lab_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    rows_of,
    write_feeds,
)

pytestmark = pytest.mark.side_by_side

parametrize_sample_and_rough = pytest.mark.parametrize(
    "input_dir", ["sample", "rough"], indirect=True
)


def day(offset: int) -> date:
    return date(2021, 1, 3) + timedelta(days=offset)


def table(name: str, input_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql(name, input_dir))


def write_case_feed(data_dir, curves: dict[str, list]) -> str:
    rows = [
        case_row(entity, day(n), new_cases=cases)
        for entity, curve in curves.items()
        for n, cases in enumerate(curve)
    ]
    return write_feeds(data_dir, daily_cases=rows)


def make_gaussian_curve(peak_day: int, height: int, length: int = 140) -> np.ndarray:
    return np.rint(
        height * np.exp(-(((np.arange(length) - peak_day) / 12) ** 2))
    ).astype(int)


@pytest.mark.parametrize(
    "job",
    [
        unreported.estimate_unreported_tests,
        smoothing.smooth_small_area_positivity,
        forecast.forecast_weekly_cases,
        missed_reports.predict_missed_reports,
        curve_clusters.cluster_incidence_curves,
        waves.segment_case_waves,
    ],
)
def test_empty_feeds_produce_no_rows(spark, empty, job):
    assert rows_of(job(spark, empty)) == []


@parametrize_sample_and_rough
def test_gap_estimates_match_iterative_proportional_fitting(spark, input_dir):
    daily_totals = (
        table("dated_submissions", input_dir)
        .groupby(["entity", "report_date"])
        .tests.sum()
    )
    pivoted_pdf = daily_totals[daily_totals > 0].unstack().sort_index(axis=1)
    observed = pivoted_pdf.notna().to_numpy()
    tests = pivoted_pdf.fillna(0).to_numpy()
    day_levels = np.ones(observed.shape[1])
    for _ in range(2000):
        entity_levels = tests.sum(axis=1) / (observed @ day_levels)
        day_levels = tests.sum(axis=0) / (entity_levels @ observed)

    expected = [
        (entity, pivoted_pdf.columns[day_index], float(level * day_levels[day_index]))
        for entity, level, row in zip(
            pivoted_pdf.index, entity_levels, observed, strict=True
        )
        for day_index in range(row.argmax(), len(row) - row[::-1].argmax())
        if not row[day_index]
    ]
    assert_same_rows(
        unreported.estimate_unreported_tests(spark, input_dir), expected, rel=1e-7
    )


def test_gap_estimates_recover_ground_truth_for_sparsely_connected_entities(spark):
    # Each entity overlaps the next by one day, and one is isolated.
    # Standard iterative proportional fitting needs thousands of iterations to converge.
    entity_days = [(n, 3 * n + offset) for n in range(6) for offset in (0, 1, 3)]
    reports = [lab_row(f"e{n}", day(d), (n + 1) * (d * d + 5)) for n, d in entity_days]
    reports += [
        lab_row(f"e{n + 1}", day(3 * n + 2), (n + 2) * ((3 * n + 2) ** 2 + 5))
        for n in range(5)
    ]
    reports.append(lab_row("alone", day(90), 7))

    estimates_df = unreported.estimate_gaps(
        filter_dated_reports(make_df(spark, LAB_REPORTS, reports))
    )
    expected = [
        (f"e{n}", day(3 * n + 2), float((n + 1) * ((3 * n + 2) ** 2 + 5)))
        for n in range(5)
    ]
    assert_same_rows(estimates_df, expected, rel=1e-6)


@pytest.mark.parametrize("seed", range(10))
def test_day_levels_converge_with_skewed_area_sizes_and_minimal_overlap(seed):
    rng = np.random.default_rng(seed)
    observed = np.abs(np.arange(60)[:, None] * 4 - np.arange(238)) <= 3
    tests = (
        np.ceil(np.exp(rng.normal(3, 3, (60, 1)) + rng.normal(0, 2, observed.shape)))
        * observed
    )

    def compute_fitted_totals(levels: np.ndarray) -> np.ndarray:
        return levels * (tests.sum(axis=1) / (observed @ levels) @ observed)

    levels = unreported.fit_day_levels(compute_fitted_totals, tests.sum(axis=0))
    assert compute_fitted_totals(levels) == pytest.approx(tests.sum(axis=0), rel=1e-9)


def make_areas_df(spark, counts):
    return make_df(
        spark, "tests bigint, positives bigint", [(int(n), int(k)) for n, k in counts]
    )


def log_likelihood(counts, alpha: float, beta: float) -> float:
    def log_beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(
        log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta) for n, k in counts
    )


def sample_beta_binomial_counts(
    alpha: float, beta: float, largest: int
) -> list[tuple[int, int]]:
    rng = np.random.default_rng(0)
    tests = np.exp(rng.uniform(0, np.log(largest), 300)).astype(int)
    return list(
        zip(tests, rng.binomial(tests, rng.beta(alpha, beta, 300)), strict=True)
    )


@pytest.mark.parametrize(
    "counts",
    [
        sample_beta_binomial_counts(2, 30, largest=1_000_000),
        sample_beta_binomial_counts(0.2, 0.1, largest=20),
        sample_beta_binomial_counts(500, 9000, largest=50_000),
        [(1_000_000, 200_000)] + [(20, 0), (20, 8)] * 30,
    ],
    ids=["typical", "polarised", "little spread", "giant at the pooled share"],
)
def test_fitted_prior_has_maximum_likelihood(spark, counts):
    alpha, beta = smoothing.fit_prior(make_areas_df(spark, counts))
    local_grid = [
        (alpha * x, beta * y) for x in (0.999, 1, 1.001) for y in (0.999, 1, 1.001)
    ]
    global_grid = [
        (x, y) for x in np.logspace(-2, 6, 17) for y in np.logspace(-2, 6, 17)
    ]
    assert max(
        local_grid + global_grid, key=lambda prior: log_likelihood(counts, *prior)
    ) == (alpha, beta)


@pytest.mark.parametrize(
    "counts",
    [
        [(100, 5)],
        [(100, 5), (200, 10), (1000, 51)],
        [(10, 0), (30, 0)],
        [(10, 0), (5, 5)],
        [(1, 0), (1, 1), (1, 1)],
    ],
    ids=[
        "one area",
        "no more spread than chance",
        "no positives",
        "all or nothing",
        "single tests",
    ],
)
def test_smoothing_falls_back_to_pooled_rate_when_no_optimal_prior_exists(
    spark, counts
):
    pooled_rate = sum(k for _, k in counts) / sum(n for n, _ in counts)
    smoothed_df = smoothing.smooth_positivity(make_areas_df(spark, counts))
    assert_same_rows(smoothed_df, [(*row, pooled_rate, pooled_rate) for row in counts])


@parametrize_sample_and_rough
def test_smoothing_matches_exact_fixed_point_fit(spark, input_dir):
    submissions_pdf = table("dated_submissions", input_dir)
    window_pdf = submissions_pdf[
        submissions_pdf.report_date.between(date(2021, 5, 12), date(2021, 5, 18))
    ]
    totals_pdf = window_pdf.groupby("entity")[["tests", "positives"]].agg(
        lambda counts: counts.sum(skipna=False)
    )
    totals_pdf = totals_pdf.query("tests > 0 and 0 <= positives <= tests").astype(int)

    outcomes = (
        totals_pdf.positives,
        totals_pdf.tests - totals_pdf.positives,
        totals_pdf.tests,
    )
    tail_counts = [
        len(totals_pdf) - np.bincount(counts).cumsum() for counts in outcomes
    ]
    alpha, beta, previous = 1.0, 1.0, (0.0, 0.0)
    while not np.allclose((alpha, beta), previous, rtol=1e-13, atol=0):
        previous = alpha, beta
        terms = zip(tail_counts, (alpha, beta, alpha + beta), strict=True)
        gradient_terms = [tail @ (1 / (x + np.arange(len(tail)))) for tail, x in terms]
        alpha, beta = float(alpha * gradient_terms[0] / gradient_terms[2]), float(
            beta * gradient_terms[1] / gradient_terms[2]
        )

    expected = [
        (entity, n, k, alpha / (alpha + beta), (k + alpha) / (n + alpha + beta))
        for entity, n, k in totals_pdf.itertuples()
    ]
    assert_same_rows(
        smoothing.smooth_small_area_positivity(spark, input_dir), expected, rel=1e-7
    )


def test_growth_and_lag_recover_known_values(spark, tmp_path):
    cases = [(n * n * 7) % 23 * 50 for n in range(80)]
    rows = [
        case_row("lagged", day(n), new_cases=cases[n], new_deaths=cases[n - 9] // 50)
        for n in range(9, 80)
    ]
    rows += [
        case_row("doubling", day(n), new_cases=2 ** (n - 70) - 1)
        for n in (70, 73, 74, 78)
    ]
    data_dir = write_feeds(tmp_path, daily_cases=rows)

    assert_same_rows(
        case_dynamics.case_to_death_lag(spark, data_dir), [("lagged", 9, 62, 1.0, 0.02)]
    )
    growth_df = case_dynamics.case_growth_rates(spark, data_dir).where(
        "entity = 'doubling'"
    )
    assert_same_rows(growth_df, [("doubling", 4, 2.0, 512.0)])


@parametrize_sample_and_rough
def test_forecasts_cover_the_complete_test_weeks(spark, input_dir):
    weekly_groups = (
        table("case_days", input_dir)
        .query("entity != 'Nationwide'")
        .groupby(["entity", "week_start"])
        .new_cases
    )
    weekly_cases = weekly_groups.sum()[weekly_groups.count() == 7].astype(int).to_dict()
    expected = [
        (entity, week, weekly_cases[entity, week - timedelta(weeks=1)], actual)
        for (entity, week), actual in weekly_cases.items()
        if date(2021, 4, 18) <= week <= date(2021, 5, 9)
        and all((entity, week - timedelta(weeks=lag)) in weekly_cases for lag in (1, 2))
    ]
    result = rows_of(forecast.forecast_weekly_cases(spark, input_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row[-1] < math.inf for row in result)


def test_forecasts_beat_naive_baseline_without_target_leakage(spark, sample):
    result_pdf = forecast.forecast_weekly_cases(spark, sample).toPandas()
    error, naive_error = (
        result_pdf[["forecast_cases", "previous_cases"]]
        .sub(result_pdf.actual_cases, axis=0)
        .abs()
        .sum()
    )
    assert len(result_pdf) >= 400 and error < 0.8 * naive_error

    perturbation_start = date(2021, 5, 2)
    weekly_df = forecast.aggregate_complete_weeks(
        case_days(DAILY_CASES.read(spark, sample)).where("entity != 'Nationwide'")
    )
    weekly_df = weekly_df.withColumn(
        "cases",
        F.col("cases")
        * F.when(F.col("week_start") >= perturbation_start, 9).otherwise(1),
    )
    rerun_df = forecast.backtest(weekly_df, date(2021, 4, 18), date(2021, 5, 9)).where(
        F.col("week_start") <= perturbation_start
    )
    columns = ["entity", "week_start", "forecast_cases"]
    assert_same_rows(
        rerun_df.select(columns),
        result_pdf[result_pdf.week_start <= perturbation_start][columns].itertuples(
            index=False
        ),
    )


@pytest.mark.parametrize(
    ("examples", "max_growth", "factor"),
    [(0, 1, 1), (1, 1, 2), (29, 1, 2), (30, 1, 2), (29, math.log(1.5), 1.5)],
)
def test_constant_growth_rate_is_learned_for_any_training_set_size(
    spark, examples, max_growth, factor
):
    doubling_rows = [
        ("A", day(7 * week), 10**6 * 2**week) for week in range(examples + 3)
    ]
    weekly_df = make_df(
        spark, "entity string, week_start date, cases bigint", doubling_rows
    )
    last_week = doubling_rows[-1][1]
    (row,) = forecast.backtest(weekly_df, last_week, last_week, max_growth).collect()
    assert row.forecast_cases == pytest.approx(factor * row.previous_cases, rel=1e-5)


@parametrize_sample_and_rough
def test_missed_report_predictions_beat_base_rate(spark, input_dir):
    holdout_start = date(2021, 4, 29)
    dates_by_entity = defaultdict(set)
    for row in run_reference_sql("dated_submissions", input_dir):
        dates_by_entity[row["entity"]].add(row["report_date"])
    calendar = sorted(set().union(*dates_by_entity.values()))
    entity_days = [
        (entity, report_date, report_date not in reported_dates)
        for entity, reported_dates in dates_by_entity.items()
        if min(reported_dates) < holdout_start
        for report_date in calendar[calendar.index(min(reported_dates)) :]
    ]

    result = rows_of(missed_reports.predict_missed_reports(spark, input_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [
            entity_day
            for entity_day in entity_days
            if 0 <= (entity_day[1] - holdout_start).days < 7
        ],
    )
    missed, probability = np.array([row[2:] for row in result], float).T
    assert ((probability >= 0) & (probability <= 1)).all()
    if len(result) >= 400:
        base_rate = np.mean(
            [
                entity_day[2]
                for entity_day in entity_days
                if entity_day[1] < holdout_start
            ]
        )
        assert np.mean((probability - missed) ** 2) <= 0.8 * np.mean(
            (base_rate - missed) ** 2
        )


def test_missed_report_probabilities_have_no_target_leakage(spark, rough):
    holdout_start = date(2021, 4, 29)
    dated_df = filter_dated_reports(LAB_REPORTS.read(spark, rough))
    truncated_df = dated_df.where(
        (F.col("report_date") < holdout_start) | (F.col("entity") == "Busyvale")
    )
    prediction_dfs = (
        missed_reports.predict_week(
            missed_reports.build_reporting_history(df), holdout_start
        )
        for df in (dated_df, truncated_df)
    )
    assert_same_rows(
        *(prediction_df.drop("missed") for prediction_df in prediction_dfs), rel=0
    )


@parametrize_sample_and_rough
def test_curves_are_assigned_to_nearest_centroid(spark, input_dir):
    areas_pdf = table("case_days", input_dir).query("entity != 'Nationwide'")
    counts_pdf = (
        areas_pdf.groupby(["entity", "week_start"])
        .new_cases.sum()
        .clip(lower=0)
        .unstack(fill_value=0)
    )
    counts_pdf = counts_pdf[counts_pdf.sum(axis=1) >= 100]
    curves_pdf = counts_pdf.div(counts_pdf.sum(axis=1), axis=0)

    result_pdf = (
        curve_clusters.cluster_incidence_curves(spark, input_dir)
        .toPandas()
        .set_index("entity")
        .sort_index()
    )
    assert result_pdf.cases.to_dict() == counts_pdf.sum(axis=1).to_dict()
    assert set(result_pdf.cluster_no) == set(range(5))
    centroids = curves_pdf.groupby(result_pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(curves_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(result_pdf)), result_pdf.cluster_no], abs=1e-9
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_no).mean() >= 0.99


def test_clustering_groups_curves_by_shape_regardless_of_scale(spark, tmp_path):
    curves = {
        f"{peak} {scale}": (make_gaussian_curve(peak, 50) * scale).tolist()
        for peak in (30, 100)
        for scale in (1, 1000)
    }
    result_df = curve_clusters.cluster_incidence_curves(
        spark, write_case_feed(tmp_path, curves)
    )
    clusters = dict(rows_of(result_df, "entity", "cluster_no"))
    assert (
        clusters["30 1"]
        == clusters["30 1000"]
        != clusters["100 1"]
        == clusters["100 1000"]
    )


def test_detects_known_waves_in_synthetic_curves(spark, tmp_path):
    weekly_seasonality = np.tile([0, 3, 1, 1, 1, 1, 0], 20)
    curves = {
        "two": make_gaussian_curve(30, 400) + make_gaussian_curve(80, 400) + 5,
        "rising again": make_gaussian_curve(30, 400)
        + make_gaussian_curve(145, 900)
        + 5,
        "weekends off": make_gaussian_curve(70, 400) * weekly_seasonality,
        "flat": np.random.default_rng(0).poisson(6, 140),
        "hardly any": np.eye(140, dtype=int)[50],
    }
    result_df = waves.segment_case_waves(
        spark,
        write_case_feed(
            tmp_path, {name: curve.tolist() for name, curve in curves.items()}
        ),
    )
    waves_by_entity = defaultdict(list)
    for entity, *wave in rows_of(
        result_df.orderBy("wave_no"),
        "entity",
        "onset_date",
        "peak_date",
        "end_date",
        "phase",
    ):
        waves_by_entity[entity].append(tuple(wave))

    assert waves_by_entity["two"] == [
        (day(0), day(30), day(54), "over"),
        (day(55), day(80), day(139), "falling"),
    ]
    assert [wave[3] for wave in waves_by_entity["rising again"]] == ["over", "ongoing"]
    assert len(waves_by_entity["weekends off"]) == len(waves_by_entity["flat"]) == 1
    assert abs(waves_by_entity["weekends off"][0][1] - day(70)).days <= 3
    assert "hardly any" not in waves_by_entity


@parametrize_sample_and_rough
def test_waves_match_brute_force_search(spark, input_dir):
    levels_df = waves.with_smoothed_level(case_days(DAILY_CASES.read(spark, input_dir)))

    def is_trough(curve: list[float], n: int) -> bool:
        threshold = max(curve[n] * 1.5, curve[n] + 2 * math.sqrt(curve[n] + 1))
        level_before = next(
            (
                level
                for level in reversed(curve[:n])
                if not curve[n] < level < threshold
            ),
            0,
        )
        level_after = next(
            (level for level in curve[n + 1 :] if not curve[n] <= level < threshold), 0
        )
        return level_before >= threshold and level_after >= threshold

    expected = []
    for entity, history_pdf in (
        levels_df.toPandas().sort_values("report_date").groupby("entity")
    ):
        curve = history_pdf.level.tolist()
        bounds = [0, *(n for n in range(len(curve)) if is_trough(curve, n)), len(curve)]
        for wave_no, (start, end) in enumerate(
            pairwise(bounds) if max(curve) >= 1 else [], start=1
        ):
            wave_pdf = history_pdf[start:end].set_index("report_date")
            dates = wave_pdf.index[0], wave_pdf.level.idxmax(), wave_pdf.index[-1]
            expected.append(
                (
                    entity,
                    wave_no,
                    *dates,
                    float(wave_pdf.level.max()),
                    int(wave_pdf.new_cases.sum()),
                )
            )
    assert_same_rows(waves.find_waves(levels_df).drop("phase"), expected)
