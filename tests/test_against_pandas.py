"""Compare queries with pandas reference implementations on the synthetic edge-case tables."""

import itertools
import json
import math

import numpy as np
import pandas as pd
import pytest

from swellcast.plans.profile import write_profile
from swellcast.queries import (
    dashboard,
    indicators,
    inputs,
    monitoring,
    preparation,
    profiling,
)
from swellcast.schema import (
    AMOUNTS,
    ASSET,
    BAR_COLUMNS,
    BAR_KEY,
    LABEL,
    MEASURES,
    SCORE,
)

BANDS = ["Calm seas", "Keep watch", "High alert"]


@pytest.fixture(scope="module")
def check(spark, odd_dir):
    """Return a function that checks a query's result, comparing only the expected columns."""

    def assert_query_matches(query, expected, keys):
        assert_same(query(spark, odd_dir), expected, keys)

    return assert_query_matches


def assert_same(actual_df, expected, keys):
    expected = pd.DataFrame(expected).sort_values(keys, ignore_index=True)
    actual = actual_df.toPandas().sort_values(keys, ignore_index=True)[expected.columns]
    assert len(expected)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-6, atol=1e-9
    )


def mask_non_finite(values):
    return values.where(np.isfinite(values))


def rank_top_five(values, name):
    ranked = values.dropna().rename(name).reset_index()
    top = ranked.sort_values([name, ranked.columns[0]], ascending=[False, True]).head(5)
    return top.assign(rank=range(1, 6))


@pytest.fixture(scope="module")
def typed(spark, odd_dir):
    pdf = inputs.typed(spark, odd_dir).toPandas()
    return pdf.sort_values(["date", "row_id"], ignore_index=True)


@pytest.fixture(scope="module")
def bars(spark, odd_dir):
    """Return clean bars with an independently computed label and 30-bar rolling volatility."""
    pdf = inputs.bars(spark, odd_dir).toPandas().sort_values(BAR_KEY, ignore_index=True)
    returns = (
        np.log(pdf.close.clip(lower=1e-9))
        .groupby(pdf[ASSET])
        .diff()
        .groupby(pdf[ASSET])
    )
    pdf[LABEL] = returns.transform(
        lambda group: group.rolling(7).apply(pd.Series.std).shift(-7)
    )
    return pdf.assign(
        naive=returns.transform(lambda group: group.rolling(30, 2).std()).fillna(0)
    )


@pytest.fixture(scope="module")
def log(odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/forecasts.parquet")
    finite_columns = {
        name: mask_non_finite(pdf[name]) for name in ("close", "market_cap", SCORE)
    }
    return pdf.assign(**finite_columns).sort_values(
        ["date", "scored_at", "forecast_id"]
    )


@pytest.fixture(scope="module")
def standing(log):
    return log.drop_duplicates(BAR_KEY, keep="last")


@pytest.fixture(scope="module")
def pairs(standing, bars):
    return standing.merge(bars[[*BAR_KEY, LABEL, "naive"]]).dropna(
        subset=[SCORE, LABEL]
    )


@pytest.fixture(scope="module")
def views(odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/dashboard_views.parquet")
    mode = pdf.focus_mode.where(
        pdf.focus_mode.isin(["Large caps", "Smaller caps"]), "All assets"
    )
    return pdf.assign(
        threshold=mask_non_finite(pdf.threshold).fillna(0.05), focus_mode=mode
    )


def test_indicators(check, bars):
    def lag(values, periods=1):
        return values.groupby(bars[ASSET]).shift(periods)

    def compute_rolling(values, window_size, statistic=pd.Series.mean):
        by_asset = values.groupby(bars[ASSET])
        return by_asset.transform(
            lambda group: group.rolling(window_size, 1).apply(statistic)
        )

    def check_columns(query, **columns):
        values = {name: mask_non_finite(column) for name, column in columns.items()}
        check(query, bars[BAR_KEY].assign(**values), BAR_KEY)

    close = bars.close
    price_range = bars.high - bars.low
    dates = pd.to_datetime(bars.date).dt
    gaps = [(price - lag(close)).abs() for price in (bars.high, bars.low)]
    true_range = np.maximum(price_range, np.maximum(*gaps))
    turnover = bars.volume / (bars.market_cap + 1e-9)
    check_columns(
        indicators.range_indicators,
        price_range=price_range,
        normalized_range=price_range / (close + 1e-9),
        body_size=close - bars.open,
        true_range=true_range,
        atr_14=compute_rolling(true_range, 14),
    )
    check_columns(
        indicators.liquidity_indicators,
        liquidity_ratio=bars.volume / (price_range + 1e-6),
        volume_to_market_cap=turnover,
        liquidity_trend_5=compute_rolling(turnover, 5),
        log_market_cap=np.log(bars.market_cap + 1e-9),
    )
    check_columns(
        indicators.calendar_features,
        date_ordinal=bars.date.map(lambda date: date.toordinal()),
        day_of_week=dates.weekday,
        week_of_year=dates.isocalendar().week.astype(int),
        month=dates.month,
        year=dates.year,
        days_since_listing=bars.groupby(ASSET).cumcount(),
    )
    momentum_columns = {
        f"momentum_{periods}": close / lag(close, periods) - 1 for periods in (3, 7)
    }
    check_columns(indicators.returns_and_momentum, **momentum_columns)
    bandwidth = (
        4
        * compute_rolling(close, 20, pd.Series.std)
        / (compute_rolling(close, 20) + 1e-9)
    )
    check_columns(indicators.rolling_close_stats, bollinger_bandwidth_20=bandwidth)

    def z_score(window):
        differences = window.iloc[-1] - window
        return differences.mean() / (differences.std() + 1e-9)

    check_columns(
        indicators.volume_indicators,
        volume_zscore_7=compute_rolling(bars.volume, 7, z_score),
    )


def test_seasonality(check, bars):
    pdf = bars.dropna(subset=LABEL)
    pdf = pdf.assign(high=pdf[LABEL] >= pdf[LABEL].quantile(0.8))
    dates = pd.to_datetime(pdf.date).dt
    fields = {
        "day_of_week": dates.weekday,
        "week_of_year": dates.isocalendar().week.astype(int),
        "month": dates.month,
        "year": dates.year,
    }
    keys = ["calendar_field", "field_value"]
    unpivoted = pd.concat(
        pdf.assign(calendar_field=name, field_value=v) for name, v in fields.items()
    )
    expected = unpivoted.groupby(keys, as_index=False).agg(
        row_count=(LABEL, "size"),
        asset_count=(ASSET, "nunique"),
        mean_volatility=(LABEL, "mean"),
        share_high=("high", "mean"),
    )
    check(indicators.volatility_seasonality, expected, keys)


def test_profile_rankings(check, typed):
    missing_pct = (
        typed[BAR_COLUMNS].isna().mean().mul(100).round(2).rename_axis("column_name")
    )
    check(profiling.missing_profile, rank_top_five(missing_pct, "missing_pct"), "rank")
    by_asset = typed.groupby(ASSET)
    check(
        profiling.top_market_caps,
        rank_top_five(by_asset.market_cap.last(), "market_cap"),
        "rank",
    )
    volatility = by_asset.close.agg(
        lambda closes: mask_non_finite(closes.ffill() / closes.ffill().shift() - 1)
        .rolling(7)
        .std()
        .mean()
    )
    check(
        profiling.top_mean_volatility,
        rank_top_five(volatility, "mean_volatility"),
        "rank",
    )


def test_report_chart_tables(spark, odd_dir, typed, tmp_path):
    write_profile(inputs.typed(spark, odd_dir), str(tmp_path))

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    top_assets = rank_top_five(typed.groupby(ASSET).market_cap.last(), "cap")[ASSET]
    closes = (
        typed[typed[ASSET].isin(top_assets)]
        .dropna(subset="close")
        .groupby(BAR_KEY)
        .close
    )
    prices = closes.agg(mean_close="mean", quote_count="size").reset_index()
    assert_same(read_output("price_trends"), prices, BAR_KEY)

    returns = np.log(typed.close.clip(lower=1e-9)).groupby(typed[ASSET]).diff().dropna()
    counts, edges = np.histogram(returns, 100)
    histogram = {"bin": range(100), "lower_edge": edges[:-1], "return_count": counts}
    assert_same(read_output("return_histogram"), histogram, "bin")
    points = np.linspace(edges[0], edges[-1], 200)
    bandwidth = returns.std() * len(returns) ** -0.2
    kernels = np.exp(
        -((np.subtract.outer(points, returns.to_numpy()) / bandwidth) ** 2) / 2
    )
    density = {
        "point": range(200),
        "density": kernels.mean(1) / (bandwidth * math.sqrt(math.tau)),
    }
    assert_same(read_output("return_density"), density, "point")

    keys = ["measure_a", "measure_b"]
    non_null = typed[MEASURES].notna().astype(int)
    matrices = {
        "pair_rows": non_null.T @ non_null,
        "correlation": typed[MEASURES].corr(),
    }
    stacked = {name: matrix.stack() for name, matrix in matrices.items()}
    assert_same(
        read_output("correlations"), pd.DataFrame(stacked).reset_index(names=keys), keys
    )
    # The table has fewer rows than the sample size, so every row is sampled.
    assert_same(read_output("volume_cap_sample"), typed[["row_id", *AMOUNTS]], "row_id")


def test_imputation_audit(check, typed):
    quotes = typed.assign(**{ASSET: typed[ASSET].str.strip()}).drop_duplicates(BAR_KEY)
    expected = []
    for (asset, group), measure in itertools.product(quotes.groupby(ASSET), MEASURES):
        is_valid = group[measure] > (0 if measure in AMOUNTS else -math.inf)
        needs_fill = ~is_valid & group.date.notna()
        valid_neighbor_count = (
            is_valid.cummax().astype(int) + is_valid[::-1].cummax()
        )[needs_fill]
        if group.date.count():
            expected.append(
                {
                    ASSET: asset,
                    "measure": measure,
                    "bars": group.date.count(),
                    "unreadable": group[measure][needs_fill].isna().sum(),
                    "non_positive": group[measure][needs_fill].count(),
                    "interpolated": sum(valid_neighbor_count == 2),
                    "edge_filled": sum(valid_neighbor_count == 1),
                    "left_null": sum(valid_neighbor_count == 0),
                    "longest_bad_run": max(
                        sum(run) for _, run in itertools.groupby(needs_fill)
                    ),
                }
            )
    check(preparation.repair_audit, expected, [ASSET, "measure"])


def test_asset_coverage(check, bars):
    gaps = pd.to_datetime(bars.date).groupby(bars[ASSET]).diff().dt.days.fillna(1) - 1
    by_asset = bars.assign(gap=gaps).groupby(ASSET, as_index=False)
    expected = by_asset.agg(
        first_date=("date", "min"),
        last_date=("date", "max"),
        bars=("date", "size"),
        labelled_bars=(LABEL, "count"),
        missing_days=("gap", "sum"),
        longest_gap_days=("gap", "max"),
    )
    has_labels = expected.labelled_bars > 0
    check(
        preparation.asset_coverage,
        expected.assign(list_position=has_labels.cumsum()[has_labels]),
        ASSET,
    )


def test_search_rankings_and_json_export(check, odd_dir, tmp_path, monkeypatch):
    keys = ["search_id", "family", "candidate"]
    trials = pd.read_parquet(f"{odd_dir}/search_trials.parquet").sort_values("trial_id")
    latest = trials.drop_duplicates([*keys, "fold"], keep="last")
    scores = (
        latest.assign(score=mask_non_finite(latest.score)[latest.fold.between(0, 4)])
        .groupby(keys)
        .score
    )
    ranking = scores.agg(
        scored_folds="count", mean_score="mean", std_score=lambda s: s.std(ddof=0)
    )
    ranking.loc[ranking.scored_folds < 5, ["mean_score", "std_score"]] = math.nan
    ranking["rank"] = (
        ranking.mean_score.round(9).groupby(keys[:2]).rank("first", ascending=False)
    )
    check(monitoring.candidate_ranking, ranking.reset_index(), keys)

    leaderboard = (
        ranking[ranking["rank"] == 1].mean_score.rename("cv_score").reset_index()
    )
    tiebreak_keys = {"hist_gradient_boosting": ""}
    leaderboard = leaderboard.sort_values(
        "family", key=lambda names: names.replace(tiebreak_keys)
    )
    rank = (
        leaderboard.cv_score.round(9)
        .groupby(leaderboard.search_id)
        .rank("first", ascending=False)
    )
    monkeypatch.setattr(monitoring, "scratch_path", lambda *_: str(tmp_path))
    check(monitoring.model_leaderboard, leaderboard.assign(is_best=rank == 1), keys)
    lines = [
        line
        for part in tmp_path.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    winners = {
        row["search_id"]: row["winner"]["family"] for row in map(json.loads, lines)
    }
    assert winners == leaderboard[rank == 1].set_index("search_id").family.to_dict()


def test_focus_sets_and_view_alert_counts(check, standing, views):
    latest = standing.drop_duplicates(ASSET, keep="last")[[ASSET, "market_cap", SCORE]]
    focus_sets = {
        "All assets": latest,
        "Large caps": latest.sort_values(
            ["market_cap", ASSET], ascending=[False, True]
        ).head(12),
        "Smaller caps": latest[latest.market_cap <= latest.market_cap.median()],
    }
    members = pd.concat(pdf.assign(focus_mode=mode) for mode, pdf in focus_sets.items())
    check(dashboard.focus_sets, members, ["focus_mode", ASSET])
    counts = [
        {
            "view_id": view.view_id,
            "focus_assets": len(focus_sets[view.focus_mode]),
            "breach_count": sum(focus_sets[view.focus_mode][SCORE] >= view.threshold),
            "share_high": np.mean(latest[SCORE] >= view.threshold),
        }
        for view in views.itertuples()
    ]
    check(dashboard.view_alert_counts, counts, "view_id")


def test_daily_snapshots_and_high_volatility_periods(check, standing):
    snapshots = [
        {
            "date": date,
            "asset_count": len(scores),
            **{
                f"{name}_volatility": scores.agg(name)
                for name in ("mean", "max", "median")
            },
            "share_high": np.mean(scores >= 0.05),
        }
        for date in standing.date.unique()
        for scores in [
            standing[standing.date <= date].drop_duplicates(ASSET, keep="last")[SCORE]
        ]
    ]
    check(dashboard.daily_market_snapshots, snapshots, "date")
    periods = [
        {
            ASSET: asset,
            "start_date": run.date.min(),
            "end_date": run.date.max(),
            "forecast_count": len(run),
            "peak_volatility": run[SCORE].max(),
            "peak_date": run.date[run[SCORE].idxmax()],
            "ongoing": run.date.max() == group.date.max(),
        }
        for asset, group in standing.groupby(ASSET)
        for is_high in [group[SCORE] >= 0.05]
        for _, run in group[is_high].groupby((~is_high).cumsum())
    ]
    check(dashboard.turbulence_windows, periods, [ASSET, "start_date"])


def test_forecast_evaluation_metrics(check, pairs, views):
    keys = ["predicted_band", "realized_band"]
    edges = [-math.inf, 0.02, 0.05, math.inf]
    bands = [
        pd.cut(pairs[name], edges, right=False, labels=BANDS) for name in (SCORE, LABEL)
    ]
    counts = pd.crosstab(*bands, dropna=False)
    row_normalized = counts.div(counts.sum(axis=1), axis=0)
    shares = pd.DataFrame({"n": counts.stack(), "share": row_normalized.stack()})
    confusion = shares.reset_index(names=keys).astype(dict.fromkeys(keys, str))
    check(monitoring.risk_band_confusion, confusion, keys)

    sweep = [
        {
            "threshold": threshold,
            "view_count": count,
            "alerts": sum(pairs[SCORE] >= threshold),
            "events": sum(pairs[LABEL] >= threshold),
            "hits": (
                true_positives := sum(pairs[[SCORE, LABEL]].min(axis=1) >= threshold)
            ),
            "precision": true_positives / max(sum(pairs[SCORE] >= threshold), 1),
            "recall": true_positives / max(sum(pairs[LABEL] >= threshold), 1),
        }
        for threshold, count in views.threshold.value_counts().items()
    ]
    check(monitoring.alert_threshold_sweep, sweep, "threshold")

    errors = pairs[[SCORE, "naive"]].sub(pairs[LABEL], axis=0)
    rmse = np.sqrt((errors**2).groupby(pairs[ASSET]).mean())
    skill = errors[SCORE].groupby(pairs[ASSET]).agg(n="size", bias="mean")
    skill = skill.assign(
        rmse=rmse[SCORE], skill=1 - rmse[SCORE] / rmse.naive[rmse.naive >= 1e-12]
    )
    check(monitoring.asset_forecast_skill, skill.reset_index(), ASSET)


def test_release_comparison_and_serving_skew(check, log, bars):
    served = log.drop_duplicates(["model_name", *BAR_KEY], keep="last")
    joined = served.merge(bars, on=BAR_KEY, suffixes=("", "_clean"))
    scored = joined.assign(error=(joined[SCORE] - joined[LABEL]).abs())
    errors = scored.pivot(index=BAR_KEY, columns="model_name", values="error")
    releases = (
        log.groupby("model_name").scored_at.min().sort_values(kind="stable").index
    )
    comparisons = [
        {
            "model_name": current,
            "previous_model_name": previous,
            "shared_bars": len(paired_errors),
            "mae": paired_errors[current].mean(),
            "previous_mae": paired_errors[previous].mean(),
            "closer_share": np.mean(paired_errors[current] < paired_errors[previous]),
        }
        for previous, current in itertools.pairwise(releases)
        if len(paired_errors := errors.reindex(columns=[previous, current]).dropna())
    ]
    check(monitoring.release_comparison, comparisons, "model_name")

    def compute_skew(release, feature):
        matched = joined[joined.model_name == release]
        total = sum(served.model_name == release)
        value_pairs = matched[[feature, f"{feature}_clean"]].dropna().to_numpy()
        relative_diffs = [
            abs(a - b) / max(abs(a), abs(b)) if a != b else 0 for a, b in value_pairs
        ]
        return {
            "model_name": release,
            "feature": feature,
            "forecast_count": total,
            "unknown_bars": total - len(matched),
            "missing_when_served": matched[f"{feature}_clean"].count()
            - len(value_pairs),
            "compared_values": len(value_pairs),
            "differing_values": sum(diff > 0.001 for diff in relative_diffs),
            "largest_gap": max(relative_diffs, default=math.nan),
        }

    skews = [
        compute_skew(release, name)
        for release in releases
        for name in ("close", "market_cap")
    ]
    check(monitoring.serving_skew, skews, ["model_name", "feature"])
