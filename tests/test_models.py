"""Tests for model training, persistence, hyperparameter search and explainability."""

import dataclasses
import logging
import math
import random
import re

import pytest
from pyspark.ml.linalg import SparseVector

from swellcast.models import boosting, search, validation
from swellcast.models.asset_codes import PRIOR_ROWS, AssetEncoding
from swellcast.models.boosting import CLASSIFICATION, Model, TreeParams, fit_model
from swellcast.models.calibration import best_sharpness
from swellcast.models.explanation import explain_forecasts
from swellcast.models.importance import permutation_importance, with_donors
from swellcast.models.preparation import SLOTS, VECTOR, Preprocessor
from swellcast.operators.labels import with_class
from swellcast.operators.metrics import regression_metrics
from swellcast.operators.splits import chronological_split
from swellcast.schema import BAR_KEY, LABEL, SCORE, MissingColumnsError
from tests.builders import SMALL_TREE_PARAMS, column, day, table
from tests.comparison import assert_same_rows

SYNTHETIC_SCHEMA = f"crypto_name string, date date, signal double, noise double, fixed int, {LABEL} double"

SINGLE_TREE_FAMILY = search.ModelFamily(
    "single",
    TreeParams(max_depth=3, n_estimators=1),
    {"min_samples_leaf": range(50, 350)},
    draws=4,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data whose label depends only on ``signal`` (strongly) and the asset (weakly)."""
    rng = random.Random(0)
    rows = []
    for i in range(3000):
        signal, asset = rng.random(), i % 3
        label = 0.1 * signal + 0.02 * asset
        rows.append((f"Coin {asset}", day(i // 3), signal, rng.random(), 1, label))
    return table(spark, SYNTHETIC_SCHEMA, rows)


@pytest.fixture(scope="module", params=list(AssetEncoding))
def planted_model(planted, request):
    params = TreeParams(max_depth=4, n_estimators=2)
    return fit_model(planted, params=params, encoding=request.param)


def _collect_predictions(model, df):
    return model.predict(df).select(*BAR_KEY, *model.task.outputs).toArrow()


def test_reloaded_model_resolves_features_by_name(
    spark, planted_model, planted, tmp_path
):
    planted_model.save(str(tmp_path))
    reordered_df = planted.selectExpr(
        "7 AS extra", *reversed(planted.drop(LABEL).columns)
    )
    predictions = _collect_predictions(Model.load(spark, str(tmp_path)), reordered_df)
    assert_same_rows(predictions, _collect_predictions(planted_model, planted))


def test_reloaded_classifier_makes_same_predictions(spark, planted, tmp_path):
    model = fit_model(with_class(planted, 0.1), CLASSIFICATION, SMALL_TREE_PARAMS)
    assert model.preparation.input_names == ["signal", "noise", "fixed", "crypto_name"]
    model.save(str(tmp_path))
    reloaded = Model.load(spark, str(tmp_path))
    assert_same_rows(
        _collect_predictions(reloaded, planted), _collect_predictions(model, planted)
    )


def test_best_sharpness_calibrates_predicted_odds_to_observed_odds(spark):
    # The predicted odds are 3 to 1, and the observed odds are 9 to 1.
    rows = [*[(0.75, 1), (0.25, 0)] * 9, (0.75, 0), (0.25, 1), (0.0, 0), (1.0, 0)]
    scored_df = table(spark, "probability double, high_volatility int", rows)
    assert (best_sharpness(scored_df), best_sharpness(scored_df.limit(0))) == (2, 1)


def test_calibration_is_saved_and_improves_probabilities_without_changing_classes(
    spark, planted, tmp_path
):
    split = chronological_split(with_class(planted, 0.1))
    validation.fit_validated(split.train, CLASSIFICATION, SMALL_TREE_PARAMS).save(
        str(tmp_path)
    )
    model = Model.load(spark, str(tmp_path))
    assert model.sharpness > 1 and model.preparation.train_rows == split.train_rows
    calibrated_pdf, raw_pdf = (
        variant.predict(split.test).orderBy(*BAR_KEY).toPandas()
        for variant in (model, dataclasses.replace(model, sharpness=1.0))
    )
    assert calibrated_pdf.predicted_high.equals(raw_pdf.predicted_high)
    brier_scores = [
        ((pdf.probability - pdf.high_volatility) ** 2).mean()
        for pdf in (calibrated_pdf, raw_pdf)
    ]
    assert brier_scores[0] < brier_scores[1]


def test_load_rejects_partially_overwritten_model(
    spark, model, planted_model, tmp_path
):
    model.save(str(tmp_path))
    planted_model.trees.write().overwrite().save(f"{tmp_path}/trees")
    with pytest.raises(ValueError, match="partly replaced"):
        Model.load(spark, str(tmp_path))


def test_null_features_and_unseen_assets_are_scored(spark, planted_model):
    (row,) = planted_model.predict(
        table(spark, SYNTHETIC_SCHEMA, [{"crypto_name": "New"}])
    ).collect()
    assert math.isfinite(row[SCORE])


def test_missing_column_model_or_training_data_raises_descriptive_error(
    spark, planted_model, planted, tmp_path
):
    with pytest.raises(MissingColumnsError, match="noise"):
        planted_model.predict(planted.drop("noise"))
    with pytest.raises(FileNotFoundError, match="No saved model"):
        Model.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no labelled training rows"):
        fit_model(planted.limit(0))


def test_preprocessor_is_fitted_on_training_rows_only(model, split):
    features_pdf = split.train.select(*model.preparation.fills).toPandas()
    assert model.preparation.fills == pytest.approx(
        features_pdf.median().to_dict(), rel=1e-12
    )
    assert model.preparation.flagged == list(
        features_pdf.columns[features_pdf.isna().any()]
    )
    assert model.preparation.train_rows == split.train_rows
    assets_df = split.train.select("crypto_name").distinct()
    assert column(model.preparation.assets.table, "crypto_name") == column(
        assets_df, "crypto_name"
    )


def test_nulls_are_median_imputed_and_flagged_if_seen_in_training(spark):
    signals = (1e-9, 2.0, 1e5, None)
    train_df = table(
        spark,
        SYNTHETIC_SCHEMA,
        [("A", day(n), x, None, 7, 0.5) for n, x in enumerate(signals)],
    )
    preprocessor = Preprocessor.fit(train_df, LABEL, AssetEncoding.MEAN_TARGET)
    df = table(spark, SYNTHETIC_SCHEMA, [("A", day(0), 3.0, 4.0, 5), ("A", day(1))])
    vectors = [
        list(vector) for vector in column(preprocessor.vectorize(df), VECTOR, "date")
    ]
    assert vectors == [[3, 4, 5, 0, 0.5], [2, 0, 7, 1, 0.5]]
    assert [preprocessor.slot_behind(position) for position in range(5)] == [
        0,
        1,
        2,
        0,
        3,
    ]


@pytest.mark.parametrize("encoding", list(AssetEncoding))
def test_informative_missingness_is_learned_saved_and_attributed_to_its_feature(
    planted, encoding, tmp_path
):
    # The feature is constant when present, so only its missing indicator separates the rows.
    df = planted.selectExpr(
        *BAR_KEY,
        "noise",
        "if(signal < 0.3, NULL, 1) AS gappy",
        f"nvl2(gappy, 0D, 1D) AS {LABEL}",
    )
    fit_model(df, params=SMALL_TREE_PARAMS.limited_to(1), encoding=encoding).save(
        str(tmp_path)
    )
    model = Model.load(df.sparkSession, str(tmp_path))
    assert regression_metrics(model.predict(df)).first().mae == pytest.approx(
        0, abs=1e-9
    )
    top_ranked = permutation_importance(model, df, repeats=1).where("rank = 1").first()
    assert (top_ranked.feature, top_ranked.importance) == (
        "gappy",
        pytest.approx(2, abs=0.2),
    )
    attribution = explain_forecasts(model, df.where("gappy IS NULL"), count=1).first()
    assert (attribution.feature, attribution.value, attribution.effect) == (
        "gappy",
        None,
        pytest.approx(1),
    )


def test_target_encoding_of_training_rows_uses_earlier_months_only(spark):
    rows = [
        ("A", day(0), 1.0),
        ("A", day(1), 2.0),
        ("A", day(70), 6.0),
        ("B", day(70), 7.0),
    ]
    train_df = table(spark, f"crypto_name string, date date, {LABEL} double", rows)
    preprocessor = Preprocessor.fit(train_df, LABEL, AssetEncoding.MEAN_TARGET)

    def collect_encodings(fitting):
        return [
            value
            for (value,) in column(
                preprocessor.encode(train_df, fitting), SLOTS, *BAR_KEY
            )
        ]

    def smoothed_mean(*labels):
        return (sum(labels) + 4 * PRIOR_ROWS) / (len(labels) + PRIOR_ROWS)

    assert collect_encodings(fitting=True) == [
        smoothed_mean(),
        smoothed_mean(),
        smoothed_mean(1, 2),
        smoothed_mean(),
    ]
    assert collect_encodings(fitting=False) == [smoothed_mean(1, 2, 6)] * 3 + [
        smoothed_mean(7)
    ]


def _make_synthetic_df(spark, num_rows, label_expr):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id % 20) AS crypto_name",
        "date_add(DATE'2021-01-01', int(id DIV 20)) AS date",
        *(
            f"rand({seed}) AS {name}"
            for seed, name in ((10, "x"), (20, "y"), (30, "z"))
        ),
        f"{label_expr} AS {LABEL}",
    )


def test_boosting_stops_early_on_random_labels(spark):
    params = TreeParams(max_depth=3, n_estimators=200)
    model = validation.fit_validated(
        _make_synthetic_df(spark, 12_000, "rand(99)"), params=params
    )
    assert (
        model.rounds < params.n_estimators / 4
        and model.preparation.train_rows == 12_000
    )


def test_boosting_outperforms_single_tree_on_smooth_signal(spark):
    split = chronological_split(_make_synthetic_df(spark, 4_000, "(x + y + z) / 10"))
    params = TreeParams(learning_rate=0.3, max_depth=2, n_estimators=25)
    boosted = validation.fit_validated(split.train, params=params)
    single_tree = fit_model(split.train, params=params.limited_to(1))
    boosted_metrics, tree_metrics = (
        regression_metrics(m.predict(split.test)).first()
        for m in (boosted, single_tree)
    )
    assert boosted_metrics.mae < tree_metrics.mae / 2


@pytest.mark.parametrize("task", [boosting.REGRESSION, CLASSIFICATION])
def test_truncated_model_matches_fit_with_fewer_rounds(planted, task):
    with boosting.training_set(with_class(planted, 0.1), task) as train_set:
        larger, smaller = (
            train_set.fit(SMALL_TREE_PARAMS.limited_to(num_trees))
            for num_trees in (3, 2)
        )
    assert_same_rows(
        _collect_predictions(larger.first_rounds(2), planted),
        _collect_predictions(smaller, planted),
    )


def test_search_with_early_stopping_refits_on_all_rows_with_reported_rounds(
    spark, tmp_path
):
    df = _make_synthetic_df(spark, 12_000, "(x + y) / 10 + rand(99)")
    params = TreeParams(max_depth=2, n_estimators=30)
    family = search.ModelFamily("only", params, {"learning_rate": [0.3]}, draws=1)
    result = search.random_search(
        df, search.NEG_RMSE, [family], search.SearchBudget(folds=2)
    )
    result.model.save(str(tmp_path))
    root_nodes_df = spark.read.parquet(f"{tmp_path}/trees/data").where(
        "nodeData.id = 0"
    )
    rounds = result.winner.best_params.as_map()["n_estimators"]
    assert column(root_nodes_df.select("nodeData.rawCount"), "rawCount") == [
        12_000
    ] * int(rounds)
    assert validation.MIN_ROUNDS <= rounds < 30


def test_one_hot_vectors_are_sparse_and_support_high_cardinality(spark):
    df = _make_synthetic_df(spark, 2_001, "x").selectExpr(
        "string(monotonically_increasing_id()) AS crypto_name", "date", "x", LABEL
    )
    model = fit_model(
        df, params=SMALL_TREE_PARAMS.limited_to(1), encoding=AssetEncoding.ONE_HOT
    )
    vector = model.preparation.vectorize(df).first()[VECTOR]
    assert isinstance(vector, SparseVector) and (vector.size, len(vector.indices)) == (
        2_002,
        2,
    )


def test_each_repeat_permutes_all_rows_using_different_buckets(planted):
    encoded_df = planted.selectExpr("*", f"array(signal) AS {SLOTS}")
    paired_df = with_donors(encoded_df, rings=5, repeats=2, seed=1)
    pdf = paired_df.selectExpr(
        "repeat", "ring", f"{SLOTS}[0] AS own", "donor[0] AS given"
    ).toPandas()
    assert (pdf.own != pdf.given).all()
    assert all(
        sorted(group.own) == sorted(group.given) for _, group in pdf.groupby("repeat")
    )
    assert (pdf.groupby("own").ring.nunique() == 2).mean() == pytest.approx(
        0.8, abs=0.05
    )


def test_permutation_importance_ranks_signal_first(planted_model, planted, capsys):
    importance_df = permutation_importance(planted_model, planted)
    importance_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    by_feature = {row.feature: row for row in importance_df.collect()}
    assert [by_feature[name].rank for name in ("signal", "crypto_name")] == [1, 2]
    assert (by_feature["fixed"].importance, by_feature["fixed"].std) == (0, 0)
    # Permuting a feature lowers R-squared by twice the fraction of variance it explains.
    assert by_feature["signal"].importance == pytest.approx(1.5, abs=0.15)
    metrics = regression_metrics(planted_model.predict(planted)).first()
    assert (
        by_feature["noise"].baseline_r2,
        by_feature["noise"].test_rows,
    ) == pytest.approx((metrics.r2, metrics.n))
    recomputed_df = permutation_importance(
        planted_model, planted.repartition(5, "noise")
    )
    assert_same_rows(recomputed_df.toArrow(), importance_df.toArrow(), 1e-12)


def test_feature_effect_equals_forecast_change_when_feature_is_nulled(
    spark, planted_model
):
    def make_df(**overrides):
        base_rows = [
            {"crypto_name": f"Coin {n}", "date": day(n), "signal": 0.95}
            for n in range(3)
        ]
        return table(
            spark,
            SYNTHETIC_SCHEMA,
            [{**row, "fixed": 5, **overrides} for row in base_rows],
        )

    def predict_by_date(**overrides):
        return dict(
            planted_model.predict(make_df(**overrides)).select("date", SCORE).collect()
        )

    baseline_scores = predict_by_date()
    expected = {
        (date, feature): baseline_scores[date] - score
        for feature in ("signal", "fixed", "crypto_name")
        for date, score in predict_by_date(**{feature: None}).items()
        if score != baseline_scores[date]
    }
    attributions = explain_forecasts(planted_model, make_df()).collect()
    assert sorted(row.rank for row in attributions) == sorted([1, 2, 3] * 3)
    nonzero_attributions = [row for row in attributions if row.effect]
    assert {
        (row.date, row.feature): row.effect for row in nonzero_attributions
    } == expected
    assert {row.date: row[SCORE] for row in nonzero_attributions} == baseline_scores
    assert {
        (row.rank, row.feature, row.value, row.typical_value)
        for row in nonzero_attributions
    } == {
        (1, "signal", 0.95, planted_model.preparation.fills["signal"]),
        (2, "crypto_name", None, None),
    }


@pytest.mark.parametrize(
    "family", [*search.REGRESSION_FAMILIES, search.CLASSIFIER_FAMILY]
)
def test_candidates_are_deterministic_and_within_search_space(family):
    candidates = family.candidates(search.FULL_BUDGET)
    assert len(set(candidates)) == family.draws
    assert family.candidates(search.SearchBudget(draws=3)) == candidates[:3]
    for params in candidates:
        for name, options in family.space.items():
            value = getattr(params, name)
            if isinstance(options, search.LogUniform):
                assert options.low <= value <= options.high
            else:
                assert value in options


def test_search_refits_best_candidate_and_breaks_ties_by_family_order(spark, planted):
    stump = TreeParams(max_depth=1, n_estimators=1)
    families = [
        search.ModelFamily(name, stump, {"max_depth": [depth]}, draws=1)
        for name, depth in {"weak": 1, "strong": 3, "twin": 3}.items()
    ]
    result = search.random_search(
        planted, search.NEG_RMSE, families, search.SearchBudget(folds=2)
    )
    assert result.winner.name == "strong"
    assert result.model.preparation.train_rows == planted.count()
    assert result.trials(spark).count() == 6


def test_successive_halving_promotes_best_candidates_to_later_folds(planted):
    budget = search.SearchBudget(folds=3, halving=True)
    family = search.random_search(
        planted, search.NEG_RMSE, [SINGLE_TREE_FAMILY], budget
    ).winner
    by_first_score = sorted(family.fold_scores, reverse=True)
    assert sorted(map(len, by_first_score[:2])) == [2, 3]
    assert [len(scores) for scores in by_first_score[2:]] == [1, 1]
    assert len(family.fold_scores[family.candidates.index(family.best_params)]) == 3


def test_search_resumes_from_completed_fits_unless_data_changed(
    planted, tmp_path, caplog
):
    caplog.set_level(logging.INFO, search.log.name)

    def run_search(df, draws):
        """Run a search and return the fold scores and the number of fits executed."""
        caplog.clear()
        settings = {
            "budget": search.SearchBudget(draws, folds=2),
            "progress_path": str(tmp_path),
        }
        result = search.random_search(
            df, search.NEG_RMSE, [SINGLE_TREE_FAMILY], **settings
        )
        return result.winner.fold_scores, caplog.text.count(search.NEG_RMSE.name)

    initial_scores, fit_count = run_search(planted, draws=1)
    assert fit_count == 2
    resumed_scores, fit_count = run_search(planted, draws=2)
    assert (resumed_scores[:1], len(resumed_scores), fit_count) == (
        initial_scores,
        2,
        2,
    )
    changed_scores, fit_count = run_search(
        planted.withColumn(LABEL, 2 * planted[LABEL]), draws=1
    )
    assert changed_scores != initial_scores and fit_count == 2


def test_search_requires_at_least_one_family_and_draw(planted):
    with pytest.raises(ValueError, match="at least one model family"):
        search.random_search(planted, search.NEG_RMSE, [])
    with pytest.raises(ValueError, match="at least one draw"):
        search.SearchBudget(draws=0)


def test_max_leaf_nodes_is_converted_to_max_depth():
    unlimited = TreeParams(max_depth=None)
    depths = [
        dataclasses.replace(unlimited, max_leaf_nodes=n).depth
        for n in (31, 32, 33, None)
    ]
    assert depths == [5, 5, 6, 30]
    reported = dataclasses.replace(unlimited, max_leaf_nodes=33).as_map()
    assert reported["max_depth"] == 6 and "max_leaf_nodes" not in reported


def test_early_stopping_triggers_after_ten_rounds_without_improvement():
    assert (
        boosting.early_stopping_round([1 - 1e-3 * num_trees for num_trees in range(50)])
        is None
    )
    assert boosting.early_stopping_round([3, 2, 1] + [1 - 5e-8] * 20) == 13
    assert boosting.early_stopping_round([1] * 10) is None
