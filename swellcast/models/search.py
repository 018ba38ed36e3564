"""Random hyperparameter search with time series cross-validation.

MLlib's ``CrossValidator`` would train on rows later than those it validates on, so the folds are
run here: each fold fits its preprocessor once, then trains all candidates concurrently. Each fit
uses early stopping on its fold's validation loss. The best candidate is then refitted on the full
training set, using the mean of its best tree counts across folds.
"""

import dataclasses
import functools
import itertools
import logging
import math
import random
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swellcast.models.asset_codes import AssetEncoding
from swellcast.models.boosting import (
    CLASSIFICATION,
    CLASSIFIER_TREES,
    HISTOGRAM_TREES,
    REGRESSION,
    SEED,
    SUBSAMPLED_TREES,
    Model,
    Task,
    TrainingSet,
    TreeParams,
    best_round,
    choose_fit_parallelism,
    training_set,
)
from swellcast.models.preparation import VECTOR
from swellcast.models.progress import SearchProgress, Trial
from swellcast.models.validation import MIN_ROUNDS, fit_validated
from swellcast.operators.metrics import classification_metrics, regression_metrics
from swellcast.operators.splits import FOLDS, Split, build_expanding_folds
from swellcast.runtime import cached, run_concurrently
from swellcast.schema import CLASS, LABEL
from swellcast.sources.outputs import create_report_df
from swellcast.sources.tables import TRIAL_SCHEMA

log = logging.getLogger(__name__)

# Maximum number of folds cached at once, and maximum number of concurrent fits per fold.
CONCURRENT_FOLDS = 3
CONCURRENT_FITS = 4


@dataclass(frozen=True)
class LogUniform:
    """A log-uniform distribution between ``low`` and ``high``."""

    low: float
    high: float


@dataclass(frozen=True)
class SearchBudget:
    """Limits on search cost. ``None`` uses the family's default number of draws or trees."""

    draws: int | None = None
    folds: int = FOLDS
    max_rounds: int | None = None
    # Successive halving: only the top half of each family advances to the next, larger fold. With
    # five folds this costs about a quarter as much, but may prune a candidate that needs more data.
    halving: bool = False

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1 for limit in (self.draws, self.max_rounds)
        ):
            raise ValueError(
                f"A search needs at least one draw and one tree, got {self}"
            )


FULL_BUDGET = SearchBudget()
# Uses all folds, with draws and trees capped to finish in a minute or two on one machine.
STANDARD_BUDGET = SearchBudget(draws=3, max_rounds=20)
# Small enough to run a job end to end in seconds.
QUICK_BUDGET = SearchBudget(draws=2, folds=2, max_rounds=5)


@dataclass(frozen=True)
class ModelFamily:
    """A model type and its hyperparameter search space."""

    name: str
    base: TreeParams
    space: Mapping[str, LogUniform | Sequence[int | None]]
    draws: int

    def candidates(self, budget: SearchBudget, seed: int = SEED) -> list[TreeParams]:
        """Sample candidates. For a given seed, a smaller budget draws a prefix of a larger one."""
        rng = random.Random(seed)

        def sample(options: LogUniform | Sequence[int | None]) -> float | None:
            if isinstance(options, LogUniform):
                return math.exp(
                    rng.uniform(math.log(options.low), math.log(options.high))
                )
            return rng.choice(options)

        return [
            dataclasses.replace(
                self.base,
                **{name: sample(options) for name, options in self.space.items()},
            ).limited_to(budget.max_rounds)
            for _ in range(budget.draws or self.draws)
        ]


# Search space and default number of draws for each model family.
REGRESSION_FAMILIES = (
    ModelFamily(
        "hist_gradient_boosting",
        HISTOGRAM_TREES,
        {
            "learning_rate": LogUniform(0.005, 0.2),
            "max_depth": [3, 4, 5, 6, None],
            "max_leaf_nodes": range(31, 255),
            "min_samples_leaf": range(20, 200),
            "max_bins": range(128, 255),
        },
        draws=25,
    ),
    ModelFamily(
        "gradient_boosting",
        SUBSAMPLED_TREES,
        {
            "learning_rate": LogUniform(0.01, 0.2),
            "n_estimators": range(200, 1200),
            "max_depth": range(2, 6),
            "subsample": LogUniform(0.6, 1.0),
            "min_samples_leaf": range(5, 100),
        },
        draws=35,
    ),
)
CLASSIFIER_FAMILY = ModelFamily(
    "hist_gradient_boosting",
    CLASSIFIER_TREES,
    {
        "learning_rate": LogUniform(0.01, 0.2),
        "max_depth": [3, 4, 5, 6, None],
        "max_leaf_nodes": range(15, 127),
        "min_samples_leaf": range(10, 200),
        "max_bins": range(64, 255),
    },
    draws=40,
)


@dataclass(frozen=True)
class Objective:
    """The value to maximize: the SQL expression ``score`` over ``metrics`` of the ``outcome``."""

    name: str
    task: Task
    outcome: str
    metrics: Callable[[DataFrame], DataFrame]
    score: str


NEG_RMSE = Objective("neg_rmse", REGRESSION, LABEL, regression_metrics, "-rmse")
BALANCED_ACCURACY = Objective(
    "balanced_accuracy",
    CLASSIFICATION,
    CLASS,
    classification_metrics,
    "balanced_accuracy",
)


@dataclass(frozen=True)
class FamilyResult:
    """A model family's candidates, each with one trial per fold it was evaluated on."""

    name: str
    candidates: list[TreeParams]
    trials: list[list[Trial]]

    @property
    def fold_scores(self) -> list[list[float]]:
        """Each candidate's validation scores."""
        return [
            [trial.score for trial in candidate_trials]
            for candidate_trials in self.trials
        ]

    @property
    def scores(self) -> list[float]:
        """Each candidate's mean score."""
        return [statistics.fmean(scores) for scores in self.fold_scores]

    @property
    def best_score(self) -> float:
        """The highest mean score among candidates evaluated on every fold."""
        return self.scores[self.best]

    @property
    def best_params(self) -> TreeParams:
        """The best candidate's parameters, with the tree count averaged across its folds."""
        mean_rounds = statistics.fmean(trial.rounds for trial in self.trials[self.best])
        return self.candidates[self.best].limited_to(
            max(math.ceil(mean_rounds), MIN_ROUNDS)
        )

    @property
    def best(self) -> int:
        """The index of the best candidate evaluated on every fold. Ties go to the first."""
        rank_keys = list(zip(map(len, self.fold_scores), self.scores))
        return rank_keys.index(max(rank_keys))

    def spending(self) -> dict[str, int]:
        """Return the budget used: the number of draws and folds, and the largest tree limit."""
        return {
            "draws": len(self.candidates),
            "folds": len(self.fold_scores[self.best]),
            "max_rounds": max(params.n_estimators for params in self.candidates),
        }


@dataclass(frozen=True)
class SearchResult:
    """All scores, the best family, and its best candidate refitted on the full training set."""

    objective: Objective
    folds: list[Split]
    families: list[FamilyResult]
    winner: FamilyResult
    model: Model

    def trials(self, spark: SparkSession, search_id: int = 0) -> DataFrame:
        """Return the trial log, with one row per candidate and fold."""
        records = [
            {
                "search_id": search_id,
                "scoring": self.objective.name,
                "family": family.name,
                "candidate": candidate_index,
                "fold": fold_index,
                "params": dataclasses.asdict(params.limited_to(trial.rounds)),
                "score": trial.score,
            }
            for family in self.families
            for candidate_index, params in enumerate(family.candidates)
            for fold_index, trial in enumerate(family.trials[candidate_index])
        ]
        rows = [
            {"trial_id": trial_id, **record} for trial_id, record in enumerate(records)
        ]
        return create_report_df(spark, rows, TRIAL_SCHEMA)


class _CrossValidator:
    """Evaluates candidates on folds, skipping trials that are already recorded."""

    def __init__(
        self, objective: Objective, encoding: AssetEncoding, progress: SearchProgress
    ) -> None:
        self._objective = objective
        self._encoding = encoding
        self._progress = progress

    def trials(self, fold: Split, candidates: Sequence[TreeParams]) -> list[Trial]:
        """Return each candidate's trial on ``fold``, running any that are pending."""
        pending = [
            params
            for params in candidates
            if self._progress.trial(fold, params) is None
        ]
        if pending:
            with training_set(
                fold.train, self._objective.task, self._encoding
            ) as train_set:
                vectors = train_set.preparation.vectorize(fold.test)
                with cached(
                    vectors.select(VECTOR, self._objective.outcome), on_disk=True
                ) as valid_df:
                    fit = functools.partial(self._fit, fold, train_set, valid_df)
                    fit_tasks = [functools.partial(fit, params) for params in pending]
                    spark = valid_df.sparkSession
                    vector_size = train_set.preparation.vector_size
                    parallelism = choose_fit_parallelism(
                        spark, fold.train_rows, CONCURRENT_FITS, vector_size
                    )
                    run_concurrently(spark, fit_tasks, parallelism)
        return [self._progress.trial(fold, params) for params in candidates]

    def _fit(
        self, fold: Split, train: TrainingSet, valid_df: DataFrame, params: TreeParams
    ) -> None:
        model, losses = train.fit_until_stalled(params, valid_df)
        objective = self._objective
        rounds = best_round(losses)
        predictions = model.first_rounds(rounds).predict_vectors(valid_df)
        (score,) = objective.metrics(predictions).selectExpr(objective.score).first()
        tuned_params = params.limited_to(rounds)
        log.info(
            "%s %.6f by %s on %d rows",
            objective.name,
            score,
            tuned_params,
            fold.train_rows,
        )
        self._progress.record(fold, params, Trial(score, rounds))


def _select_top_half(
    candidates: Sequence[TreeParams], trials: Mapping[TreeParams, Sequence[Trial]]
) -> list[TreeParams]:
    ranked = sorted(
        candidates, key=lambda params: -sum(trial.score for trial in trials[params])
    )
    return ranked[: math.ceil(len(ranked) / 2)]


def random_search(
    train: DataFrame,
    objective: Objective,
    families: Sequence[ModelFamily],
    budget: SearchBudget = FULL_BUDGET,
    encoding: AssetEncoding = AssetEncoding.MEAN_TARGET,
    progress_path: str | None = None,
) -> SearchResult:
    """Evaluate each family's candidates on expanding folds of ``train`` and refit the best one.

    Ties go to the family listed first. With a ``progress_path``, an interrupted search resumes
    from its completed trials, and a rerun with more draws fits only the new candidates.
    """
    if not families:
        raise ValueError("A search needs at least one model family.")
    folds = build_expanding_folds(train, budget.folds)
    progress = SearchProgress(train, [objective.name, encoding.value], progress_path)
    validator = _CrossValidator(objective, encoding, progress)
    remaining_by_family = sampled_by_family = [
        family.candidates(budget) for family in families
    ]
    trials = {params: [] for params in itertools.chain(*sampled_by_family)}
    for fold_batch in itertools.batched(folds, 1 if budget.halving else len(folds)):
        active_params = list(dict.fromkeys(itertools.chain(*remaining_by_family)))
        fold_tasks = [
            functools.partial(validator.trials, fold, active_params)
            for fold in fold_batch
        ]
        fold_rows = fold_batch[-1].train_rows * min(len(active_params), CONCURRENT_FITS)
        parallelism = choose_fit_parallelism(
            train.sparkSession, fold_rows, CONCURRENT_FOLDS
        )
        for fold_trials in run_concurrently(
            train.sparkSession, fold_tasks, parallelism
        ):
            for params, trial in zip(active_params, fold_trials):
                trials[params].append(trial)
        remaining_by_family = [
            _select_top_half(candidates, trials) for candidates in remaining_by_family
        ]

    results = [
        FamilyResult(family.name, candidates, [trials[params] for params in candidates])
        for family, candidates in zip(families, sampled_by_family)
    ]
    best_family = max(results, key=lambda result: result.best_score)
    best_params = best_family.best_params
    log.info("Refitting the best candidate of %s: %s", best_family.name, best_params)
    model = fit_validated(
        train,
        objective.task,
        best_params,
        encoding,
        fewest_rounds=best_params.n_estimators,
    )
    return SearchResult(objective, folds, results, best_family, model)
