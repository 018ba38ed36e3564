"""Rank the candidates of logged hyperparameter searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from swellcast.functions.formulas import finite_or_null, with_formulas
from swellcast.operators.ordering import with_rank_in_group
from swellcast.operators.skew import TASK_ROWS
from swellcast.operators.splits import FOLDS

# Ties are broken in favour of this model family, then by family name.
PREFERRED_FAMILY = "hist_gradient_boosting"

# Scores are compared to this many decimals so that floating-point noise cannot affect the ranking.
SCORE_DECIMALS = 9

_FAMILY_KEY = ["search_id", "family"]
_CANDIDATE_KEY = [*_FAMILY_KEY, "candidate"]


def candidate_scores(trials_df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Aggregate fold scores into one row per candidate.

    The mean and standard deviation are null unless every fold has a finite score. Each fold uses its
    latest trial, even if it failed. ``scoring`` and ``params`` come from the candidate's latest trial.
    """
    score_cols = [f"fold_{fold}" for fold in range(num_folds)]
    latest_trials_df = trials_df.groupBy(*_CANDIDATE_KEY).agg(
        *(
            expr(
                f"max_by({finite_or_null('score')}, if(fold = {fold}, trial_id, NULL)) AS {name}"
            )
            for fold, name in enumerate(score_cols)
        ),
        expr("max_by(scoring, trial_id) AS scoring"),
        expr("max_by(params, trial_id) AS params"),
    )
    summary_formulas = {
        "scored_folds": " + ".join(f"int({name} IS NOT NULL)" for name in score_cols),
        "mean_score": f"({' + '.join(score_cols)}) / {num_folds}",
    }
    sum_of_squares = " + ".join(f"power({name} - mean_score, 2)" for name in score_cols)
    score_args = ", ".join(score_cols)
    is_constant = (
        f"mean_score IS NOT NULL AND least({score_args}) = greatest({score_args})"
    )
    std_formula = {
        "std_score": f"if({is_constant}, 0D, sqrt(({sum_of_squares}) / {num_folds}))"
    }
    return with_formulas(latest_trials_df, summary_formulas, std_formula).drop(
        *score_cols
    )


def rank_candidates(
    trials_df: DataFrame, num_folds: int = FOLDS, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Rank candidates by mean score within each search and family; ties go to the earlier one."""
    output_cols = [*_CANDIDATE_KEY, "scored_folds", "mean_score", "std_score"]
    order_by = [F.round("mean_score", SCORE_DECIMALS).desc(), "candidate"]
    candidates_df = candidate_scores(trials_df, num_folds).select(*output_cols)
    ranked_df = with_rank_in_group(
        candidates_df, _FAMILY_KEY, order_by, "rank", task_rows
    )
    return ranked_df.selectExpr(
        *output_cols, "nvl2(mean_score, int(rank), NULL) AS rank"
    )


def leaderboard(trials_df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return the best candidate per search and family, flagging the top family with ``is_best``."""
    entry_struct = (
        "struct(candidate, scoring, mean_score AS cv_score, params AS best_params)"
    )
    sort_key = f"struct(-round(mean_score, {SCORE_DECIMALS}), candidate)"
    family_rank = f"""row_number() OVER (
        PARTITION BY search_id
        ORDER BY round(best.cv_score, {SCORE_DECIMALS}) DESC, family != '{PREFERRED_FAMILY}', family
    )"""
    return (
        candidate_scores(trials_df, num_folds)
        .filter("mean_score IS NOT NULL")
        .groupBy(*_FAMILY_KEY)
        .agg(expr(f"min_by({entry_struct}, {sort_key}) AS best"))
        .selectExpr(
            *_FAMILY_KEY,
            "best.candidate",
            "best.scoring",
            "best.cv_score",
            "if(best.scoring = 'neg_rmse', -best.cv_score, NULL) AS cv_rmse",
            "best.best_params",
            f"{family_rank} = 1 AS is_best",
        )
    )


def search_outcomes(leaderboard_df: DataFrame) -> DataFrame:
    """Aggregate a :func:`leaderboard` to one row per search, with its winner and all entries."""
    entry_struct = "struct(family, candidate, scoring, cv_score, cv_rmse, best_params)"
    return leaderboard_df.groupBy("search_id").agg(
        expr(f"max_by({entry_struct}, is_best) AS winner"),
        expr(f"sort_array(collect_list({entry_struct})) AS leaderboard"),
    )
