"""Early stopping spares the fits that would end too soon. All rows are made up for the tests."""

from types import SimpleNamespace

import pytest

from swellcast.models import boosting
from swellcast.models.boosting import REGRESSION, TrainingSet, TreeParams


@pytest.mark.parametrize(
    ("expected_stop", "lengths"),
    [
        (0, [20, 40, 80, 160, 320]),
        (11, [20, 40, 80, 160, 320]),
        (100, [125, 250]),
        (190, [238]),
        (800, [800]),
    ],
)
def test_expected_stop_changes_tree_counts_but_not_losses(
    expected_stop, lengths, monkeypatch
):
    loss_curve = [max(190 - n_trees, 0) for n_trees in range(1, 801)]
    tree_counts = []

    def fake_fit(_, params):
        tree_counts.append(params.n_estimators)
        return SimpleNamespace(
            loss_per_round=lambda _: loss_curve[: params.n_estimators]
        )

    monkeypatch.setattr(TrainingSet, "fit", fake_fit)
    monkeypatch.setattr(boosting, "as_examples", lambda df, _: df)
    training_set = TrainingSet(REGRESSION, None, None)
    _, losses = training_set.fit_until_stalled(TreeParams(), None, expected_stop)
    assert (tree_counts, losses) == (lengths, loss_curve[:200])
