"""Learner hyperparameters and the four candidate models compared during training."""

from dataclasses import dataclass, replace

from staycast.runtime import SEED

# Relative weight of churned customers in models that upweight the positive class.
CHURN_WEIGHT = 3.0


@dataclass(frozen=True, kw_only=True)
class Learner:
    """Base learner config. ``balanced`` gives both classes equal total weight before ``churn_weight`` is applied."""

    balanced: bool = True
    churn_weight: float = 1.0


@dataclass(frozen=True, kw_only=True)
class Logistic(Learner):
    """L2-regularized logistic regression, minimizing ``0.5 * ||weights||^2 + loss_weight * sum(log_loss)``."""

    loss_weight: float = 0.5
    max_iterations: int = 1000


@dataclass(frozen=True, kw_only=True)
class Forest(Learner):
    """Random forest with bootstrap sampling and ``sqrt(num_features)`` random candidate features per split."""

    trees: int = 300
    max_depth: int = 10
    min_leaf_rows: int = 5
    seed: int = SEED


@dataclass(frozen=True, kw_only=True)
class Boosting(Learner):
    """Newton boosting on log loss. ``trees_per_scan`` is the number of trees started in each scan of the data."""

    trees: int = 400
    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 0.8
    leaf_penalty: float = 1.0
    min_leaf_hessian: float = 1.0
    trees_per_scan: float = 4
    seed: int = SEED


# Order matters: it also breaks ties when selecting the champion model.
MODELS: dict[str, Learner] = {
    "Logistic_Regression": Logistic(),
    "Random_Forest": Forest(),
    "Boosted_Depthwise": Boosting(
        balanced=False, churn_weight=CHURN_WEIGHT, row_share=0.8
    ),
    "Boosted_Leafwise": Boosting(max_leaves=63),
}


def with_sequential_trees(learner: Learner) -> Learner:
    """Configure a boosting learner to build one tree at a time. This takes 28 times as many scans as the default."""
    return (
        replace(learner, trees_per_scan=1 / (learner.max_depth + 1))
        if isinstance(learner, Boosting)
        else learner
    )
