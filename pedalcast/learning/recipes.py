"""What the experiment varies: the factors of a run and the settings of a model."""

import math
import random
from dataclasses import dataclass
from itertools import product

from pedalcast.domain import MEASURES, CATEGORICAL_FEATURES, SEED, WEATHER_FEATURES

# The levels of each factor, as the run log spells them.
LOGISTIC, BOOSTED = MODELS = ("LR", "GBT")
WEIGHTS, UNDERSAMPLING, OVERSAMPLING = BALANCINGS = ("Weights", "RUS", "ROS")
NO_CATEGORIES, ONE_HOT = CATEGORY_HANDLINGS = ("Drop", "OHE")
HORIZONS = ("t=0", "t-1h", "t-2h")

FACTORS = ("modelo", "desbalanceo", "categorica")

# The settings that a search chooses, with their types.
HYPERPARAMETER_TYPES = {
    "reg_param": "double",
    "elastic_net_param": "double",
    "max_depth": "int",
    "max_iter": "int",
}

Hyperparameters = dict[str, float | int]

# What a model uses where no search has chosen: no penalty, or 20 trees of depth 5.
DEFAULT_HYPERPARAMETERS: Hyperparameters = {
    "reg_param": 0.0,
    "elastic_net_param": 0.0,
    "max_depth": 5,
    "max_iter": 20,
}

# The lowest and highest value that a search tries. reg_param is drawn on a logarithmic scale.
SEARCH_RANGES = {
    "reg_param": (1e-4, 1.0),
    "elastic_net_param": (0.0, 1.0),
    "max_depth": (2, 7),
    "max_iter": (10, 25),
}


@dataclass(frozen=True)
class Recipe:
    """One way to train a model. An unknown level means no balancing, or no categories."""

    modelo: str
    desbalanceo: str | None = WEIGHTS
    categorica: str | None = ONE_HOT
    temporal: str = HORIZONS[0]

    @property
    def weather_inputs(self) -> tuple[str, ...]:
        """The weather features back to the recipe's horizon."""
        return WEATHER_FEATURES[: len(MEASURES) * (HORIZONS.index(self.temporal) + 1)]

    @property
    def category_inputs(self) -> tuple[str, ...]:
        """The categories to encode."""
        return CATEGORICAL_FEATURES if self.categorica == ONE_HOT else ()

    @property
    def run_name(self) -> str:
        """The model and the position of both levels, such as ``run_GBT_B3_C1``."""
        balancing = BALANCINGS.index(self.desbalanceo) + 1
        handling = CATEGORY_HANDLINGS.index(self.categorica) + 1
        return f"run_{self.modelo}_B{balancing}_C{handling}"


# The full factorial design: twelve runs.
FACTORIAL_DESIGN = tuple(
    Recipe(*levels) for levels in product(MODELS, BALANCINGS, CATEGORY_HANDLINGS)
)


def sample_hyperparameters(
    modelo: str, trials: int, seed: int = SEED
) -> list[Hyperparameters]:
    """The settings of a random search.

    They are all drawn in advance, so the trials can run at once and every run tries the same ones.
    """
    draw = random.Random(seed)

    def penalty() -> Hyperparameters:
        exponent = draw.uniform(*map(math.log10, SEARCH_RANGES["reg_param"]))
        l1_share = draw.uniform(*SEARCH_RANGES["elastic_net_param"])
        return {"reg_param": 10**exponent, "elastic_net_param": l1_share}

    def ensemble() -> Hyperparameters:
        return {
            name: draw.randint(*SEARCH_RANGES[name])
            for name in ("max_depth", "max_iter")
        }

    return [penalty() if modelo == LOGISTIC else ensemble() for _ in range(trials)]
