"""Configuration for a study run."""

import json
from dataclasses import dataclass
from typing import Self

from halfstar.models.bias import Shrinkage
from halfstar.models.evaluation import OBJECTIVE_RMSE
from halfstar.models.tuning import LAMBDAS
from halfstar.operators.sampling import SampleSpec
from halfstar.operators.splits import HOLDOUT_SAMPLE_SPEC, TEST_SAMPLE_SPEC
from halfstar.sources.archives import MemberNames


@dataclass(frozen=True)
class StudySettings:
    """Settings for zip members, holdout and test sampling, the lambda grid and the target RMSE."""

    members: MemberNames = MemberNames()
    holdout: SampleSpec = HOLDOUT_SAMPLE_SPEC
    test: SampleSpec = TEST_SAMPLE_SPEC
    lambdas: tuple[float, ...] = LAMBDAS
    objective: float = OBJECTIVE_RMSE

    @property
    def grid(self) -> list[Shrinkage]:
        return [Shrinkage.mixed(penalty) for penalty in self.lambdas]

    def to_dict(self) -> dict:
        specs = {"holdout": self.holdout, "test": self.test}
        return {
            "members": self.members._asdict(),
            **{
                name: {"share": str(spec.share), "seed": spec.seed}
                for name, spec in specs.items()
            },
            "lambdas": self.lambdas,
            "objective": self.objective,
        }

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse settings from JSON in the :meth:`to_dict` format; missing keys use defaults."""
        parsers = {
            "members": lambda members: MemberNames(
                **{k: tuple(v) for k, v in members.items()}
            ),
            "holdout": lambda spec: SampleSpec(**spec),
            "test": lambda spec: SampleSpec(**spec),
            "lambdas": lambda values: tuple(map(float, values)),
            "objective": float,
        }
        overrides = json.loads(text)
        if unknown_keys := sorted(overrides.keys() - parsers.keys()):
            raise ValueError(f"the study has no settings {unknown_keys}")
        return cls(**{name: parsers[name](value) for name, value in overrides.items()})
