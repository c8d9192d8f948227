"""A points-based scorecard with its scaling, calibration and JSON serialization."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from oddsmith.config import TARGET
from oddsmith.functions.risk import log_odds
from oddsmith.model.baseline import Baseline
from oddsmith.model.bins import (
    CategoricalBins,
    NumericBins,
    bins_from_document,
    bins_to_document,
)
from oddsmith.model.scaling import Scaling


@dataclass(frozen=True)
class Calibration:
    """Point-in-time log-odds as ``a + b`` times the scorecard's log-odds, fitted on the sample role ``window``."""

    a: float
    b: float
    window: str | None = None

    def apply(self, probability: Column) -> Column:
        """Convert a through-the-cycle probability to a point-in-time probability."""
        return 1 / (1 + exp(-(self.a + self.b * log_odds(probability))))


@dataclass(frozen=True)
class Characteristic:
    """A scorecard feature: its bins, its coefficient, and the points and weight of evidence (WoE) of each bin."""

    bins: NumericBins | CategoricalBins
    coefficient: float
    points: Mapping[str, int]
    woe: Mapping[str, float] = field(default_factory=dict)

    @property
    def feature(self) -> str:
        """The name of the binned column."""
        return self.bins.feature


@dataclass(frozen=True)
class Scorecard:
    """Everything needed to score a loan, and the ``target`` column that the scores predict.

    A scorecard without characteristics represents a failed training run. One without a ``baseline``, such as
    an analyst-maintained scorecard, is monitored against the training sample of the portfolio it scores.
    """

    characteristics: tuple[Characteristic, ...] = ()
    intercept: float = 0.0
    neutral_points: int = 0
    scaling: Scaling = Scaling()
    calibration: Calibration | None = None
    target: str = TARGET
    baseline: Baseline | None = None

    @property
    def features(self) -> list[str]:
        """The scorecard's feature names, in stored order."""
        return [characteristic.feature for characteristic in self.characteristics]

    @property
    def bins(self) -> list[NumericBins | CategoricalBins]:
        """The bin definitions of the scorecard's features."""
        return [characteristic.bins for characteristic in self.characteristics]

    def point_in_time(self, probability: Column) -> Column:
        """Return the calibrated probability, or null if the scorecard has no calibration."""
        if self.calibration is None:
            return lit(None).cast("double")
        return self.calibration.apply(probability)

    def to_document(self) -> dict[str, Any]:
        """Serialize the scorecard to a JSON-compatible dict, excluding the names of its rare levels."""
        return {
            "target": self.target,
            "features": self.features,
            "scaling": asdict(self.scaling),
            "factor": self.scaling.factor,
            "offset": self.scaling.offset,
            "intercept": self.intercept,
            "neutral_points": self.neutral_points,
            "characteristics": {
                characteristic.feature: {
                    **bins_to_document(characteristic.bins),
                    "coefficient": characteristic.coefficient,
                    "points": dict(characteristic.points),
                    "woe": dict(characteristic.woe),
                }
                for characteristic in self.characteristics
            },
            "calibration": asdict(self.calibration) if self.calibration else None,
            "baseline": asdict(self.baseline) if self.baseline else None,
        }

    @classmethod
    def from_document(
        cls,
        document: Mapping[str, Any],
        rare_levels: Mapping[str, tuple[str, ...] | DataFrame] | None = None,
    ) -> Scorecard:
        """Deserialize the output of :meth:`to_document`. ``rare_levels`` must cover every feature that has any."""
        characteristics = []
        for feature in document["features"]:
            entry = document["characteristics"][feature]
            bins = bins_from_document(feature, entry, (rare_levels or {}).get(feature))
            characteristics.append(
                Characteristic(
                    bins, entry["coefficient"], entry["points"], entry["woe"]
                )
            )
        return cls(
            characteristics=tuple(characteristics),
            intercept=document["intercept"],
            neutral_points=document["neutral_points"],
            scaling=Scaling(**document["scaling"]),
            calibration=(
                Calibration(**document["calibration"])
                if document["calibration"]
                else None
            ),
            target=document.get("target", TARGET),
            baseline=(
                Baseline(**document["baseline"]) if document.get("baseline") else None
            ),
        )
