"""Brute-force reference implementation of scorecard development on a list of loans.

Nothing here pre-aggregates or uses the library's logic, so it can independently verify the library's optimisations.
"""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from oddsmith.config import CATEGORICAL_CANDIDATES, NUMERIC_CANDIDATES, TARGET

Binner = Callable[[object], str]


def prepare_loans(loans: Sequence[dict]) -> list[dict]:
    """Recode each loan's channel and cast its numeric candidate features to float."""
    channel_map = defaultdict(lambda: "THIRD_PARTY", {"R": "RETAIL", None: None})
    return [
        loan
        | {"channel": channel_map[loan["channel"]]}
        | {
            name: float(loan[name])
            for name in NUMERIC_CANDIDATES
            if loan[name] is not None
        }
        for loan in loans
    ]


def filter_labelled(
    loans: Sequence[dict], target: str = TARGET, **filters
) -> list[dict]:
    """Return the loans that have a non-null target and match the equality filters."""
    return [
        loan
        for loan in loans
        if loan[target] is not None and filters.items() <= loan.items()
    ]


def pairwise_gini(
    loans: Sequence[dict], column: str, target: str = TARGET
) -> float | None:
    """Compute the Gini coefficient as the mean of sign(good - bad) over all pairs of a good and a bad loan."""
    bad, good = (
        [
            loan[column]
            for loan in loans
            if loan[target] == y and loan[column] is not None
        ]
        for y in (1, 0)
    )
    return float(np.sign(np.subtract.outer(good, bad)).mean()) if bad and good else None


def ks_statistic(loans: Sequence[dict]) -> float:
    """Compute the Kolmogorov-Smirnov statistic by trying every score as the threshold."""
    bad, good = (
        np.array([loan["score"] for loan in loans if loan[TARGET] == y]) for y in (1, 0)
    )
    return max(
        abs(float((bad <= threshold).mean() - (good <= threshold).mean()))
        for threshold in {*bad, *good}
    )


def fine_bin_outcomes(
    sample: Sequence[dict], feature: str, target: str = TARGET
) -> dict[float, list[int]]:
    """Group target values into quantile bins, keyed by upper edge in ascending order."""
    pairs = sorted(
        (loan[feature], loan[target]) for loan in sample if loan[feature] is not None
    )
    if not pairs:
        return {}
    edges = [
        float(q)
        for q in statistics.quantiles(
            [Fraction(v) for v, _ in pairs], n=20, method="inclusive"
        )
    ]
    bins = defaultdict(list)
    for value, outcome in pairs:
        bins[
            min(
                (edge for edge in edges if value <= edge < pairs[-1][0]),
                default=math.inf,
            )
        ].append(outcome)
    return dict(bins)


def _smoothed_bad_rate(outcomes: list[int]) -> Fraction:
    return (sum(outcomes) + Fraction(1, 2)) / (len(outcomes) + 1)


def _adjacent_bin_pairs(bins: dict) -> list[tuple[Fraction, float, float]]:
    """Return (bad rate difference, lower edge, upper edge) for each pair of adjacent bins, closest first."""
    edges = list(bins)
    return sorted(
        (abs(_smoothed_bad_rate(bins[low]) - _smoothed_bad_rate(bins[high])), low, high)
        for low, high in zip(edges, edges[1:])
    )


def monotonic_groups(
    sample: Sequence[dict], feature: str, target: str = TARGET
) -> dict[float, list[int]]:
    """Merge adjacent fine bins until their bad rates are monotonic."""
    bins = fine_bin_outcomes(sample, feature, target)
    descending = (pairwise_gini(sample, feature, target) or 0) > 0
    for _ in list(bins):
        for _distance, low, high in _adjacent_bin_pairs(bins):
            rates = [_smoothed_bad_rate(bins[low]), _smoothed_bad_rate(bins[high])]
            if rates != sorted(rates, reverse=descending):
                bins[high] += bins.pop(low)
                break
    return bins


def coarse_groups(
    sample: Sequence[dict], feature: str, target: str = TARGET
) -> dict[float, list[int]]:
    """Merge the monotonic bins until each contains at least 5% of the binned loans and both classes."""
    bins = monotonic_groups(sample, feature, target)
    total_count = sum(map(len, bins.values()))
    for _ in list(bins)[1:]:
        for edge in sorted(bins, key=lambda edge: len(bins[edge])):
            if 20 * len(bins[edge]) < total_count or len(set(bins[edge])) == 1:
                low, high = next(
                    pair
                    for _distance, *pair in _adjacent_bin_pairs(bins)
                    if edge in pair
                )
                bins[high] += bins.pop(low)
                break
    return bins


def numeric_binner(edges: Sequence[float]) -> Binner:
    """Return a function that maps a numeric value to its bin label, given the finite bin edges."""
    edge_labels = [
        "-inf",
        *(np.format_float_positional(e + 0.0, 6, False, False, "-") for e in edges),
        "inf",
    ]

    def assign_bin(value) -> str:
        if value is None:
            return "MISSING"
        index = sum(edge < value for edge in edges)
        return f"{index:02}: ({edge_labels[index]}, {edge_labels[index + 1]}]"

    return assign_bin


def level_binner(level_to_bin: dict[str, str]) -> Binner:
    """Return a function that maps a categorical level to its bin label."""
    default_bin = "OTHER" if "OTHER" in level_to_bin.values() else "__UNSEEN__"
    return lambda value: level_to_bin.get(
        "MISSING" if value is None else value, default_bin
    )


def stored_binners(feature_bins: Sequence[dict]) -> dict[str, Binner]:
    """Build a binner for each row of ``feature_bins``, keyed by feature."""
    return {
        row["feature"]: (
            numeric_binner(row["edges"])
            if row["kind"] == "numeric"
            else level_binner({entry["level"]: entry["bin"] for entry in row["levels"]})
        )
        for row in feature_bins
    }


def fit_binners(sample: Sequence[dict], target: str = TARGET) -> dict[str, Binner]:
    """Fit a binner for each candidate feature on the sample."""
    binners = {
        name: numeric_binner(list(coarse_groups(sample, name, target))[:-1])
        for name in NUMERIC_CANDIDATES
    }
    for name in CATEGORICAL_CANDIDATES:
        counts = Counter(
            sorted("MISSING" if loan[name] is None else loan[name] for loan in sample)
        )
        rare_levels = {
            level: n
            for level, n in counts.items()
            if 50 * n < len(sample) and level != "MISSING"
        }
        rare_bin = (
            "OTHER"
            if 50 * sum(rare_levels.values()) >= len(sample)
            else counts.most_common(1)[0][0]
        )
        binners[name] = level_binner(
            {level: rare_bin if level in rare_levels else level for level in counts}
        )
    return binners


def fit_logistic(
    columns: Sequence[Sequence[float]], outcomes: Sequence[int]
) -> list[tuple[float, float, float, float]]:
    """Fit a logistic regression by IRLS; return (coefficient, standard error, z, p) per term, intercept first."""
    design = np.array([np.ones(len(outcomes)), *columns]).T
    y = np.array(outcomes)
    logits = np.zeros(len(y))
    for _ in range(15):
        probabilities = (1 + np.tanh(logits / 2)) / 2
        sqrt_weights = np.sqrt(probabilities * (1 - probabilities))
        pseudoinverse = np.linalg.pinv(design * sqrt_weights[:, None])
        coefs = pseudoinverse @ (
            logits * sqrt_weights + (y - probabilities) / sqrt_weights
        )
        logits = design @ coefs
    terms = []
    for coef, std_error in zip(
        coefs.tolist(), np.linalg.norm(pseudoinverse, axis=1).tolist(), strict=True
    ):
        p_value = 2 * statistics.NormalDist().cdf(-abs(coef / std_error))
        terms.append(
            (coef, std_error, coef / std_error, p_value if p_value >= 1e-9 else 0.0)
        )
    return terms


def clipped_log_odds(probability: float) -> float:
    """Return the log-odds of a probability clipped to [1e-6, 1 - 1e-6]."""
    return math.log(1 / (1 / sorted([1e-6, probability, 1 - 1e-6])[1] - 1))


def calibration(
    loans: Sequence[dict], target: str = TARGET
) -> tuple[float, float, float, float]:
    """Fit a logistic calibration on scored loans; return the intercept, the slope and their standard errors."""
    intercept, slope = fit_logistic(
        [[clipped_log_odds(loan["pd"]) for loan in loans]],
        [loan[target] for loan in loans],
    )
    return intercept[0], slope[0], intercept[1], slope[1]


def calibrated(probability: float, intercept: float, slope: float) -> float:
    """Return the calibrated point-in-time probability of default."""
    return 1 / (1 + math.exp(-intercept - slope * clipped_log_odds(probability)))


@dataclass
class Feature:
    """Bin labels and statistics of one feature on the training sample."""

    labels: list[str]
    woe: dict[str, float]
    iv: float
    csi: float

    @classmethod
    def measure(
        cls, labels: list[str], outcomes: list[int], years: list[int]
    ) -> Feature:
        """Compute the WoE, IV and median yearly CSI from overall and per-year bin counts."""
        counts = Counter(labels)
        by_outcome = Counter(zip(labels, outcomes))
        by_year = Counter(zip(labels, years))
        class_counts = Counter(outcomes)
        good, bad = (
            {
                b: (by_outcome[b, y] + 0.5) / (class_counts[y] + len(counts) / 2)
                for b in counts
            }
            for y in (0, 1)
        )
        woe = {
            b: math.log(good[b] / bad[b]) if counts[b] >= 500 else 0.0 for b in counts
        }
        yearly_csi = []
        for year, year_count in Counter(years).items():
            shares = [
                (
                    max(by_year[b, year] / year_count, 1e-4),
                    max(counts[b] / len(labels), 1e-4),
                )
                for b in counts
            ]
            yearly_csi.append(
                sum(
                    (actual - expected) * math.log(actual / expected)
                    for actual, expected in shares
                )
            )
        iv = sum((good[b] - bad[b]) * woe[b] for b in counts)
        return cls(labels, woe, round(iv, 4), statistics.median(yearly_csi))

    @property
    def column(self) -> list[float]:
        """The WoE-encoded value of each training loan."""
        return [self.woe[label] for label in self.labels]


class ReferenceDevelopment:
    """Reference implementation of feature screening, backward elimination and score scaling."""

    def __init__(
        self,
        sample: Sequence[dict],
        binners: dict[str, Binner] | None = None,
        target: str = TARGET,
    ):
        self.binners = binners or fit_binners(sample, target)
        self.outcomes = [loan[target] for loan in sample]
        years = [loan["orig_year"] for loan in sample]
        self.features = {
            name: Feature.measure(
                [binner(loan[name]) for loan in sample], self.outcomes, years
            )
            for name, binner in self.binners.items()
        }
        self.ranked = sorted(
            self.features, key=lambda name: (-self.features[name].iv, name)
        )
        self.screened: dict[str, tuple[str, str | None]] = {}
        for name in self.ranked:
            self.screened[name] = self._screen(name)
        self.dropped: dict[str, tuple[str, int]] = {}
        self.terms = self._eliminate(self.shortlist)
        self.selected = list(self.terms)[1:]

    @property
    def shortlist(self) -> list[str]:
        """The features that passed screening."""
        return [name for name, (reason, _) in self.screened.items() if reason == "kept"]

    def _screen(self, name: str) -> tuple[str, str | None]:
        feature = self.features[name]
        if feature.iv < 0.02 or round(feature.csi, 3) > 1:
            return ("unstable" if feature.csi > 1 else "low_iv"), None
        for other in self.shortlist:
            if (
                abs(statistics.correlation(feature.column, self.features[other].column))
                > 0.7
            ):
                return "correlated", other
        return "kept", None

    def fit(self, names: Sequence[str]) -> dict[str, tuple[float, float, float, float]]:
        """Fit a logistic regression on the named features and return its terms by name."""
        return dict(
            zip(
                ["const", *names],
                fit_logistic(
                    [self.features[name].column for name in names], self.outcomes
                ),
            )
        )

    def _eliminate(self, names: list[str]) -> dict:
        terms = self.fit(names) if names else {}
        by_p_value = sorted(names, key=lambda name: -terms[name][3])
        drop_candidates = [(name, "wrong_sign") for name in names if terms[name][0] > 0]
        drop_candidates += [
            (name, "not_significant") for name in by_p_value if terms[name][3] > 0.05
        ]
        if not drop_candidates:
            return terms
        self.dropped[drop_candidates[0][0]] = (
            drop_candidates[0][1],
            len(self.dropped) + 1,
        )
        return self._eliminate([name for name in names if name not in self.dropped])

    def inflation(self, names: Sequence[str]) -> dict[str, float]:
        """Compute variance inflation factors (VIF) as the diagonal of the inverse correlation matrix."""
        non_constant = [
            name for name in names if len(set(self.features[name].column)) > 1
        ]
        corr_matrix = np.atleast_2d(
            np.corrcoef([self.features[name].column for name in non_constant])
        )
        return dict.fromkeys(names, 1.0) | dict(
            zip(non_constant, np.linalg.inv(corr_matrix).diagonal().tolist())
        )

    def points(self, name: str, label: str) -> int:
        """Return the scorecard points for one bin of a feature."""
        k = len(self.selected)
        woe = self.features[name].woe.get(label, 0.0)
        doublings = (
            self.terms[name][0] * woe + (self.terms["const"][0] + math.log(50)) / k
        ) / math.log(2)
        return round(600 / k - 20 * doublings)

    def scored(self, loans: Sequence[dict]) -> list[dict]:
        """Return the loans with ``score`` and ``pd`` added."""
        scores = [
            sum(
                self.points(name, self.binners[name](loan[name]))
                for name in self.selected
            )
            for loan in loans
        ]
        return [
            loan | {"score": s, "pd": round(score_to_pd(s), 6)}
            for loan, s in zip(loans, scores, strict=True)
        ]


def score_to_pd(score: int) -> float:
    """Convert a score to a probability of default (600 points at 50:1 odds, 20 points to double the odds)."""
    return 1 / (1 + 50 * 2 ** ((score - 600) / 20))
