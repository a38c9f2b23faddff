"""Resample a corpus to match target domain weights, using soft domain assignments.

Document ``i`` has ``t[i]`` tokens and posterior ``p[i][d]`` for domain ``d``. With sampling rates
``r[i]``, the expected token count of that domain is ``sum(r[i] * t[i] * p[i][d])``. The rates are
fitted by projected gradient descent on the squared errors between these totals and the targets,
each normalised by domain size. With documents weighted by token count, each step subtracts the dot
product of ``p[i]`` and a small update vector from ``r[i]``, then clips it to the allowed range.

Each step is therefore a single aggregation over a narrow table. Rates are never stored or joined,
as they can be recomputed from the posterior and the steps. Only built-in expressions are used.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
)

from fleetweave.functions.hashing import uniform_hash
from fleetweave.llm.common.frames import (
    with_columns_once,
    nested_literal,
    unpack_row,
    pack_row,
    materialize,
    text_or_empty,
    split_words,
)
from fleetweave.llm.filters.domains import DomainClassifier

Steps = list[list[float]]


@dataclass(frozen=True)
class MixingSettings:
    """Settings for fitting and sampling a domain mixture.

    The target token count is ``size`` times that of the corpus, and sampling rates are capped at
    ``max_rate``. If ``base_domain`` is set, ``size`` scales that domain's token count instead, and
    the other targets follow from their relative weights. A base domain that is absent from the
    corpus or has no weight is ignored.

    Fitting stops when every domain is within ``tolerance`` of its target, as a fraction of the
    mixture, or when the relative improvement in squared error falls below ``tolerance``. It warns
    if it has not converged after ``max_steps``. ``seed`` controls the stochastic rounding of rates
    to copy counts.
    """

    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0
    base_domain: str | None = None


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with ``target_tokens`` and ``expected_tokens`` per domain."""

    classifier: DomainClassifier
    settings: MixingSettings
    steps: Steps
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    _members: DataFrame

    @property
    def rates(self) -> DataFrame:
        """Each fitted row's ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies``."""
        return self._with_copies(self._members).drop("draw")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` at the fitted rates, emitting each row unchanged zero or more times."""
        copies_df = self._with_copies(
            _compute_domain_posteriors(docs, self.classifier, self.settings.seed)
        )
        return unpack_row(
            copies_df.select("row", explode(array_repeat(lit(0), "copies")))
        )

    def _with_copies(self, posteriors_df: DataFrame) -> DataFrame:
        rates_df = with_columns_once(
            posteriors_df, rate=_sampling_rate(self.steps, self.settings)
        )
        return rates_df.withColumn(
            "copies", floor(col("rate") + col("draw")).cast("int")
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    settings: MixingSettings = MixingSettings(),
) -> Mixture:
    """Fit a sampling rate for each row of ``docs`` so that domain token counts match ``weights``.

    Tokens are the whitespace-separated words of the full text. A domain with no weight has a target
    of 0. Weights of domains absent from the corpus are redistributed among the others; if no
    weighted domain remains, all rates stay at ``size``. Infeasible targets get the closest
    least-squares fit.

    A null or empty text has zero tokens and the same posterior as a text with no markers. Duplicate
    rows are all counted and get the same number of copies. ``doc_id`` may be null, other columns
    are ignored, and empty input produces no rates.
    """
    if not weights or min(weights.values()) < 0 or not sum(weights.values()):
        raise ValueError("Weights must not be negative, and one must be positive")
    scored_df = _compute_domain_posteriors(docs, classifier, settings.seed)
    posteriors_df = materialize(
        scored_df.select("row.doc_id", "n_tokens", "posterior", "draw")
    ).frame
    domains = classifier.domains
    total_tokens, *domain_sizes = _token_weighted_sums(
        posteriors_df, lit(1.0), *_posterior_columns(len(domains))
    )
    targets = _compute_target_tokens(
        total_tokens, dict(zip(domains, domain_sizes)), weights, settings
    )
    steps, expected = _run_gradient_descent(
        posteriors_df, domain_sizes, targets, settings
    )
    tokens_by_domain = dict(zip(domains, targets)), dict(zip(domains, expected))
    return Mixture(classifier, settings, steps, *tokens_by_domain, posteriors_df)


def _compute_target_tokens(
    total_tokens: float,
    domain_sizes: dict[str, float],
    weights: Mapping[str, float],
    settings: MixingSettings,
) -> list[float]:
    """Compute each domain's target token count from the weights and current ``domain_sizes``."""
    present_weights = {
        domain: weights.get(domain, 0) * (size >= 1)
        for domain, size in domain_sizes.items()
    }
    target_weights = present_weights if any(present_weights.values()) else domain_sizes
    if target_weights.get(settings.base_domain):
        tokens_per_weight = (
            domain_sizes[settings.base_domain] / target_weights[settings.base_domain]
        )
    else:
        tokens_per_weight = total_tokens / (sum(target_weights.values()) or 1)
    return [
        settings.size * tokens_per_weight * weight for weight in target_weights.values()
    ]


def _run_gradient_descent(
    posteriors_df: DataFrame,
    domain_sizes: list[float],
    targets: list[float],
    settings: MixingSettings,
) -> tuple[Steps, list[float]]:
    """Return the accepted gradient steps and the resulting expected token count per domain.

    A step size of 1 never increases the error. Larger steps are tried using the Barzilai-Borwein
    method (1988), with backtracking if they do not reduce it.
    """
    scales = [max(size, 1.0) for size in domain_sizes]

    def squared_error(left: list[float], right: list[float]) -> float:
        return sum((a - b) ** 2 / scale for a, b, scale in zip(left, right, scales))

    steps: Steps = []
    expected = [size * min(settings.size, settings.max_rate) for size in domain_sizes]
    step_size = 1.0
    for _ in range(settings.max_steps):
        residuals = [current - target for current, target in zip(expected, targets)]
        if all(
            abs(residual) <= settings.tolerance * sum(targets) for residual in residuals
        ):
            break
        step = [
            step_size * residual / scale for residual, scale in zip(residuals, scales)
        ]
        squared_rate_change, *new_expected = _evaluate_step(
            posteriors_df, steps, step, settings
        )
        error_threshold = (1 - settings.tolerance) * squared_error(expected, targets)
        if squared_error(new_expected, targets) < error_threshold:
            step_size = max(
                1.0, squared_rate_change / squared_error(new_expected, expected)
            )
            steps, expected = [*steps, step], new_expected
        elif step_size > 1:
            step_size = max(1.0, step_size / 8)
        else:
            break
    else:
        warnings.warn(
            f"The mixture was still improving after {settings.max_steps} steps"
        )
    return steps, expected


def _evaluate_step(
    posteriors_df: DataFrame, steps: Steps, step: list[float], settings: MixingSettings
) -> list[float]:
    """Return the token-weighted squared rate change from ``step``, then the new domain totals."""
    rates_df = with_columns_once(posteriors_df, rate=_sampling_rate(steps, settings))
    new_rate = _sampling_rate([step], settings, col("rate"))
    rates_df = with_columns_once(rates_df, after=new_rate)
    domain_rates = [col("after") * prob for prob in _posterior_columns(len(step))]
    return _token_weighted_sums(
        rates_df, (col("after") - col("rate")) ** 2, *domain_rates
    )


def _sampling_rate(
    steps: Steps, settings: MixingSettings, start_rate: Column | None = None
) -> Column:
    """Build an expression for a row's sampling rate after applying ``steps``."""

    def clip_rate(rate: Column) -> Column:
        return least(greatest(rate, lit(0.0)), lit(float(settings.max_rate)))

    def apply_step(rate: Column, step: Column) -> Column:
        posteriors = _posterior_columns(len(steps[0]) if steps else 0)
        return clip_rate(
            rate - sum(prob * step[d] for d, prob in enumerate(posteriors))
        )

    initial_rate = (
        clip_rate(lit(float(settings.size))) if start_rate is None else start_rate
    )
    return aggregate(
        nested_literal(steps, "array<array<double>>"), initial_rate, apply_step
    )


def _compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier, seed: int
) -> DataFrame:
    packed_df = pack_row(docs, draw=uniform_hash(lit(seed), "doc_id", "text"))
    words_df = with_columns_once(
        packed_df, words=split_words(text_or_empty("row.text"))
    )
    n_tokens = F.size("words").cast("bigint")
    posterior = classifier.posterior(col("words"))
    return with_columns_once(words_df, n_tokens=n_tokens, posterior=posterior).drop(
        "words"
    )


def _posterior_columns(domain_count: int) -> list[Column]:
    return [col("posterior")[d] for d in range(domain_count)]


def _token_weighted_sums(df: DataFrame, *values: Column) -> list[float]:
    """Sum each expression over all rows, weighted by ``n_tokens``."""
    sums = [coalesce(F.sum(col("n_tokens") * value), lit(0.0)) for value in values]
    return list(df.agg(*sums).collect()[0])
