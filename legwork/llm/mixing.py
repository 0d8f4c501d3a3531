"""Resample a corpus to target mixture weights with soft domain assignments, using only DataFrame operations.

A classifier trained on a labelled table gives every document a posterior over the domains. Each
document then gets a sampling rate, fitted by projected gradient descent so that the expected token counts
of every domain, and of every source, match their targets in the least-squares sense.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import (
    document_key,
    skew_join,
    deterministic_rand,
    text_or_empty,
)
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, fits_broadcast

WORD_BUCKETS = 2**16
_MAX_LIKELIHOOD_CELLS = 2**22
_SMOOTHING = 0.1
_STEPS_PER_TABLE = 8

# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"


def _explode_word_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Explode `text` into words with a hash `bucket`. Every text gets a `place` 0 row, possibly with a null bucket."""
    words = F.split(
        F.regexp_replace(text_or_empty(), _UNSPACED_SCRIPTS, " $0 "), r"\s+"
    )
    exploded = df.select(
        *df.drop("text").columns, F.posexplode(words).alias("place", "word")
    )
    return exploded.withColumn(
        "bucket",
        F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(num_buckets))),
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes. `evidence` has a row per word bucket, with a log-likelihood for each domain."""

    domains: list[str]
    log_priors: list[float]
    buckets: int
    evidence: DataFrame


def train_classifier(labelled: DataFrame, max_domains: int = 4096) -> DomainClassifier:
    """Train on the `text, domain` rows with a non-null domain. If there are none, use a single domain, `all`.

    The bucket count shrinks when there are many domains, so the model never exceeds 32 MB. More than
    `max_domains` domains raises ValueError, since that suggests an ID column.
    """
    labelled = labelled.select(F.col("domain").cast("string"), "text").filter(
        "domain IS NOT NULL"
    )
    sizes = dict(
        labelled.groupBy("domain")
        .count()
        .orderBy("domain")
        .limit(max_domains + 1)
        .collect()
    ) or {"all": 1}
    if len(sizes) > max_domains:
        raise ValueError(f"there are more than max_domains = {max_domains} domains")
    indices = range(len(sizes))
    domain_index = F.array_position(F.lit(list(sizes)), F.col("domain")) - 1
    num_buckets = min(WORD_BUCKETS, _MAX_LIKELIHOOD_CELLS // len(sizes))
    counts = materialize(
        _explode_word_buckets(
            labelled.select(domain_index.alias("number"), "text"), num_buckets
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("words"),
            *(F.expr(f"count_if(number = {k}) AS words_{k}") for k in indices),
        )
    ).filter("bucket IS NOT NULL")
    total, *totals = counts.agg(
        F.sum("words"), *(F.sum(f"words_{k}") for k in indices)
    ).first()
    background = f"{_SMOOTHING}D * words / {total or 1}"
    evidence = (
        f"ln({background} + {1 - _SMOOTHING}D * words_{k} / {totals[k] or 1}) AS evidence_{k}"
        for k in indices
    )
    log_priors = [math.log(size) for size in sizes.values()]
    return DomainClassifier(
        list(sizes), log_priors, num_buckets, counts.selectExpr("bucket", *evidence)
    )


def _member_key() -> Column:
    return F.struct(
        document_key().alias("document"), F.col("source").cast("string").alias("source")
    )


def _compute_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier, token_column: str | None
) -> DataFrame:
    """Return `member, rows, n_tokens, weight, posteriors`. A member is `rows` duplicates totalling `weight` tokens.

    Words are not independent, so the summed log-likelihood is divided by the square root of the word count.
    This keeps the posteriors of mixed-domain texts soft.
    """
    evidence = [f"evidence_{k}" for k in range(len(classifier.domains))]
    token_count = F.col(token_column) if token_column else F.lit(None)
    texts = documents.select(
        _member_key().alias("member"), token_count.cast("long").alias("counted"), "text"
    )
    member_totals = (
        _explode_word_buckets(texts, classifier.buckets)
        .join(F.broadcast(classifier.evidence), "bucket", "left")
        .groupBy("member")
        .agg(
            F.count_if(F.col("place") == 0).alias("rows"),
            F.count("bucket").alias("words"),
            F.expr(
                "sum(if(counted >= 0, if(place = 0, counted, 0), int(bucket IS NOT NULL))) AS weight"
            ),
            *(F.sum(name).alias(name) for name in evidence),
        )
    )
    logit = "(prior, summed) -> prior + coalesce(summed, 0) / rows / sqrt(greatest(words / rows, 1))"
    logits = f"zip_with({_array_literal(classifier.log_priors)}, array({', '.join(evidence)}), {logit}) AS logits"
    odds = f"zip_with(logits, array_repeat(array_max(logits), {len(evidence)}), (own, top) -> exp(own - top)) AS odds"
    posteriors = f"zip_with(odds, array_repeat({_array_sum('odds')}, {len(evidence)}), (own, whole) -> own / whole)"
    return (
        member_totals.selectExpr("member", "rows", "weight", logits)
        .selectExpr("*", odds)
        .selectExpr(
            "member",
            "rows",
            "weight DIV rows AS n_tokens",
            "weight",
            f"{posteriors} AS posteriors",
        )
    )


def _temperature_scaled_shares(
    tokens: list[float], flattening: float, max_gain: float
) -> list[float]:
    """Normalize `tokens ** flattening`, capping each group's gain at `max_gain` and redistributing the excess."""
    shares, remaining = [0.0] * len(tokens), 1.0
    non_empty = [group for group, count in enumerate(tokens) if count]
    by_gain = sorted(
        non_empty, key=lambda group: (flattening - 1) * math.log(tokens[group])
    )
    while by_gain:
        normalizer = sum(tokens[group] ** flattening for group in by_gain)
        group = by_gain.pop()
        shares[group] = min(
            remaining * tokens[group] ** flattening / normalizer,
            max_gain * tokens[group] / sum(tokens),
        )
        remaining -= shares[group]
    return shares


def _validate_weights(weights: Mapping[str, float]) -> None:
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")


def target_shares(
    names: list[str | None],
    tokens: list[float],
    weights: Mapping[str, float],
    flattening: float,
    max_gain: float = math.inf,
) -> list[float]:
    """Return each group's target share of the mix, given its `tokens` in the corpus.

    Groups named in `weights` get that share. Any remainder up to 1 is split among the other groups in
    proportion to `tokens ** flattening`, capped at `max_gain` times each one's share of their
    tokens. Empty groups get zero, and the result is normalized to sum to 1.
    """
    _validate_weights(weights)
    explicit = [
        weights.get(name, 0) if count else 0 for name, count in zip(names, tokens)
    ]
    other_tokens = [
        0 if name in weights else count for name, count in zip(names, tokens)
    ]
    remaining = max(0, 1 - sum(explicit))
    shares = [
        share + remaining * fraction
        for share, fraction in zip(
            explicit, _temperature_scaled_shares(other_tokens, flattening, max_gain)
        )
    ]
    return [share / (sum(shares) or 1) for share in shares]


def _array_literal(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _array_sum(array_expr: str) -> str:
    return f"reduce({array_expr}, 0D, (some, more) -> some + more)"


_Values = np.ndarray | Column


class _Groups(NamedTuple):
    """A common interface for domains (NumPy arrays) and sources (Spark columns, as their cardinality is unbounded).

    `sums` takes (condition, values) pairs and, for each, sums the values where the condition is true.
    """

    share: _Values
    available: _Values
    sums: Callable[..., list[float]]

    @staticmethod
    def of_arrays(share: np.ndarray, available: np.ndarray) -> "_Groups":
        return _Groups(
            share,
            available,
            lambda *pairs: [float(values[mask].sum()) for mask, values in pairs],
        )

    @staticmethod
    def of_table(df: DataFrame) -> "_Groups":
        def sum_where(*pairs: tuple[Column, Column]) -> list[float]:
            return [
                total or 0.0
                for total in df.agg(*(F.sum(F.when(*pair)) for pair in pairs)).first()
            ]

        return _Groups(F.col("share"), F.col("available"), sum_where)


def _solve_water_filling(
    groups: _Groups, weight: _Values, cap: _Values, total: float
) -> float:
    """Find the level at which `min(level * weight, cap)` sums to `total`, or else one that saturates all groups.

    Each iteration splits the remainder among the unsaturated groups, until no further group reaches its cap.
    """
    level = 0.0
    while True:
        saturated = level * weight >= cap
        allocated, remaining_weight = groups.sums(
            (saturated, cap), (~saturated, weight)
        )
        next_level = (
            (total - allocated) / remaining_weight if remaining_weight else level
        )
        if next_level <= level or math.isclose(next_level, level):
            return level
        level = next_level


def _max_mix_tokens(
    groups: _Groups, budget: float, max_rate: float, max_unmet: float
) -> float:
    """Return the largest mix size, up to `budget` tokens, at which the groups' unmet share is at most `max_unmet`."""
    share = groups.share
    cap = max_rate * groups.available
    total_share, total_cap, shortfall = groups.sums(
        (share > 0, share),
        (share > 0, cap),
        (budget * share > cap, budget * share - cap),
    )
    if not total_share:
        return budget
    if shortfall > budget * max_unmet and total_cap:
        budget = 1 / _solve_water_filling(groups, cap, share, total_share - max_unmet)
    return min(budget, total_cap / total_share)


def _with_shares(
    sources: DataFrame, weights: Mapping[str, float], flattening: float, max_gain: float
) -> DataFrame:
    """Add `share`, as defined by `target_shares`, to `origin, available` rows without collecting them to the driver."""
    _validate_weights(weights)
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.expr(_array_literal(weights.values()))
    ).cast("map<string, double>")
    weight = F.try_element_at(weight_map, F.col("origin.source"))
    available = F.col("available")
    non_empty = sources.filter(available > 0)
    explicit, other_tokens = _Groups.of_table(non_empty).sums(
        (weight.isNotNull(), weight), (weight.isNull(), available)
    )
    fraction = available / float(other_tokens or 1)
    scaled = F.pow(fraction, float(flattening))
    cap = max_gain * fraction
    flattened = F.least(
        _solve_water_filling(
            _Groups.of_table(non_empty.filter(weight.isNull())), scaled, cap, 1
        )
        * scaled,
        cap,
    )
    share = F.when(
        available > 0, F.coalesce(weight, max(0, 1 - explicit) * flattened)
    ).otherwise(0.0)
    return sources.withColumn(
        "share", share / (sources.agg(F.sum(share)).first()[0] or 1)
    )


def _tokens_by_domain(num_domains: int) -> list[Column]:
    return [
        F.expr(f"sum(weight * rate * posteriors[{k}]) AS tokens_{k}")
        for k in range(num_domains)
    ]


class _Step(NamedTuple):
    """A gradient descent step: the step size, and each domain's excess tokens relative to its available tokens."""

    length: float
    errors: np.ndarray


@dataclass(frozen=True)
class _FitState:
    """Optimizer state after `steps`: materialized `sources` with their `expected` tokens, and `tokens` per domain.

    A source's `errors` hold its relative excess before each step and after the last. `loss` is the objective.
    `gap` is the largest surplus or shortfall against the targets, for any one domain or all sources combined.
    `next_length` is the Barzilai-Borwein step size derived from the last step.
    """

    steps: list[_Step]
    sources: DataFrame
    tokens: np.ndarray
    loss: float = math.inf
    gap: float = math.inf
    next_length: float = 0.0


@dataclass(frozen=True)
class _GradientDescent:
    """Minimizes `(expected - target) ** 2 / available` summed over domains and sources, for rates in [0, `max_rate`].

    Rates and sources stay in Spark. Each pass replays the last few steps on the materialized rates and collects only
    aggregates. The steps enter the query plan as data, so every pass reuses the same generated code.
    """

    available: np.ndarray
    targets: np.ndarray
    max_rate: float
    few_sources: bool

    def stepped(
        self, rates: DataFrame, sources: DataFrame, steps: list[_Step]
    ) -> DataFrame:
        """Join `rates` with `sources` and apply `steps`, returning the updated `rate` and the `previous` one."""
        joined = (
            rates.join(F.broadcast(sources), "origin")
            if self.few_sources
            else skew_join(rates, sources, "origin")
        )
        structs = ", ".join(
            f"struct({n}, {step.length!r}D, {_array_literal(step.errors)})"
            for n, step in enumerate(steps)
        )
        history = f"CAST(array({structs}) AS ARRAY<STRUCT<number INT, length DOUBLE, errors ARRAY<DOUBLE>>>)"
        gradient = f"errors[step.number] + {_array_sum('zip_with(step.errors, posteriors, (error, part) -> error * part)')}"
        projected = f"least(greatest(now.rate - step.length * ({gradient}), 0D), {float(self.max_rate)!r}D)"
        update_fn = f"(now, step) -> struct({projected} AS rate, now.rate AS previous)"
        replayed = f"aggregate({history}, struct(rate, rate AS previous), {update_fn})"
        return joined.selectExpr("* EXCEPT (rate)", f"inline(array({replayed}))")

    def measure(
        self, rates: DataFrame, prev_state: _FitState, steps: list[_Step]
    ) -> _FitState:
        """Evaluate `steps` in one pass. They must extend the steps of `prev_state` by at most one."""
        domains = range(len(self.targets))
        totals = materialize(
            self.stepped(rates, prev_state.sources, steps)
            .groupBy(
                "origin",
                "size",
                "available",
                "target",
                "errors",
                F.col("expected").alias("before"),
            )
            .agg(
                F.expr("sum(weight * rate) AS expected"),
                F.expr("sum(weight * pow(rate - previous, 2)) AS moved"),
                *_tokens_by_domain(len(domains)),
            )
            .withColumn(
                "errors",
                F.expr(
                    "concat(errors, array((expected - target) / greatest(available, 1)))"
                ),
            )
        )
        loss, curvature, step_norm_sq, gap, *tokens = (
            (totals.coalesce(1) if self.few_sources else totals)
            .selectExpr(
                "sum(pow(expected - target, 2) / greatest(available, 1))",
                "sum(pow(expected - before, 2) / greatest(available, 1))",
                "sum(moved)",
                "greatest(sum(greatest(expected - target, 0)), sum(greatest(target - expected, 0)))",
                *(f"sum(tokens_{k})" for k in domains),
            )
            .first()
        )
        tokens = np.array(tokens)
        loss += self.relative(tokens - self.targets) @ (tokens - self.targets)
        curvature += self.relative(tokens - prev_state.tokens) @ (
            tokens - prev_state.tokens
        )
        gap = max(gap, np.abs(tokens - self.targets).max())
        return _FitState(
            steps,
            totals.select(prev_state.sources.columns),
            tokens,
            loss,
            gap,
            float(step_norm_sq / (curvature or 1)),
        )

    def relative(self, tokens: np.ndarray) -> np.ndarray:
        return tokens / np.where(self.available > 0, self.available, 1)

    def run(self, rates: DataFrame, sources: DataFrame, tolerance: float) -> DataFrame:
        """Run gradient descent and return `rates` with the fitted `rate` column.

        Uses Barzilai-Borwein step sizes, backtracking to one that is guaranteed to descend because each token counts
        towards two totals. Stops when the gap is within `tolerance` of the budget, or when even the safe step
        no longer reduces the loss enough.
        """
        initial_cols = (
            "origin",
            "size",
            "available",
            "target",
            "0D AS expected",
            "CAST(array() AS ARRAY<DOUBLE>) AS errors",
        )
        state = self.measure(
            rates, _FitState([], sources.selectExpr(*initial_cols), self.targets), []
        )
        step_size = safe_step_size = 0.5
        while state.gap > tolerance * self.targets.sum():
            if len(state.steps) == _STEPS_PER_TABLE:
                rates = materialize(
                    self.stepped(rates, state.sources, state.steps).select(
                        rates.columns
                    )
                )
                state = replace(
                    state,
                    steps=[],
                    sources=state.sources.withColumn(
                        "errors", F.slice("errors", -1, 1)
                    ),
                )
            trial = self.measure(
                rates,
                state,
                [
                    *state.steps,
                    _Step(step_size, self.relative(state.tokens - self.targets)),
                ],
            )
            if trial.loss < (1 - tolerance) * state.loss:
                step_size = max(safe_step_size, trial.next_length)
                state = trial
            elif step_size > safe_step_size:
                step_size = max(safe_step_size, step_size / 4)
            else:
                break
        return self.stepped(rates, state.sources, state.steps).select(rates.columns)


def _max_achievable_tokens(
    rates: DataFrame, domain_rates: np.ndarray, max_rate: float
) -> np.ndarray:
    """Return each domain's tokens if its own documents are sampled at `max_rate` and the rest at `domain_rates`."""
    assigned = rates.selectExpr(
        "*", "int(array_position(posteriors, array_max(posteriors))) - 1 AS own"
    )
    rate_expr = f"if(own = {{}}, {float(max_rate)!r}D, usual)".format
    sums = (
        f"sum(weight * posteriors[{k}] * {rate_expr(k)})"
        for k in range(len(domain_rates))
    )
    return np.array(
        assigned.selectExpr("*", f"{_array_literal(domain_rates)}[own] AS usual")
        .selectExpr(*sums)
        .first()
    )


def _default_targets(
    rates: DataFrame,
    domains: _Groups,
    is_fixed: np.ndarray,
    sources: _Groups,
    max_rate: float,
    max_unmet: float,
) -> tuple[np.ndarray, Column]:
    """Return the domain and source token targets for the largest mix that stays close to their shares.

    A domain marked in `is_fixed` absorbs no share from other domains, and a source cannot oversample it to meet its own.
    A scarce domain also has tokens in the documents of downsampled domains. Its target excludes those:
    no rates could deliver them, and the descent would take hundreds of passes to converge.
    """
    shares = domains.share
    available = domains.available
    adjustable = _Groups.of_arrays(shares[~is_fixed], available[~is_fixed])
    max_tokens = (
        float(available.sum())
        if sources.sums((sources.share > 0, sources.share))[0]
        else 0.0
    )
    budget = min(
        _max_mix_tokens(groups, max_tokens, max_rate, max_unmet)
        for groups in (adjustable, sources)
    )

    def allocate(caps: np.ndarray) -> np.ndarray:
        level = _solve_water_filling(
            adjustable,
            adjustable.share,
            caps[~is_fixed],
            budget * adjustable.share.sum(),
        )
        return np.where(is_fixed, budget * shares, np.minimum(level * shares, caps))

    targets = allocate(
        _max_achievable_tokens(
            rates,
            allocate(max_rate * available) / np.where(available, available, 1),
            max_rate,
        )
    )
    rate_caps = np.divide(
        targets,
        available,
        out=np.full(len(is_fixed), np.inf),
        where=is_fixed & (available > 0),
    )
    cap = F.expr(
        _array_sum(
            f"array({', '.join(f'{min(r, max_rate)}D * tokens_{k}' for k, r in enumerate(rate_caps))})"
        )
    )
    return targets, F.least(
        _solve_water_filling(sources, sources.share, cap, float(targets.sum()))
        * sources.share,
        cap,
    )


def _compute_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str, float] | None = None,
    domain_ceilings: Mapping[str, float] | None = None,
    token_budget: float | None = None,
    token_column: str | None = None,
    max_rate: float = 4.0,
    flattening: float = 0.7,
    max_gain: float = 2.0,
    max_unmet: float = 0.02,
    tolerance: float = 1e-4,
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    members = _compute_domain_posteriors(
        documents, classifier, token_column
    ).withColumn("origin", F.struct("member.source"))
    rates = materialize(members).withColumn("rate", F.lit(1.0))
    num_domains = len(classifier.domains)
    size_aggs = F.count("*").alias("size"), F.sum("weight").alias("available")
    sources = materialize(
        rates.groupBy("origin").agg(*size_aggs, *_tokens_by_domain(num_domains))
    )
    if can_broadcast := fits_broadcast(
        sources.withColumn("errors", F.array_repeat(F.lit(0.0), _STEPS_PER_TABLE + 1))
    ):
        sources = sources.coalesce(1)
    available = np.array(
        sources.selectExpr(
            *(f"coalesce(sum(tokens_{k}), 0)" for k in range(num_domains))
        ).first()
    )
    if total := available.sum():
        domain_tokens = dict(zip(classifier.domains, available))
        capped = {
            name: min(cap, domain_tokens.get(name, 0) / total)
            for name, cap in (domain_ceilings or {}).items()
        }
        weights = {**capped, **(domain_weights or {})}
        shares = np.array(
            target_shares(
                classifier.domains, available.tolist(), weights, flattening, max_gain
            )
        )
        sources = _with_shares(sources, source_weights or {}, flattening, max_gain)
        if token_budget is None:
            is_fixed = np.isin(
                classifier.domains, list(capped.keys() - (domain_weights or {}).keys())
            ) | (shares == 0)
            by_domain = _Groups.of_arrays(shares, available)
            by_source = _Groups.of_table(sources)
            domain_targets, source_target = _default_targets(
                rates, by_domain, is_fixed, by_source, max_rate, max_unmet
            )
        else:
            domain_targets = shares * token_budget
            source_target = F.col("share") * token_budget
        rates = rates.withColumn(
            "rate", F.lit(float(min(domain_targets.sum() / total, max_rate)))
        )
        optimizer = _GradientDescent(available, domain_targets, max_rate, can_broadcast)
        rates = optimizer.run(
            rates, sources.withColumn("target", source_target), tolerance
        )
    copies = F.floor(F.col("rate") + deterministic_rand("member")).cast("int")
    return (
        rates.drop("origin")
        .withColumnRenamed("rows", "size")
        .withColumn("copies", copies)
    )


def fit_rates(
    documents: DataFrame, classifier: DomainClassifier, **options
) -> DataFrame:
    """Return `doc_id, source, n_tokens, domain, posteriors, rate, copies` for every row of `documents`.

    `posteriors` is ordered like `classifier.domains`, and `domain` is the most likely one (the first on ties).
    `rate` is the row's expected count in the mix, and `copies` rounds it up or down using a hash of the row. The
    keyword arguments are:

    - `token_column`: each row's token count. If omitted, or where it is null or negative, tokens are the
      words of the whole text, or the characters in scripts without spaces, such as Chinese or Thai.
    - `domain_weights`, `source_weights`, `flattening`: the shares of the mix, see `target_shares`. Every
      source has its own target, regardless of cardinality. Rows with a null source form one more source.
    - `max_gain` (2): the maximum factor by which flattening can increase a share.
    - `domain_ceilings`: maximum shares for unwanted domains, which are downsampled but never upsampled to them.
    - `max_rate` (4): the maximum number of times a row is used.
    - `token_budget`: the size of the mix. Defaults to the corpus size, reduced as needed to satisfy `max_unmet`.
    - `max_unmet` (0.02): without a budget, a group too small for its share is sampled at `max_rate` and
      its shortfall is redistributed to the others, except those with a ceiling. The mix is the largest in
      which the domains' shortfall, and likewise the sources', is at most this fraction of it. A scarce
      group therefore limits the mix size only through its token shortfall. At 1, no single group limits it.
    - `tolerance` (0.0001): the convergence threshold for the share error of each domain, and of all sources
      combined. Infeasible targets are approximated as closely as possible.

    A null or empty text has no tokens, and its posteriors equal the prior. Duplicate rows all count and get
    the same rate, and a null ID is treated like any other. Other columns are ignored, whatever their names,
    and empty input returns no rows.
    """
    top_domain_position = F.array_position(
        "posteriors", F.array_max("posteriors")
    ).cast("int")
    rates = _compute_sampling_rates(documents, classifier, **options)
    row_rates = rates.filter("size = 1")
    if not (duplicates := rates.filter("size > 1")).isEmpty():
        members = documents.select(_member_key().alias("member"))
        row_rates = row_rates.unionByName(
            skew_join(members, materialize(duplicates), "member")
        )
    return row_rates.select(
        "member.document.doc_id",
        "member.source",
        "n_tokens",
        F.element_at(F.lit(classifier.domains), top_domain_position).alias("domain"),
        "posteriors",
        "rate",
        "copies",
    )


def mix(documents: DataFrame, classifier: DomainClassifier, **options) -> DataFrame:
    """Resample `documents`, emitting each row unchanged `copies` times, as computed by `fit_rates`."""
    rates = _compute_sampling_rates(documents, classifier, **options)
    overrides = materialize(rates.filter("copies != 1").select("member", "copies"))
    keyed = documents.select(_member_key().alias("member"), F.struct("*").alias("row"))
    joined = keyed.join(broadcast_if_small(overrides), "member", "left")
    return joined.selectExpr(
        "row", "explode(array_repeat(0, coalesce(copies, 1)))"
    ).select("row.*")
