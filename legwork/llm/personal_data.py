"""PII detection with regex rules and bootstrapped patterns (Agichtein and Gravano, 2000). DataFrame operations only.

Rules match well-formed identifiers, which serve as seeds. Their surrounding words become context patterns.
Confidence is then propagated over the bipartite graph of patterns and values: a pattern is trusted if most
of its values are known to be of one kind, and a value is accepted if a trusted pattern matches it.
For example, "call me on" can detect a phone number that no rule covers, and that number can in turn
yield new patterns.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.corpus import select_keyed_texts
from legwork.operators.joins import balanced_join
from legwork.runtime.scratch import materialize


class Rule(NamedTuple):
    """A regex `pattern` whose matches are validated by `check`, a SQL predicate on `value`."""

    pattern: str
    check: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"

# Rules for well-formed identifiers. Lookbehinds and possessive quantifiers keep matching linear on very long runs.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": Rule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": Rule(
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        f"length({_DIGITS}) <= 19 AND luhn_check({_DIGITS})",
    ),
    "phone": Rule(r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}

# Common access key formats. They are too permissive to be rules, so they only serve as seeds.
SEED_FORMATS = {"secret": r"[0-9a-f]{32,64}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}"}

# Candidate identifiers: six or more digits in groups, or a token of six or more characters with a digit, @ or _.
_NUMBER = r"[0-9]++(?![.%+-]?[\p{L}_@])"
_GROUPED_DIGITS = rf"[+(]{{0,2}}(?=[0-9](?:[\x20().-]{{0,2}}[0-9]){{5}}){_NUMBER}(?:[\x20().-]{{1,2}}{_NUMBER})*+"
_CODE_WORD = r"(?=[\p{L}.%+-]*+[0-9_@])(?=[\p{L}0-9_@.%+-]{6})[\p{L}0-9_@]++(?:[.%+-]++[\p{L}0-9_@]++)*+"
_CANDIDATE = rf"(?<![\p{{L}}0-9_@.%+-])(?:{_GROUPED_DIGITS}|{_CODE_WORD})"

_DECAY = 0.95


def _neighbouring_words(gap: str) -> str:
    """Return SQL for the first two words of `gap` with their leading separators. Only needed for candidates."""
    return rf"if(kind IS NULL, regexp_extract({gap}, r'^(?:\P{{L}}*+\p{{L}}*+){{2}}', 0), NULL)"


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return `document, kind, start, end, value, before, after` for each valid rule match and each candidate.

    Candidates have a null `kind`. Offsets are the cumulative lengths of the matches and the gaps between them.
    """
    match_structs = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.split("text", pattern).alias("gap"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
        )
        for kind, pattern in [
            *((kind, rule.pattern) for kind, rule in RULES.items()),
            (None, _CANDIDATE),
        ]
    ]
    match_window = Window.partitionBy("document", "kind").orderBy("place")
    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.expr(rule.check))
            for kind, rule in RULES.items()
        )
    )
    return (
        texts.filter(F.col("text").rlike("[0-9_@]"))
        .select("document", F.inline(F.array(*match_structs)))
        .filter("size(value) > 0")
        .selectExpr(
            "document", "kind", "posexplode(arrays_zip(gap, value)) AS (place, part)"
        )
        .selectExpr(
            "document",
            "kind",
            "place",
            "part.value",
            "length(part.gap) AS skipped",
            f"reverse({_neighbouring_words('reverse(part.gap)')}) AS before",
            f"{_neighbouring_words('part.gap')} AS gap_start",
        )
        .distinct()
        .withColumn(
            "end", F.sum(F.col("skipped") + F.length("value")).over(match_window)
        )
        .withColumn("after", F.lead("gap_start").over(match_window))
        .filter(F.col("value").isNotNull() & (F.isnull("kind") | is_valid))
        .selectExpr(
            "document",
            "kind",
            "end - length(value) AS start",
            "end",
            "value",
            "before",
            "after",
        )
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns: one word before, two before, two after, and one on each side."""

    def extract_context(side: str, pattern: str) -> Column:
        return F.nullif(
            F.regexp_extract(F.regexp_replace(F.lower(side), r"\s+", " "), pattern, 0),
            F.lit(""),
        )

    one_before, two_before = (
        extract_context("before", rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}{{1,5}}){{{n}}}$")
        for n in (1, 2)
    )
    one_after, two_after = (
        extract_context("after", rf"^(?:\P{{L}}{{1,5}}\p{{L}}++){{{n}}}")
        for n in (1, 2)
    )
    placeholder = F.lit("\t")
    return F.array_compact(
        F.array(
            F.concat(one_before, placeholder),
            F.concat(two_before, placeholder),
            F.concat(placeholder, two_after),
            F.concat(one_before, placeholder, one_after),
        )
    )


def _classify_by_format(rules: Mapping[str, Rule]) -> Column:
    """Return the first kind whose rule fully matches and validates `value`, or null if there is none."""
    kinds = (
        F.when(
            F.col("value").rlike(rf"\A(?:{rule.pattern})\z") & F.expr(rule.check), kind
        )
        for kind, rule in rules.items()
    )
    return F.coalesce(*kinds, F.lit(None).cast("string"))


def _bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Return `value, kind, confidence` for values matched by trusted patterns.

    `edges` contains distinct `pattern, value` pairs. A pattern's confidence is the mean confidence of its
    values, smoothed by adding one to the denominator. A value takes the confidence of its best pattern times
    a decay factor, so confidence decreases with distance from the seeds.
    """
    value_counts = materialize(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("fillers"))
        .filter(F.col("fillers") >= min_support)
    )
    known_values = seeds.withColumn("confidence", F.lit(1.0))
    previous_state = (0, 0.0)
    matched_values = known_values.limit(0)
    for _ in range(iterations):
        trusted_patterns = materialize(
            balanced_join(edges, known_values, ["value"])
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("belief"))
            .filter(F.col("support") >= min_support)
            .join(value_counts, "pattern")
            .selectExpr(
                "pattern", "kind", "round(belief / (fillers + 1), 9) AS confidence"
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        state = tuple(
            trusted_patterns.selectExpr(
                "count(*)", "round(coalesce(sum(confidence), 0), 2)"
            ).first()
        )
        if state == previous_state:
            break
        matched_values = materialize(
            balanced_join(edges, trusted_patterns, ["pattern"])
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select(
                "value",
                "best.kind",
                (_DECAY * F.col("best.confidence")).alias("confidence"),
            )
        )
        non_seed_values = materialize(matched_values.join(seeds, "value", "left_anti"))
        known_values = seeds.withColumn("confidence", F.lit(1.0)).unionByName(
            non_seed_values
        )
        previous_state = state
    return matched_values


def find_spans(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    seed_formats: Mapping[str, str] = SEED_FORMATS,
    iterations: int = 3,
    min_support: int = 5,
    confidence: float = 0.7,
) -> DataFrame:
    """Detect PII and return `doc_id, spans` for every row, including duplicates and rows with a null id.

    A span is `start, end, kind, by_rule, confidence`, with end-exclusive code point offsets into the full
    text. Spans are sorted by start, then by kind in `RULES` order with other kinds last, then by end. Null
    and empty texts have no spans. Each rule takes its leftmost non-overlapping matches and drops those that
    fail its check; spans of different kinds may overlap. Other columns are ignored, and empty input returns
    no rows.

    Additional seeds come from matches of `seed_formats` and from the `seeds` table (`value, kind`); they become
    spans only if a trusted pattern matches them somewhere in the corpus. A pattern is trusted once it has
    `min_support` distinct known values of one kind and reaches the `confidence` threshold, so duplicate texts
    add no support. Ties between kinds resolve to the alphabetically last one. Confidence propagates through
    at most `iterations` patterns from the seeds.
    """
    texts = select_keyed_texts(documents)
    mentions = materialize(_extract_mentions(texts))
    candidates = mentions.filter("kind IS NULL").drop("kind")
    edges = materialize(
        candidates.select(
            F.explode(_context_patterns()).alias("pattern"), "value"
        ).distinct()
    )

    seed_rules = {kind: Rule(pattern) for kind, pattern in seed_formats.items()}
    raw_seeds = edges.select(
        "value",
        F.coalesce(_classify_by_format(RULES), _classify_by_format(seed_rules)).alias(
            "kind"
        ),
    )
    if seeds is not None:
        raw_seeds = raw_seeds.union(seeds.select("value", "kind"))
    all_seeds = materialize(
        raw_seeds.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    )
    learned_values = _bootstrap(
        edges, all_seeds, iterations, min_support, confidence
    ).filter(_classify_by_format(RULES).isNull())

    columns = ["document", "start", "end", "kind"]
    rule_spans = mentions.filter("kind IS NOT NULL").selectExpr(
        *columns, "true AS by_rule", "1D AS confidence"
    )
    learned_spans = balanced_join(
        candidates.drop("before", "after"), learned_values, ["value"]
    )
    rank = F.nullif(F.array_position(F.lit(list(RULES)), F.col("kind")), F.lit(0))
    span = F.struct("start", "end", "kind", "by_rule", "confidence").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", F.coalesce(rank, F.lit(len(RULES) + 1)), span))
    )["span"]
    all_spans = rule_spans.union(
        learned_spans.selectExpr(*columns, "false", "confidence")
    )
    spans = materialize(all_spans.groupBy("document").agg(sorted_spans.alias("spans")))
    documents_with_spans = texts.select("document").join(spans, "document", "left")
    return documents_with_spans.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
