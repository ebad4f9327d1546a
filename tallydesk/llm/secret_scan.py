"""Detect credentials in text using fixed regex patterns and a token randomness model.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on ordinary
words and identifiers. A token is reported when it is much more likely under the first than under the second.
Training and scanning use Spark SQL expressions, and the scan requires no shuffle.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import explode_records, named_columns, quoted
from tallydesk.llm.corpus import deterministic_uniform


@dataclass(frozen=True)
class Pattern:
    """A regex whose leftmost matches are reported in full if ``group`` has at least ``min_length`` characters."""

    regex: str
    min_length: int = 1
    group: int = 0


# Fixed patterns by secret kind. Their order breaks ties between spans with the same start.
BASE_PATTERNS = {
    "assign": Pattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    "access": Pattern("AKIA[A-Z0-9]{14,}"),
    "hex": Pattern("[0-9a-f]{16,}"),
}
LEARNED_KIND = "random"
CANDIDATE_PATTERN = Pattern(r"[\w+/-]{16,}={0,2}")

# State 0 represents both the start of a token and any character outside the alphabet.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1
PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: str) -> str:
        """Build a SQL expression for a token's log-likelihood ratio. Positive values suggest a random string."""
        ratios = f"CAST(split('{','.join(f'{ratio:.3f}' for ratio in self.log_ratios)}', ',') AS ARRAY<DOUBLE>)"
        merge_expr = f"struct(next AS state, walk.total + {ratios}[walk.state * {NUM_STATES} + next] AS total)"
        return f"aggregate({_to_state_indices(token)}, struct(0 AS state, 0D AS total), (walk, next) -> {merge_expr}).total"


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to samples with a ``value`` and an ``is_random`` label. Rows with nulls are ignored.

    Only the ratios, one per state transition, are collected to the driver. A chain without samples is uniform.
    """
    transitions = (
        samples.where("value <> ''")
        .selectExpr("is_random", f"{_to_state_indices('value')} AS states")
        .selectExpr(
            "is_random",
            f"explode(transform(states, (next, at) -> coalesce(get(states, at - 1), 0) * {NUM_STATES} + next)) AS step",
        )
        .unionByName(
            samples.sparkSession.range(NUM_STATES**2).toDF("step"),
            allowMissingColumns=True,
        )
        .groupBy("step")
        .agg(
            *named_columns(
                random="count_if(is_random)", ordinary="count_if(NOT is_random)"
            )
        )
    )

    def log_probability(count_column: str) -> str:
        smoothed = f"({count_column} + {PSEUDO_COUNT}D)"
        return f"ln({smoothed} / sum({smoothed}) OVER (PARTITION BY step DIV {NUM_STATES}))"

    ratios = transitions.selectExpr(
        "step", f"{log_probability('random')} - {log_probability('ordinary')}"
    ).collect()
    return RandomnessModel(tuple(ratio for _, ratio in sorted(ratios)))


def generate_training_samples(docs: DataFrame, max_documents: int = 1_000) -> DataFrame:
    """Generate synthetic training samples from up to ``max_documents`` documents of an unlabelled corpus.

    Ordinary samples are single words and word pairs joined in common identifier styles. Random samples are
    digests of the same pairs, encoded in the alphabets typically used for keys.
    """
    uniform_expr = deterministic_uniform("secrets")
    fraction = 2 * max_documents / max(docs.count(), 1)
    sample = (
        docs.selectExpr("text", f"{uniform_expr} AS draw")
        .where(f"draw < {fraction}")
        .orderBy("draw", "text")
    )
    word_regex = "[A-Za-z][a-z]{1,30}|[A-Z]{2,30}"
    word_pair_regex = quoted(rf"(?<!\S)(?:{word_regex}) (?:{word_regex})(?![\w+/-])")
    pairs = (
        sample.limit(max_documents)
        .selectExpr(f"explode(regexp_extract_all(text, {word_pair_regex}, 0)) AS pair")
        .distinct()
        .selectExpr(
            "pair",
            "sha1(pair) AS hex",
            "base64(unhex(left(sha2(pair, 256), 36))) AS base64",
        )
    )
    ordinary_styles = [
        "split_part(pair, ' ', 1)",
        "replace(lower(pair), ' ', '')",
        "replace(initcap(pair), ' ', '')",
        "lower(split_part(pair, ' ', 1)) || initcap(split_part(pair, ' ', 2))",
        "replace(upper(pair), ' ', '_')",
        *(f"replace(lower(pair), ' ', '{separator}')" for separator in "_-/"),
        "concat_ws(substr('_-/', pmod(hash(pair), 4) + 1, 1), split(pair, ' '), string(pmod(hash(hex), 2100)), '')",
    ]
    random_styles = ["hex", "upper(hex)", "base64", "translate(base64, '+/', '-_')"]
    random_styles += [
        f"{case}(translate(base64, '+/', ''))" for case in ("lower", "upper")
    ]
    return pairs.selectExpr(
        explode_records(
            {
                "value": f"elt(int(pmod(xxhash64(pair), {len(styles)})) + 1, {', '.join(styles)})",
                "is_random": label,
            }
            for label, styles in (("false", ordinary_styles), ("true", random_styles))
        )
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Return each document's ``secrets`` as (``kind``, ``start``, ``end``) spans, ordered by start and then kind.

    Offsets are in code points, and the end is exclusive. An ``assign`` span runs from its keyword to the end
    of the value. Base patterns are matched independently, so their spans may overlap. A token of 16 or more
    characters is reported as ``random`` if its log-likelihood ratio is at least ``min_log_ratio`` and no base
    span already covers it.

    Null and empty texts have no spans. A text with n matches takes O(n log n) work. Rows are scanned
    independently regardless of id, other columns are ignored, and empty input returns no rows.
    """
    patterns = BASE_PATTERNS | {LEARNED_KIND: CANDIDATE_PATTERN}
    matches = {
        kind: f"regexp_extract_all(text, {quoted(pattern.regex)}, 0)"
        for kind, pattern in patterns.items()
    }
    span_exprs = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        predicate = f"length(hit.value) >= {pattern.min_length}"
        if kind == LEARNED_KIND:
            predicate = f"{model.evidence('hit.value')} >= {min_log_ratio}"
        span = f"struct(hit.start AS start, {rank} AS rank, hit.end AS end, '{kind}' AS kind)"
        span_exprs.append(
            f"transform(filter({_locate_matches(kind, pattern)}, hit -> {predicate}), hit -> {span})"
        )
    is_base_or_uncovered = (
        f"span.kind <> '{LEARNED_KIND}' OR span.end > coalesce(get(reached, at - 1), 0)"
    )
    running_max_end = _prefix_scan(
        "greatest(here, earlier)", "spans.end", "size(spans)"
    )
    filtered_spans = f"transform(array({running_max_end}), reached -> filter(spans, (span, at) -> {is_base_or_uncovered}))[0]"
    return (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .select("*", *named_columns(**matches))
        .selectExpr("doc_id", f"array_sort(concat({', '.join(span_exprs)})) AS spans")
        .selectExpr(
            "doc_id",
            f"transform({filtered_spans}, span -> struct(span.kind, span.start, span.end)) AS secrets",
        )
    )


def _to_state_indices(token: str) -> str:
    return f"transform(split({token}, ''), letter -> instr('{ALPHABET}', letter))"


def _locate_matches(matches: str, pattern: Pattern) -> str:
    """Build SQL for each match's ``value``, ``start`` and ``end``, using running sums of match and gap lengths."""
    regex = quoted(pattern.regex)
    gaps = f"slice(split(text, {regex}, size({matches}) + 1), 1, size({matches}))"
    segment_lengths = (
        f"zip_with({gaps}, {matches}, (gap, match) -> length(gap) + length(match))"
    )
    value = (
        f"regexp_extract(match, {regex}, {pattern.group})" if pattern.group else "match"
    )
    end_offsets = _prefix_scan("here + earlier", segment_lengths, f"size({matches})")
    match_struct = f"struct({value} AS value, end - length(match) AS start, end AS end)"
    return f"zip_with({matches}, {end_offsets}, (match, end) -> {match_struct})"


def _prefix_scan(combine_expr: str, values: str, count: str) -> str:
    """Build SQL for a prefix scan of non-negative ``values``. ``combine_expr`` merges ``here`` and ``earlier``.

    The stride doubles on each pass. Appending running totals one at a time would copy the array for every element.
    """
    shifted = f"slice(concat(array_repeat(0, shiftleft(1, pass)), totals), 1, {count})"
    passes = f"sequence(0, int(log2(greatest({count}, 1))))"
    pass_expr = f"zip_with(totals, {shifted}, (here, earlier) -> {combine_expr})"
    return f"aggregate({passes}, {values}, (totals, pass) -> {pass_expr})"
