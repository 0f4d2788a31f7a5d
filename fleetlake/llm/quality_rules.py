"""Rule-based document quality filtering, adjusted by each host's failure rate.

Quality signals are computed for every document and checked against the rules. Failures are then
counted per host, and each host's failure rate is shrunk towards a beta prior fitted to all hosts,
so that two bad pages do not block a host but two thousand do. The host verdict controls filtering:

* ``blocked``: nearly all documents fail, so even the passing ones are dropped;
* ``trusted``: almost none fail, so a table or listing that only fails a style rule is kept;
* ``mixed``: each document must pass all rules.

Documents that are too short or too repetitive are always dropped. Everything runs in Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from fleetlake.operators.joins import lookup_join
from fleetlake.plans.metrics import compute_metrics
from fleetlake.plans.scratch import materialize

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    """The two base rules above apply to every host. The style rules follow."""
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    word_length_range: tuple[float, float] = (2.0, 15.0)
    block_above: float = 0.75
    trust_below: float = 0.02
    margin: float = 2.0
    """Number of posterior standard deviations by which a host's rate must clear either threshold."""

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def style_failed(self) -> Column:
        n_words, (min_length, max_length) = col("n_words"), self.word_length_range
        return (
            (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines"))
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    mean: float
    strength: float
    """Effective sample size of the prior, in documents: the sum of its two shape parameters."""


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the quality signals of each full ``text``; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and lines without a word are ignored.

    * ``n_words``, ``n_lines``: word and line counts;
    * ``word_chars``: number of code points in words;
    * ``n_symbols``: number of characters from ``#*$%&|<>``;
    * ``n_dup_lines``: number of lines that duplicate an earlier line;
    * ``n_repeat_words``: number of words covered by a word trigram that occurs more than once.

    Runs without a shuffle, in O(n log n) time for a row with n words.
    """
    text = coalesce("text", lit(""))
    words = col("_words")
    lines = col("_lines")
    signals = {
        "n_words": size(words),
        "n_lines": size(lines),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(
            concat_ws("", regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0))
        ),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(
            _keep_adjacent_duplicates(col("_windows"), _ngram_text)["start"]
        ),
    }
    signals_df = (
        docs.drop(*signals)
        .withColumn("_words", regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn(
            "_lines",
            F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .withColumn("_keys", sort_array(_ngram_sort_keys(words)))
        .withColumn(
            "_windows",
            sort_array(_find_candidate_duplicate_ngrams(words, col("_keys"))),
        )
        .withColumn(
            "_signals",
            struct(*(signals[name].cast("bigint").alias(name) for name in signals)),
        )
    )
    # The generator blocks predicate pushdown, which would re-evaluate each step for every word.
    return signals_df.select("*", inline(array("_signals"))).drop(
        "_words", "_lines", "_keys", "_windows", "_signals"
    )


def _ngram_sort_keys(words: Column) -> Column:
    """Pack each n-gram's hash and start index into a bigint, which sorts much faster than text."""

    def build_sort_key(first_word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            first_word, *(words[start + offset] for offset in range(1, _NGRAM_SIZE))
        )
        return shiftleft(ngram_hash.cast("bigint"), 32) + start

    return transform(
        F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0))),
        build_sort_key,
    )


def _find_candidate_duplicate_ngrams(words: Column, sorted_keys: Column) -> Column:
    """Return the ``text`` and ``start`` of each n-gram whose hash occurs more than once."""

    def extract_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = array_join(F.slice(words, start + 1, _NGRAM_SIZE), " ")
        return struct(text.alias("text"), start.alias("start"))

    return transform(
        _keep_adjacent_duplicates(sorted_keys, lambda key: shiftright(key, 32)),
        extract_ngram,
    )


def _ngram_text(window: Column) -> Column:
    return window["text"]


def _keep_adjacent_duplicates(
    sorted_array: Column, part: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array whose key, given by ``part``, matches a neighbour's."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_element = get(sorted_array, index - 1)
        next_element = get(sorted_array, index + 1)
        return (part(element) == part(prev_element)) | (
            part(element) == part(next_element)
        )

    return F.filter(sorted_array, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    word_indices = transform(
        starts, lambda start: array(*(start + offset for offset in range(_NGRAM_SIZE)))
    )
    return size(array_distinct(flatten(word_indices)))


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; null if there is none."""
    return nullif(regexp_extract(lower(source), _HOST_PATTERN, 1), lit(""))


def apply_quality_rules(
    signals_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the rules to rows with a ``source`` and the columns from ``compute_quality_signals``.

    Adds or replaces ``host``, ``base_failed``, ``style_failed``, ``host_failure_rate``,
    ``host_verdict`` and ``kept``. Every row counts towards its host, including duplicates. Rows
    without a host are treated as ``mixed`` and have a null rate. Empty input produces empty output.

    The rows are materialized once, so drop the text first unless it is needed. Host counts are
    partially aggregated before the shuffle, and Spark either broadcasts the host table or splits
    the skewed join partitions of a dominant host.
    """
    flags = {
        "host": extract_host(col("source")),
        "base_failed": rules.base_failed(),
        "style_failed": rules.style_failed(),
    }
    flagged_df = materialize(
        signals_df.drop("host_failure_rate", "host_verdict").withColumns(flags)
    )
    hosts = compute_host_verdicts(flagged_df, rules).select(
        "host", "host_failure_rate", "host_verdict"
    )
    verdict = coalesce("host_verdict", lit("mixed"))
    is_accepted = (verdict == "trusted") | ((verdict == "mixed") & ~col("style_failed"))
    return lookup_join(flagged_df, hosts, ["host"]).withColumns(
        {"host_verdict": verdict, "kept": is_accepted & ~col("base_failed")}
    )


def compute_host_verdicts(
    flagged: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, ``host_failure_rate`` and ``host_verdict`` per ``host``."""
    failure_count = count_if(col("base_failed") | col("style_failed"))
    hosts = materialize(
        flagged.where(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_docs"), failure_count.alias("n_failed"))
    )
    prior = fit_beta_prior(hosts)
    posterior_strength = col("n_docs") + prior.strength
    rate = (col("n_failed") + prior.mean * prior.strength) / posterior_strength
    margin_of_error = rules.margin * sqrt(rate * (1 - rate) / (posterior_strength + 1))
    verdict = (
        when(rate - margin_of_error > rules.block_above, "blocked")
        .when(rate + margin_of_error < rules.trust_below, "trusted")
        .otherwise("mixed")
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_verdict": verdict})


def fit_beta_prior(
    hosts: DataFrame, strength_range: tuple[float, float] = (2.0, 1000.0)
) -> BetaPrior:
    """Fit a beta prior to host failure rates by the weighted method of moments (Kleinman, 1973).

    Only variance in excess of sampling noise counts. The strength is clamped to ``strength_range``
    and falls back to the minimum when it cannot be estimated: one host, or one document per host.
    """
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    totals = compute_metrics(
        hosts,
        hosts=count("*"),
        docs=F.sum(n_docs),
        failed=F.sum(n_failed),
        squared_docs=F.sum(n_docs * n_docs),
        squared_rates=F.sum(n_failed * n_failed / n_docs),
    )
    min_strength, max_strength = strength_range
    if not totals["hosts"]:
        return BetaPrior(0.5, min_strength)
    mean = (totals["failed"] + 0.5) / (totals["docs"] + 1)
    degrees_of_freedom = totals["hosts"] - 1
    denominator = (
        totals["docs"] - totals["squared_docs"] / totals["docs"] - degrees_of_freedom
    )
    if denominator <= 0:
        return BetaPrior(mean, min_strength)
    sum_of_squares = totals["squared_rates"] - totals["failed"] ** 2 / totals["docs"]
    correlation = (
        sum_of_squares / (mean * (1 - mean)) - degrees_of_freedom
    ) / denominator
    return BetaPrior(
        mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    )
