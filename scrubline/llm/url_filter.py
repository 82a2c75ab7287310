"""Classify URLs against allowlists and blocklists exactly, without joining the pages to the lists.

Each URL has only a few candidate rules, each a combination of a host suffix, a path prefix and a verdict. The
candidates of all pages form the universe of a Bloom filter cascade, which tests each of them for membership with no
false positives, using a few bytes per rule.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scrubline.llm.bloom import build_bloom_cascade, in_cascade, share
from scrubline.llm.columns import (
    lower_ascii,
    unique_column_name,
    text_of,
    expand_struct,
)
from scrubline.operators.frames import with_column_evaluated_once
from scrubline.sources.storage import stage

VERDICTS = ("allow", "block")

# A cascade of this many rules stays below 200 MB even for a universe of a trillion keys.
MAX_CASCADE_RULES = 20_000_000

# Field order determines rule precedence.
_RULE_TYPE = (
    "struct<length: int, host_length: int, verdict: string, host: string, path: string>"
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to each page, without shuffling the pages.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence; ties go to the longer host, then to ``block``.

    Args:
        pages: must be deterministic across reads, because the cascade is only exact for the rows it was built from.
        rules: ``host``, ``path`` (null matches any path) and ``verdict``. Rules with no host or with a verdict other
            than ``allow`` or ``block`` are ignored, and duplicates do not affect the result.
        default: the verdict when no rule matches, in which case ``rule`` is null.
        max_rules: the number of rules per broadcast cascade. Larger lists are hash-partitioned into several cascades,
            which are applied in sequence and give the same result.

    A URL that is null, empty or missing ``://`` gets an empty host and path and matches no rule. Long URLs are not
    truncated. Duplicate pages are preserved, empty input produces no rows, and the new columns overwrite existing
    columns of the same name.
    """
    valid_rules = rules.select(
        lower_ascii(text_of("host")).alias("host"),
        text_of("path").alias("path"),
        "verdict",
    )
    valid_rules = valid_rules.filter(
        (col("host") != "") & col("verdict").isin(*VERDICTS)
    )
    host = lower_ascii(regexp_extract(text_of("url"), "://([^/?#]*)", 1))
    path = regexp_extract(text_of("url"), "://[^/?#]*([^?#]*)", 1)

    parsed_col = unique_column_name(pages, "address")
    parsed_url = col(parsed_col)
    null_rule = lit(None).cast(_RULE_TYPE)
    pages = with_column_evaluated_once(
        pages,
        parsed_col,
        struct(host.alias("host"), path.alias("path"), null_rule.alias("best")),
    )
    n_partitions = math.ceil((valid_rules.count() or 1) / max_rules)
    for partition in range(n_partitions):
        partition_rules = valid_rules.filter(
            pmod(xxhash64("host", "path"), lit(n_partitions)) == partition
        )
        pages = _apply_rule_cascade(
            stage(pages, "judged") if partition else pages, parsed_col, partition_rules
        )

    result = struct(
        parsed_url["host"].alias("host"),
        parsed_url["path"].alias("path"),
        concat(parsed_url["best"]["host"], parsed_url["best"]["path"]).alias("rule"),
        coalesce(parsed_url["best"]["verdict"], lit(default)).alias("verdict"),
    )
    return expand_struct(pages, result).drop(parsed_col)


def _apply_rule_cascade(
    pages: DataFrame, parsed_col: str, rules: DataFrame
) -> DataFrame:
    """Update the ``best`` field of the parsed URL in ``parsed_col`` if ``rules`` has a higher-precedence match."""
    parsed_url = col(parsed_col)
    hashes_col = unique_column_name(pages, "questions")
    candidates = _generate_candidate_rules(parsed_url, rules)
    hashed_pages = with_column_evaluated_once(
        pages, hashes_col, transform(candidates, _hash_rule)
    )
    rule_hashes = rules.select(
        inline(array(_hash_rule(struct("host", "path", "verdict"))))
    )
    cascade = share(
        pages.sparkSession,
        build_bloom_cascade(rule_hashes, hashed_pages.select(inline(hashes_col))),
    )

    def probe_cascade(keys: pa.Array) -> pa.Array:
        high, low = (half.to_numpy() for half in keys.flatten().flatten())
        return pa.ListArray.from_arrays(
            pc.subtract(keys.offsets, keys.offsets[0]), in_cascade(cascade(), high, low)
        )

    match_flags = arrow_udf(probe_cascade, "array<boolean>")(hashes_col)
    best = array_max(
        zip_with(match_flags, candidates, lambda is_match, rule: when(is_match, rule))
    )
    return with_column_evaluated_once(
        hashed_pages,
        parsed_col,
        parsed_url.withField("best", greatest(best, parsed_url["best"])),
    ).drop(hashes_col)


def _generate_candidate_rules(parsed_url: Column, rules: DataFrame) -> Column:
    """Return an array of the candidate rules that would match a parsed URL.

    Candidates are limited to the host label counts and path lengths that occur in ``rules``.
    """
    rule_sizes = rules.selectExpr(
        r"collect_set(size(split(host, '\\.')))", "collect_set(length(path))"
    ).first()
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_sizes
    )
    hosts = transform(
        label_counts,
        lambda n: call_function("substring_index", parsed_url["host"], lit("."), -n),
    )
    paths = array_distinct(
        transform(path_lengths, lambda length: left(parsed_url["path"], length))
    )

    def expand_verdicts(host: Column, path: Column) -> Column:
        precedence = [
            (F.length(host) + F.length(path)).alias("length"),
            F.length(host).alias("host_length"),
        ]
        url_fields = [host.alias("host"), path.alias("path")]
        return array(
            *(
                struct(*precedence, lit(verdict).alias("verdict"), *url_fields)
                for verdict in VERDICTS
            )
        )

    def expand_paths(host: Column) -> Column:
        return flatten(transform(paths, lambda path: expand_verdicts(host, path)))

    return flatten(transform(array_distinct(hosts), expand_paths))


def _hash_rule(rule: Column) -> Column:
    fields = [rule["host"], rule["path"], rule["verdict"]]
    return struct(
        *(xxhash64(lit(half), *fields).alias(half) for half in ("high", "low"))
    )
