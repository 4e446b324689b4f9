"""Fuzzy matching of businesses across name variants, scripts and address changes.

Two registrations are linked if a normalized form of their names matches *and* two other attributes
agree. That evidence is weighed by how many same-name registrations would match by chance: a shared
date links two registrations with a rare name, but not two with a name that thousands share.
Every rule is an equality on derived columns, so no pairwise comparison or candidate cap is needed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import phonetic_key, tokenize_name, normalize_words
from rollbook.functions.rules import with_columns_evaluated_once
from rollbook.functions.text import normalize_alphanumeric
from rollbook.matching.industry import main_division
from rollbook.matching.suppliers import (
    MIN_ADDRESS_LENGTH,
    MIN_NAME_LENGTH,
    with_suppliers,
)
from rollbook.models import silver
from rollbook.operators.near_texts import one_edit_pairs
from rollbook.session import run_concurrently
from rollbook.sources.scratch import checkpoint, write_scratch_table


class MatchRule(NamedTuple):
    """A rule linking records that share a blocking key (``namesakes``) and have equal ``signals``.

    Names often correlate with industry, so the division narrows the block but is not a signal.
    """

    namesakes: tuple[str, ...]
    signals: tuple[str, ...]


MATCH_RULES = {
    "SOUNDS_ALIKE_AT_ONE_ADDRESS": MatchRule(("sound",), ("pincode", "address")),
    "SAME_NAME_AND_DATE": MatchRule(("name",), ("registration_date", "district")),
    "MOVED_WITHIN_PINCODE": MatchRule(("name", "division"), ("pincode",)),
    "MOVED_WITHIN_DISTRICT": MatchRule(("name", "division"), ("district",)),
    "MOVED_WITH_ITS_DATE": MatchRule(("name", "division"), ("registration_date",)),
}
TYPO_RULE_NAME = "TYPING_ERROR_AT_ONE_ADDRESS"

# Prior frequency of a single value of each signal in a national register. The prior is weighted as
# _PRIOR_ROWS observed rows, so it only matters for small tables and rare values.
_PRIOR_FREQUENCIES = {
    "registration_date": 5e-4,
    "district": 2e-3,
    "pincode": 1e-4,
    "address": 1e-3,
}
_PRIOR_ROWS = 1_000
# A name is rare up to this block size. In larger blocks, the expected number of chance matches
# must not exceed _MAX_CHANCE_MATCHES.
_RARE_NAME_THRESHOLD = 4
_MAX_CHANCE_MATCHES = 0.01
# Shorter phonetic keys are not distinctive enough, so the name itself is used instead.
_MIN_SOUND_LENGTH = 4


def match_suppliers(raw: DataFrame) -> DataFrame:
    """Return each registration with its ``supplier_key``, supplier size and own match ``evidence``.

    Uses the latest version of each raw registration, including those excluded from silver because
    of their names. A registration whose name has no letters or digits forms its own supplier.
    """
    features = write_scratch_table(_extract_features(raw))
    rule_edges, typo_edges = run_concurrently(
        features.sparkSession,
        lambda: checkpoint(_build_rule_edges(features)),
        lambda: checkpoint(_build_typo_edges(features)),
    )
    # A business can relocate anywhere, so all edges share a single scope.
    edges = rule_edges.unionByName(typo_edges).withColumn("scope", F.lit(0))
    evidence = (
        edges.selectExpr("explode(array(a, b)) AS enterprise_key", "rule")
        .groupBy("enterprise_key")
        .agg(F.expr("array_join(sort_array(collect_set(rule)), ', ') AS evidence"))
    )
    enterprises = features.select(
        "enterprise_key", "enterprise_name", "registration_date"
    )
    matched = with_suppliers(enterprises, edges).drop("registration_date")
    return matched.join(evidence, "enterprise_key", "left")


def _extract_features(raw: DataFrame) -> DataFrame:
    profiles = silver.with_activity_list(silver.get_latest_versions(raw))
    normalized = with_columns_evaluated_once(
        profiles, words=tokenize_name("enterprise_name")
    ).withColumns(
        {
            "name": F.nullif(F.array_join("words", ""), F.lit("")),
            "sound": phonetic_key("words"),
            "spelling": normalize_alphanumeric(normalize_words("enterprise_name")),
            "address": F.replace(normalize_words("communication_address"), F.lit(" ")),
            "division": main_division(),
        }
    )
    return normalized.selectExpr(
        *("enterprise_key", "enterprise_name", "registration_date", "pincode"),
        *("name", "spelling", "division"),
        f"if(length(sound) >= {_MIN_SOUND_LENGTH}, sound, name) AS sound",
        "nullif(address, '') AS address",
        "state_code || ' ' || district_code AS district",
    )


def _build_rule_edges(features: DataFrame) -> DataFrame:
    """Link records to their match group's smallest key, skipping likely chance matches."""
    group_cols = ["rule", "namesakes", "signals"]
    match_keys = features.select(
        F.col("enterprise_key").alias("a"),
        F.inline(
            F.array_compact(
                F.array(*(_match_key(*rule) for rule in MATCH_RULES.items()))
            )
        ),
    )
    group_sizes, frequencies, n_rows = run_concurrently(
        features.sparkSession,
        lambda: write_scratch_table(match_keys.groupBy(*group_cols).count()),
        lambda: write_scratch_table(_signal_frequencies(features)),
        features.count,
    )
    block_sizes = group_sizes.groupBy("rule", "namesakes").agg(
        F.sum("count").alias("crowd")
    )
    smoothed_freq = (F.col("holders") - F.col("count") + F.col("prior")) / (
        n_rows + _PRIOR_ROWS
    )
    accepted_groups = write_scratch_table(
        group_sizes.filter("count > 1")
        .join(checkpoint(block_sizes.filter("crowd > 1")), ["rule", "namesakes"])
        .withColumn("signal", F.explode("signals"))
        .join(frequencies, "signal")
        .groupBy(*group_cols, "crowd")
        .agg(F.product(smoothed_freq).alias("chance"))
        .filter(
            f"crowd <= {_RARE_NAME_THRESHOLD} OR (crowd - 1) * chance <= {_MAX_CHANCE_MATCHES}"
        )
        .select(*group_cols)
    )
    members = checkpoint(match_keys.join(accepted_groups, group_cols))
    representatives = members.groupBy(*group_cols).agg(F.min("a").alias("b"))
    return (
        members.join(checkpoint(representatives), group_cols)
        .filter("a <> b")
        .select("a", "b", "rule")
    )


def _match_key(rule_name: str, rule: MatchRule) -> Column:
    """Build a registration's match key for one rule, or null if any required column is null."""
    key = F.struct(
        F.lit(rule_name).alias("rule"),
        F.xxhash64(*rule.namesakes).alias("namesakes"),
        F.array(*map(_hash_signal, rule.signals)).alias("signals"),
    )
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in rule.namesakes + rule.signals
    )
    return F.when(F.expr(is_complete), key)


def _hash_signal(column: str) -> Column:
    return F.xxhash64(F.lit(column), column)


def _signal_frequencies(features: DataFrame) -> DataFrame:
    """Return the row count (``holders``) and prior pseudo-count of each repeated signal value."""
    signal_structs = (
        F.struct(
            _hash_signal(column).alias("signal"),
            F.lit(prior_freq * _PRIOR_ROWS).alias("prior"),
        )
        for column, prior_freq in _PRIOR_FREQUENCIES.items()
    )
    signals = features.select(F.inline(F.array(*signal_structs)))
    return (
        signals.groupBy("signal", "prior")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )


def _build_typo_edges(features: DataFrame) -> DataFrame:
    """Link names that are one edit apart at the same address.

    Both the name and the address must be long enough to be distinctive.
    """
    address_cols = ["pincode", "address"]
    eligible = features.dropna(subset=address_cols).filter(
        f"length(spelling) >= {MIN_NAME_LENGTH} AND length(address) >= {MIN_ADDRESS_LENGTH}"
    )
    shared_addresses = write_scratch_table(
        eligible.groupBy(*address_cols).count().filter("count > 1")
    )
    spellings = (
        eligible.join(shared_addresses, address_cols, "semi")
        .groupBy(*address_cols, "spelling")
        .agg(F.min("enterprise_key").alias("node"))
    )
    pairs = one_edit_pairs(checkpoint(spellings), address_cols, "spelling")
    return pairs.selectExpr("a.node AS a", "b.node AS b", f"'{TYPO_RULE_NAME}' AS rule")
