"""Tests of matching, prediction and estimates against ground truth. All businesses are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rollbook.matching import fuzzy, industry, suppliers
from rollbook.models.star import LiveStarSchema
from rollbook.quality import estimates
from rollbook.queries import matching, quality
from rollbook.sources.tables import create_empty_table
from tests.support import (
    activities,
    to_multiset,
    connect_duckdb,
    query_expected_rows,
    make_df,
    collect_as_dict,
    make_raw_row,
    write_tables,
)


def make_star(spark, rows):
    return LiveStarSchema(make_df(spark, "raw_records", rows))


def get_pairs_within_groups(group_by_member):
    members_by_group = defaultdict(list)
    for member, group in sorted(group_by_member.items()):
        members_by_group[group].append(member)
    return {
        pair for group in members_by_group.values() for pair in combinations(group, 2)
    }


def test_suppliers_are_linked_transitively_by_name_and_address(spark, any_group_size):
    rows = [
        make_raw_row(
            f"Chain link {index // 2}" + "." * (index % 2),
            communication_address=f"{(index + 1) // 2} VERY LONG MARKET ROAD",
        )
        for index in range(40)
    ]
    rows += [
        make_raw_row("CHAIN LINK 1", pincode="1"),
        make_raw_row("SHOP"),
        make_raw_row("shop"),
    ]
    entities_df = suppliers.supplier_entities(make_star(spark, rows))
    assert to_multiset(suppliers.supplier_counts(entities_df)) == to_multiset(
        [(1, 4, 43, 1, 40)]
    )


def make_registration(
    day, name, address="12, LONG MARKET ROAD", code="10111", **overrides
):
    fields = {"registration_date": f"{day}/01/2025", "activities": activities(code)}
    return make_raw_row(name, communication_address=address, **fields, **overrides)


def test_each_match_rule_links_records_but_name_or_address_alone_does_not(
    spark, tmp_path
):
    matches_by_rule = {
        "SOUNDS_ALIKE_AT_ONE_ADDRESS": make_registration(
            2, "लक्ष्मी किराना भंडार", code="99999"
        ),
        "TYPING_ERROR_AT_ONE_ADDRESS": make_registration(
            3, "LAXMI KIRANA BHANDAT", code="99999"
        ),
        "SAME_NAME_AND_DATE": make_registration(
            1, "Laxmi Kirana Bhandar", "-", "99999", pincode="2"
        ),
        "MOVED_WITHIN_DISTRICT": make_registration(
            4, "KIRANA BHANDAR LÁXMI PVT LTD", "-", pincode="3"
        ),
        "MOVED_WITH_ITS_DATE": make_registration(
            1, "M/S LAXMI KIRANA BHANDAR", "-", lg_st_code="2", pincode="5"
        ),
    }
    short_name_rows = [
        make_registration(7, "OM", "-", pincode="6"),
        make_registration(8, "Om", "-", lg_dt_code="12", pincode="6"),
    ]
    non_matches = [
        make_registration(1, "GANESH KIRANA BHANDAR"),
        make_registration(
            5, "LAXMI KIRANA BHANDAR.", "-", lg_dt_code="11", pincode="4"
        ),
        make_registration(6, "LAXMI KIRANA BHANDAR..", "-", "55555"),
        make_registration(
            9, "GANESH TRADERS", "1 HILL ROAD", "20000", lg_dt_code="20", pincode="20"
        ),
        make_registration(
            9, "Ganesh Traders", "2 LAKE ROAD", "30000", lg_dt_code="30", pincode="30"
        ),
        *(make_registration(1, name) for name in (None, ".", "--")),
    ]
    rows = [
        make_registration(1, "LAXMI KIRANA BHANDAR"),
        *matches_by_rule.values(),
        *short_name_rows,
        *non_matches,
    ]
    matched_df = matching.fuzzy_supplier_matching(
        spark, write_tables(tmp_path, raw_records=rows)
    )
    actual = {
        row.enterprise_name: (row.registrations, row.evidence)
        for row in matched_df.collect()
    }
    for rule, row in matches_by_rule.items():
        assert actual[row["enterprise_name"]] == (6, rule)
    assert actual["OM"] == actual["Om"] == (2, "MOVED_WITHIN_PINCODE")
    assert [actual[row["enterprise_name"]] for row in non_matches] == [(1, None)] * len(
        non_matches
    )


def test_common_names_match_only_when_two_signals_agree(spark):
    rng, rows, ground_truth = random.Random(1), [], {}
    for business_id in range(4_000):
        district = rng.randrange(550)
        location = {
            "lg_dt_code": str(district),
            "pincode": str(district * 13 + rng.randrange(13)),
        }
        registration_date = (
            f"{rng.randint(1, 28)}/{rng.randint(1, 12)}/{rng.randint(2020, 2025)}"
        )
        for occurrence in range(1 + (business_id < 300)):
            # Trailing dots make each name a unique key for this test; matching ignores them.
            name = "GANESH TRADERS" + "." * len(rows)
            row = make_registration(
                1, name, f"{business_id} ROAD {occurrence}", **location
            )
            rows.append(row | {"registration_date": registration_date})
            ground_truth[name] = business_id
    matched_df = fuzzy.match_suppliers(make_df(spark, "raw_records", rows))
    actual_pairs = get_pairs_within_groups(
        collect_as_dict(matched_df, "enterprise_name", "supplier_key")
    )
    assert len(actual_pairs & get_pairs_within_groups(ground_truth)) >= 0.95 * max(
        len(actual_pairs), 300
    )


def test_fuzzy_matching_precision_and_recall_on_synthetic_duplicates(spark):
    rng, rows, ground_truth = random.Random(1), [], {}

    def generate_word():
        return "".join(
            rng.choice("BDGKLMNPRSTV") + rng.choice("AEIOU") for _ in range(4)
        )

    def add_registration(business_id, name, **overrides):
        registration_date = f"{rng.randint(1, 28)}/{rng.randint(1, 12)}/2025"
        defaults = {
            "communication_address": f"{business_id // 3} SHARED MARKET BUILDING"
        }
        activities_json = activities(str(10_000 + business_id % 7 * 1_000))
        rows.append(
            make_raw_row(
                name,
                registration_date=registration_date,
                activities=activities_json,
                **defaults | overrides,
            )
        )
        ground_truth[name] = business_id

    for business_id in range(300):
        words = [
            generate_word(),
            generate_word(),
            rng.choice(["TRADERS", "DAIRY", "TEXTILES"]),
        ]
        name, typo_index = " ".join(words), rng.randrange(20)
        add_registration(business_id, name)
        variants = [
            (name[:typo_index] + rng.choice("XQZ") + name[typo_index + 1 :], {}),
            ("M/s " + " ".join(reversed(words)).title() + " Pvt. Ltd.", {}),
            (
                name.lower(),
                {"communication_address": f"{generate_word()} NEW PREMISES"},
            ),
            (name + " & CO", {"communication_address": None, "pincode": "403999"}),
        ]
        for variant, overrides in rng.sample(variants, rng.randint(0, 3)):
            add_registration(business_id, variant, **overrides)

    matched_df = fuzzy.match_suppliers(make_df(spark, "raw_records", rows))
    actual_pairs = get_pairs_within_groups(
        collect_as_dict(matched_df, "enterprise_name", "supplier_key")
    )
    expected_pairs = get_pairs_within_groups(ground_truth)
    assert len(actual_pairs & expected_pairs) / len(actual_pairs) >= 0.99
    assert len(actual_pairs & expected_pairs) / len(expected_pairs) >= 0.99


def test_held_out_accuracy_is_comparable_to_last_word_baseline(spark, sample_tables):
    predictions_df = matching.industry_from_name(spark, sample_tables)
    connection = connect_duckdb(sample_tables)
    rows = predictions_df.collect()
    names = dict(
        query_expected_rows(
            connection, "silver_enterprises", "enterprise_key", "enterprise_name"
        ).keys()
    )
    codes = sorted(
        query_expected_rows(
            connection, "silver_activities", "enterprise_key", "nic_code"
        ),
        reverse=True,
    )
    divisions = {key: code[:2] for key, code in codes if re.fullmatch("[0-9]{5}", code)}
    splits = {key: "test" if key[0] in "012" else "train" for key in divisions}
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (key, divisions.get(key), splits.get(key, "unlabelled")) for key in names
    )

    def get_last_word(row):
        return re.findall("[A-Za-z]+", names[row.enterprise_key])[-1].upper()

    division_counts = defaultdict(Counter)
    for row in sorted(
        (row for row in rows if row.split == "train"), key=lambda row: row.division
    ):
        for feature in (get_last_word(row), None):
            division_counts[feature][row.division] += 1
    test_rows = [row for row in rows if row.split == "test"]
    baseline_correct = sum(
        division_counts.get(get_last_word(row), division_counts[None]).most_common(1)[
            0
        ][0]
        == row.division
        for row in test_rows
    )
    model_correct = sum(row.predicted_division == row.division for row in test_rows)
    assert model_correct >= baseline_correct - 0.02 * len(test_rows)
    assert {row.predicted_division for row in rows} <= set(division_counts[None])
    assert to_multiset(industry.held_out_accuracy(predictions_df)) == to_multiset(
        [(len(test_rows), model_correct / len(test_rows))]
    )


def test_predictions_are_case_insensitive_and_null_without_training_data(spark):
    unlabelled = [
        make_raw_row(name) for name in ("zed dairy pvt", "ZED DAIRY PVT", "Unseen")
    ]
    industries = {"DAIRY": ("10500", 40), "LOOMS": ("13100", 80)}
    labelled = [
        make_raw_row(f"{index} {keyword}", activities=activities("1", code))
        for keyword, (code, count) in industries.items()
        for index in range(count)
    ]
    trained_df = industry.predict_divisions(make_star(spark, labelled + unlabelled))
    assert to_multiset(trained_df.filter("division IS NULL"), "predicted_division") == {
        ("10",): 2,
        ("13",): 1,
    }
    untrained_df = industry.predict_divisions(make_star(spark, unlabelled))
    assert to_multiset(untrained_df, "split", "predicted_division") == {
        ("unlabelled", None): 3
    }


def test_approx_enterprise_counts_are_within_tolerance(spark, sample_tables):
    record_counts = query_expected_rows(
        connect_duckdb(sample_tables), "named_records", "source_state", "enterprise_key"
    )
    counts_by_scope = defaultdict(Counter)
    for (state, key), count in record_counts.items():
        for scope in (("state", state), ("all", "")):
            counts_by_scope[scope][key] += count
    actual = quality.approx_enterprise_counts(spark, sample_tables).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        scope: (
            key_counts.total(),
            pytest.approx(len(key_counts), rel=0.03, abs=2),
        )
        for scope, key_counts in counts_by_scope.items()
    }


def test_finds_frequent_names_when_cardinality_exceeds_sketch_size(spark):
    total = 400_000
    true_counts = {"": 100_000, "SHOPé": 1_000, "NA": 400, "RARE": 199}
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    names = [
        f" {name.translate(lowercase_table)}"
        for name, count in true_counts.items()
        for _ in range(count)
    ]
    names += [f"N{index}" for index in range(total - len(names))] + [None]
    random.Random(2).shuffle(names)
    actual = estimates.find_frequent_names(
        make_df(spark, "enterprise_name string", zip(names))
    ).collect()
    assert {row.enterprise_name: row[1:] for row in actual} == {
        name: (pytest.approx(true_counts[name], abs=0.0005 * total), total)
        for name in (
            "",
            "SHOPé",
            "NA",
        )
    }


def test_estimates_handle_empty_table(spark):
    raw_df = create_empty_table(spark, "raw_records")
    assert to_multiset(estimates.estimate_enterprise_counts(raw_df)) == to_multiset(
        [("all", "", 0, 0)]
    )
    assert estimates.find_frequent_names(raw_df).isEmpty()
