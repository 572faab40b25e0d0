"""Tests for characteristic profiles and score distributions."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairgauge.operators.profile import accumulate_profiles, merge_profiles, profile
from pairgauge.plans.profiles.distributions import (
    agreement_weights,
    approx_paired_populations,
    approx_score_quantiles,
    characteristic_correlations,
    score_histograms,
)
from pairgauge.plans.profiles.summaries import (
    incremental_score_profile,
    profile_by_label,
    rescoring_changes,
)
from pairgauge.sources.reader import read_table
from pairgauge.sources.schemas import DEED_PAIRS
from pairgauge.spec import ADDRESS, APN, BUYER, DEED_LINKAGE, SCORES, SELLER
from tests.support import (
    NAN,
    add_rows,
    assert_rows,
    day,
    collect_by_key,
    make_pair,
    get_physical_plan,
    read_table_rows,
)

APN_FILTER = f"characteristic = '{APN.name}'"


def test_profile_uses_one_scan_and_one_shuffle(spark, small_tables):
    pairs_df = read_table(spark, small_tables, DEED_PAIRS)
    plan = get_physical_plan(profile(pairs_df, DEED_LINKAGE.characteristics))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_statistics_are_null_with_too_few_values(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        DEED_PAIRS,
        [make_pair(1, 0.0, 0.5, NAN), make_pair(2, 1.0, NAN, None)],
    )
    assert_rows(
        profile(read_table(spark, data_dir, DEED_PAIRS), [APN, ADDRESS, BUYER]).drop(
            "hit_score"
        ),
        [
            (2, APN.name, 2, 0.0, 1.0, 0.5, math.sqrt(0.5), 1),
            (2, ADDRESS.name, 1, 0.5, 0.5, 0.5, None, 0),
            (2, BUYER.name, 0, None, None, None, None, 0),
        ],
    )


def test_merged_stddev_is_numerically_stable_with_large_mean(spark, tmp_path):
    values = [1e8 + i % 5 / 8 for i in range(40)]
    rows = [
        make_pair(i, value, scored_at=day(1 + i % 3)) for i, value in enumerate(values)
    ]
    data_dir = add_rows(
        tmp_path, DEED_PAIRS, [*rows, make_pair(99, None, scored_at=day(4))]
    )
    daily_df = profile(read_table(spark, data_dir, DEED_PAIRS), [APN], ["scored_at"])
    expected = pytest.approx(statistics.stdev(values), rel=1e-6)
    assert merge_profiles(daily_df, []).first().stddev == expected
    assert (
        collect_by_key(accumulate_profiles(daily_df, "scored_at"), "scored_at")[
            day(4)
        ].stddev
        == expected
    )


def test_incremental_profile_overwrites_only_reloaded_days(spark, tmp_path, store_dir):
    def load_batch(batch_name, scores_by_day, days=()):
        rows = [
            make_pair(i, score, scored_at=day(day_num))
            for i, (day_num, score) in enumerate(scores_by_day)
        ]
        data_dir = add_rows(tmp_path / batch_name, DEED_PAIRS, rows)
        cumulative_df = incremental_score_profile(spark, data_dir, store_dir, days)
        return cumulative_df.filter(APN_FILTER).select(F.day("day"), "sample", "max")

    assert_rows(load_batch("first", [(1, 0.1), (2, 0.9)]), [(1, 1, 0.1), (2, 2, 0.9)])
    reloaded_df = load_batch("again", [(2, 0.2), (2, 0.3), (3, 0.4)])
    assert_rows(reloaded_df, [(1, 1, 0.1), (2, 3, 0.3), (3, 4, 0.4)])
    backfilled_df = load_batch("chosen", [(1, 0.8), (3, 0.5)], days=["2024-01-03"])
    assert_rows(backfilled_df, [(1, 1, 0.1), (2, 3, 0.3), (3, 4, 0.5)])


def test_median_is_exact_for_odd_and_even_counts(spark, tmp_path):
    address_scores_by_apn = {
        0.0: [0.1, 0.1, 0.4, 0.9, None],
        1.0: [0.3, 0.2, 0.7],
        None: [NAN],
    }
    score_rows = [
        (apn, address)
        for apn, values in address_scores_by_apn.items()
        for address in values
    ]
    data_dir = add_rows(
        tmp_path,
        DEED_PAIRS,
        [make_pair(i, *scores) for i, scores in enumerate(score_rows)],
    )
    result_df = profile_by_label(spark, data_dir).filter(col("feature") == ADDRESS.name)
    assert_rows(
        result_df.select("label_group", "pairs", "sample", "median"),
        [("match", 5, 4, 0.25), ("non_match", 3, 3, 0.3), ("missing", 1, 0, None)],
    )


def test_median_is_exact_below_histogram_resolution(spark, tmp_path):
    clustered_scores = [0.5 + math.sin(i) / 1e7 for i in range(400)]
    out_of_range_scores = [10 + i % 37 * 1.5 for i in range(400)]
    rows = [
        make_pair(i, 0.0, *scores)
        for i, scores in enumerate(zip(clustered_scores, out_of_range_scores))
    ]
    profiles = collect_by_key(
        profile_by_label(spark, add_rows(tmp_path, DEED_PAIRS, rows)), "feature"
    )
    assert profiles[ADDRESS.name].median == statistics.median(clustered_scores)
    assert profiles[BUYER.name].median == statistics.median(out_of_range_scores)


def test_bins_include_lower_bound_and_last_bin_includes_upper_bound(spark, tmp_path):
    scores = [0.0, 0.5, math.nextafter(0.5, 0), 1.0, 1.01, -0.01, NAN, math.inf]
    data_dir = add_rows(
        tmp_path, DEED_PAIRS, [make_pair(i, score) for i, score in enumerate(scores)]
    )
    result_df = (
        score_histograms(spark, data_dir, bins=2)
        .filter(APN_FILTER)
        .drop("characteristic")
    )
    assert_rows(result_df, [(0, 2, 1, 0, 0.5), (1, 2, 0, 1, 1.0)])


def test_correlation_is_null_for_constant_column(spark, tmp_path):
    rows = [
        make_pair(1, 0.0, 1.0, 0.1),
        make_pair(2, 0.5, 0.5, 0.1),
        make_pair(3, 1.0, 0.0, 0.1),
    ]
    correlations_df = characteristic_correlations(
        spark, add_rows(tmp_path, DEED_PAIRS, rows)
    )
    correlations = collect_by_key(
        correlations_df, "characteristic_a", "characteristic_b"
    )
    assert correlations[APN.name, ADDRESS.name].correlation == pytest.approx(-1)
    assert correlations[APN.name, BUYER.name][2:] == (3, None)
    assert correlations[APN.name, SELLER.name][2:] == (0, None)


def test_weights_are_log_ratios_and_null_for_single_class_outcomes(spark, tmp_path):
    score_rows = [(0.0, 0.0), (0.0, None), (1.0, 0.0), *[(1.0, 0.5)] * 7, (0.5, 0.0)]
    data_dir = add_rows(
        tmp_path,
        DEED_PAIRS,
        [make_pair(i, *scores) for i, scores in enumerate(score_rows)],
    )
    assert_rows(
        agreement_weights(spark, data_dir)
        .filter(col("feature") == ADDRESS.name)
        .drop("feature"),
        [
            ("agrees", 1, 1, 0.5, 0.125, 2.0),
            ("differs", 0, 7, 0.0, 0.875, None),
            ("missing", 1, 0, 0.5, 0.0, None),
        ],
    )


def test_rescoring_compares_earliest_and_latest_records(spark, tmp_path):
    history = [(3, 0.0, 1), (2, 0.9, 2), (1, 0.5, 3)]
    rows = [
        make_pair(
            pair_id, score, source_deed_id=7, target_deed_id=8, scored_at=day(day_num)
        )
        for pair_id, score, day_num in history
    ]
    changes_df = rescoring_changes(
        spark, add_rows(tmp_path, DEED_PAIRS, [*rows, make_pair(9, 0.0)])
    )
    assert_rows(changes_df.filter(APN_FILTER), [(APN.name, 1, 1, 0, 1, 0.5)])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, rough_tables, tmp_path
):
    add_rows(tmp_path, DEED_PAIRS, read_table_rows(rough_tables, DEED_PAIRS))
    large_county_rows = [
        make_pair(i, math.sin(i), county_code="crowded") for i in range(50_000)
    ]
    data_dir = add_rows(tmp_path, DEED_PAIRS, large_county_rows)
    values_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, DEED_PAIRS):
        for score in SCORES:
            if row[score.name] is not None and not math.isnan(row[score.name]):
                values_by_group[row["county_code"], score.name].append(row[score.name])
    estimates = approx_score_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(values_by_group)
    for county, score, percentile, sample_size, estimate in estimates:
        sorted_values = sorted(values_by_group[county, score])
        assert sample_size == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) / sample_size
            <= percentile / 100 + 0.01
        )
        assert (
            bisect_right(sorted_values, estimate) / sample_size
            >= percentile / 100 - 0.01
        )


def test_approx_populations_are_close_to_exact_distinct_counts(spark, tmp_path):
    rows_by_period = defaultdict(list)
    for i in range(60_000):
        apn = (0.0, 0.5, None, NAN, 1.0)[i % 5]
        month = 12 if i == 1 else 1 + i % 3
        row = make_pair(i, apn, source_deed_id=i % 7001, scored_at=day(1, month))
        rows_by_period["all"].append(row)
        rows_by_period[f"{row['scored_at']:%Y-%m}"].append(row)
    data_dir = add_rows(tmp_path, DEED_PAIRS, rows_by_period["all"])
    estimates = collect_by_key(approx_paired_populations(spark, data_dir), "period")
    assert set(estimates) == set(rows_by_period)
    for period, rows in rows_by_period.items():
        matches = [row for row in rows if row[APN.name] == 0]
        exact_counts = [
            len({row[f"{side}_deed_id"] for row in subset})
            for subset in (rows, matches)
            for side in ("source", "target")
        ]
        assert estimates[period].pairs == len(rows)
        assert list(estimates[period][2:]) == pytest.approx(exact_counts, rel=0.05)


def test_approx_populations_are_zero_for_empty_table(spark, tmp_path):
    data_dir = add_rows(tmp_path, DEED_PAIRS, [])
    assert_rows(approx_paired_populations(spark, data_dir), [("all", 0, 0, 0, 0, 0)])
