from __future__ import annotations

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from adledger.llm import queries, sharding
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    collect_row_counts,
    read_sample_rows,
)


def expected_shard_slots(n_rows: int, n_shards: int) -> Counter:
    return Counter(
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(len(range(shard, n_rows, n_shards)))
    )


@pytest.mark.parametrize(("copies", "shards"), [(0, 20), (500, 7), (30, 1)])
def test_rows_get_unique_slots_in_balanced_shards(spark, copies, shards):
    rows = [
        *edge_case_rows("text"),
        *[(1, "same")] * copies,
        *((n, "copy") for n in range(copies)),
    ]
    docs_df = create_corpus_df(spark, rows)
    sharded_df = sharding.shuffle_into_shards(
        docs_df.withColumn("slot", lit("mine")), shards
    )
    assert sharded_df.dtypes == [*docs_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    actual = list(
        collect_row_counts(sharded_df, "doc_id", "text", "shard", "slot").elements()
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert Counter(row[2:] for row in actual) == expected_shard_slots(len(rows), shards)


def test_duplicate_rows_share_a_shard_only_by_chance(spark):
    duplicated_df = create_corpus_df(spark, [(n // 2, "text") for n in range(1600)])
    sharded_df = sharding.shuffle_into_shards(duplicated_df, shards=8)
    n_colocated_pairs = sum(
        count == 2
        for count in collect_row_counts(sharded_df, "doc_id", "shard").values()
    )
    assert 60 < n_colocated_pairs < 140


def test_duplicate_rows_do_not_skew_source_blocks_or_cluster_in_output(spark):
    docs_df = create_corpus_df(
        spark, [(None, "copy")] * 1200 + [(n, "other") for n in range(2400)]
    )
    _, source_sizes = sharding.assign_source_blocks(docs_df, sources=61, seed=0)
    assert source_sizes.sum() == 3600 and source_sizes.max() < 2 * 61

    sharded_df = sharding.shuffle_into_shards(docs_df, shards=8)
    sorted_rows = sorted(
        collect_row_counts(sharded_df, "shard", "slot", "text").elements()
    )
    assert [row[:2] for row in sorted_rows] == [
        (shard, slot) for shard in range(8) for slot in range(450)
    ]
    assert collect_row_counts(sharded_df, *docs_df.columns) == collect_row_counts(
        docs_df, *docs_df.columns
    )
    is_duplicate = np.array([text == "copy" for *_, text in sorted_rows])
    assert 340 < (is_duplicate[1:] & is_duplicate[:-1]).sum() < 460


def test_handles_empty_input(spark):
    assert sharding.shuffle_into_shards(create_corpus_df(spark, []), 8).collect() == []


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(n_partitions: int, seed: int) -> list[int]:
        sharded_df = sharding.shuffle_into_shards(
            spark.range(0, 5000, 1, n_partitions), 4, seed
        )
        return (
            sharded_df.toArrow()
            .sort_by([("shard", "ascending"), ("slot", "ascending")])["id"]
            .to_pylist()
        )

    baseline_ids = get_shuffled_ids(1, 0)
    assert baseline_ids == get_shuffled_ids(7, 0)
    assert (
        abs(
            np.corrcoef(
                [
                    baseline_ids,
                    get_shuffled_ids(1, 1),
                    range(5000),
                    np.roll(baseline_ids, 1),
                ]
            )[0, 1:]
        ).max()
        < 0.05
    )


def test_count_matrix_has_exact_margins_and_hypergeometric_distribution():
    source_sizes = np.array([3, 0, 5, 2, 4])
    target_sizes = np.array([6, 1, 7])
    n_trials = 2000
    matrices = np.array(
        [
            [
                sharding.sample_target_counts(i, source_sizes, target_sizes, seed)
                for i in range(5)
            ]
            for seed in range(n_trials)
        ]
    )
    assert (matrices.sum(axis=2) == source_sizes).all() and (
        matrices.sum(axis=1) == target_sizes
    ).all()
    expected_pmf = [comb(6, k) * comb(8, 5 - k) / comb(14, 5) for k in range(6)]
    assert np.bincount(matrices[:, 2, 0], minlength=6) / n_trials == pytest.approx(
        expected_pmf, abs=0.03
    )


def test_hypergeometric_sampling_scales_to_a_trillion_rows():
    sampled_counts = sharding.sample_hypergeometric(
        np.random.default_rng(0), np.full(1000, 10**9), 4 * 10**11
    )
    assert sampled_counts.sum() == 4 * 10**11
    assert sampled_counts.std() == pytest.approx(np.sqrt(10**9 * 0.4 * 0.6), rel=0.1)


def test_output_files_are_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(spark.range(100), str(tmp_path / "out"), 3)
    for shard, size in enumerate([34, 33, 33]):
        slots_by_file = [
            pq.read_table(file)["slot"].to_pylist()
            for file in (tmp_path / f"out/shard={shard}").glob("*.parquet")
        ]
        assert all(slots == sorted(slots) for slots in slots_by_file) and sorted(
            sum(slots_by_file, [])
        ) == list(range(size))


def test_shard_report_has_expected_checksums_and_slots_on_samples(spark, samples):
    rows = read_sample_rows(samples)
    actual = list(
        collect_row_counts(queries.shuffled_shards(spark, str(samples)), "*").elements()
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert Counter(row[4:6] for row in actual) == expected_shard_slots(len(rows), 8)
