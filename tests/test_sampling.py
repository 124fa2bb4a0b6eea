"""Tests that splits, shuffles and bootstrap samples have exact sizes and ignore file layout."""

import math
from collections import Counter

import numpy as np
import pytest

from tablewright.operators.training import random_split
from tablewright.plans.image_analysis import epoch_augmentation
from tablewright.plans.review_texts import build_epoch_batches
from tablewright.plans.salaries import draw_bootstrap_sample
from tests.comparison import assert_rows_equal
from tests.tables import simulate_large_tables, write_table


def test_random_split_is_independent_of_partitioning_and_slicing(spark):
    df = spark.range(500)
    baseline = random_split(df, "id").collect()
    with simulate_large_tables(spark):
        assert_rows_equal(random_split(df.repartition(5), "id"), baseline)
    assert sorted(random_split(df, "id", seed=1).collect()) != sorted(baseline)


def test_bootstrap_is_independent_of_file_layout_and_slicing(spark, odd_data, tmp_path):
    baseline = draw_bootstrap_sample(spark, odd_data).collect()
    employees_df = spark.read.parquet(f"{odd_data}/employees.parquet")
    employees_df.repartition(5).write.parquet(f"{tmp_path}/employees.parquet")
    with simulate_large_tables(spark):
        assert_rows_equal(draw_bootstrap_sample(spark, tmp_path), baseline)
    assert sorted(draw_bootstrap_sample(spark, odd_data, seed=1).collect()) != sorted(
        baseline
    )


def test_each_epoch_is_an_independent_permutation(spark, odd_data, any_size):
    batches = build_epoch_batches(spark, odd_data).toPandas()
    review_ids = sorted(
        spark.read.parquet(f"{odd_data}/reviews.parquet").toPandas().review_id
    )
    slots = batches.pivot(index="review_id", columns="epoch", values="slot")
    assert list(slots.index) == review_ids[: len(review_ids) * 4 // 5]
    assert list(slots.columns) == list(range(1, 11))
    assert all(sorted(slots[epoch]) == list(range(len(slots))) for epoch in slots)
    assert (batches.batch_id == batches.slot // 32).all()
    assert np.abs(np.triu(slots.reset_index().corr(), 1)).max() < 0.4


def test_bootstrap_sample_size_matches_input_row_count(spark, medium_data):
    row_count = spark.read.parquet(f"{medium_data}/employees.parquet").count()
    sample = draw_bootstrap_sample(spark, medium_data).toPandas()
    assert sample.times_drawn.sum() == row_count and sample.row_no.is_unique
    assert abs(len(sample) - (1 - 1 / math.e) * row_count) < 2 * math.sqrt(row_count)


@pytest.mark.parametrize(("rows", "drawn"), [([(7, 1)], [(7, 1, None, 1)]), ([], [])])
def test_bootstrap_handles_single_row_and_empty_input(spark, tmp_path, rows, drawn):
    assert_rows_equal(
        draw_bootstrap_sample(spark, write_table(tmp_path, "employees", rows)), drawn
    )


def test_training_images_are_randomly_shifted_and_flipped_each_epoch(spark, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 256, (200, 3, 4, 4))
    images = [
        {"pair_id": n, "label": n % 10, "pixels": image.ravel().tolist()}
        for n, image in enumerate(pixels)
    ]
    invalid_fields = [
        {"label": 10},
        {"label": None},
        {"pixels": [1] * 47},
        {"pixels": [1] * 47 + [None]},
    ]
    images += [
        images[0] | {"pair_id": -1 - n} | override
        for n, override in enumerate(invalid_fields)
    ]
    rows = epoch_augmentation(
        spark, write_table(tmp_path, "image_pairs", images)
    ).collect()
    expected = [(n, epoch, n % 10) for n in range(200) for epoch in range(1, 9)]
    assert sorted(row[:3] for row in rows) == expected
    for row in rows:
        padded = np.pad(pixels[row.pair_id], [(0, 0), (1, 1), (1, 1)])
        shifted = padded[:, 1 + row.dy : 5 + row.dy, 1 + row.dx : 5 + row.dx]
        transformed = shifted[:, :, ::-1] if row.flipped else shifted
        assert row.augmented == ((transformed / 255 - 0.5) / 0.5).ravel().tolist()

    assert Counter(row[4:7] for row in rows if row.split == "val") == {
        (0, 0, False): 20 * 8
    }
    transform_counts = Counter(row[4:7] for row in rows if row.split == "train")
    assert len(transform_counts) == 18 and all(
        abs(n - 80) < 40 for n in transform_counts.values()
    )
    with simulate_large_tables(spark):
        reversed_data_dir = write_table(tmp_path, "image_pairs", images[::-1])
        assert sorted(epoch_augmentation(spark, reversed_data_dir).collect()) == sorted(
            rows
        )
