import numpy as np
import pytest

from outagelens.llm.totals import aggregate_counters


@pytest.mark.parametrize("size", [1, 32_769, 100_000])
def test_sums_small_and_large_counts_exactly_across_tasks(spark, size):
    per_row_counts = np.arange(size) % 7
    per_row_counts[-1] = 3**30

    def update_counts(batch, counts):
        counts += per_row_counts * len(batch)

    assert (
        aggregate_counters(spark.range(50, numPartitions=6), size, update_counts)
        == per_row_counts * 50
    ).all()


def test_counters_accumulate_across_batches_within_a_task(spark):
    def update_counts(batch, counts):
        counts += [len(batch), 1]

    num_rows, num_batches = aggregate_counters(
        spark.range(25_000, numPartitions=1), 2, update_counts
    )
    assert num_rows == 25_000 and num_batches > 1


def test_empty_input_returns_zero_counts(spark):
    assert aggregate_counters(
        spark.range(0), 3, lambda _, counts: counts.fill(1)
    ).tolist() == [0, 0, 0]
