"""Tests comparing skew-safe operators with brute-force results when one hot key holds half of the rows."""

import re
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from beatbook.operators import skew
from beatbook.operators.daily import rep_daily_ledger
from beatbook.operators.overview import sales_cube
from beatbook.operators.skew import (
    with_running_aggregates,
    join_on,
    with_row_number,
    tiled_join,
    top_per_group,
)
from beatbook.sources.tables import read_entries
from tests.support import make_entries_df, make_entry, make_df, rows, settings

COLUMNS = {"id": "bigint", "team": "string", "amount": "bigint"}


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    teams = ["hot"] * 5 + [None, None, "a", "b", "z"]
    return [
        (i, rng.choice(teams), rng.choice([None, *range(-3, 4), i])) for i in range(900)
    ]


def largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [["team"], []])
def test_running_aggregates_match_brute_force(scattered, records, by):
    def get_group_key(record):
        return (record[1] or "") if by else ""

    expected = []
    for _, group_rows in groupby(
        sorted(records, key=lambda r: (get_group_key(r), -r[0])), get_group_key
    ):
        group_rows = list(group_rows)
        amounts = [amount for *_, amount in group_rows if amount is not None]
        for index, record in enumerate(group_rows):
            preceding_amounts = [
                amount for *_, amount in group_rows[:index] if amount is not None
            ]
            expected.append(
                (
                    *record,
                    sum(preceding_amounts),
                    sum(amounts),
                    max(preceding_amounts, default=None),
                    max(amounts),
                )
            )

    amount = col("amount")
    result = with_running_aggregates(
        make_df(scattered, records, COLUMNS),
        by,
        [desc("id")],
        {"sum": amount},
        {"top": amount},
    )
    assert rows(result) == expected
    assert largest_partition_share(result) < 0.3


def test_identical_rows_are_numbered_across_partitions(scattered):
    numbered = with_row_number(
        make_df(scattered, [(1, "hot", 1)] * 800, COLUMNS).repartition(8),
        ["team"],
        ["id"],
        "n",
    )
    assert [n for *_, n in rows(numbered)] == list(range(1, 801))
    assert largest_partition_share(numbered) < 0.4


def test_ledger_distributes_skewed_minute_across_partitions(scattered):
    ledger = rep_daily_ledger(
        make_entries_df(scattered, [make_entry(value=n) for n in range(1, 601)])
    )
    assert [(row.sku_index, row.value_sold) for row in ledger.collect()] == [
        (n, n) for n in range(1, 601)
    ]
    assert largest_partition_share(ledger) < 0.3


def test_cube_scans_entries_once_without_expand(spark, awkward_dir):
    cube = sales_cube(read_entries(spark, awkward_dir))
    assert len({row[:3] for row in rows(cube)}) == 8
    plan = (
        cube._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    # A reused exchange appears in the plan more than once, with the same plan_id.
    entry_shuffles = re.findall(
        r"hashpartitioning\(month#\d+, sales_rep_id#\w+, sku_name#\d+, customer_id.*",
        plan,
    )
    assert "Expand" not in plan
    assert len({shuffle.rpartition("plan_id=")[2] for shuffle in entry_shuffles}) == 1


def test_top_per_group_applies_limit_before_shuffle(scattered, records, capsys):
    top_rows = top_per_group(
        make_df(scattered, records, COLUMNS), ["team"], [desc("id")], 2
    )
    assert [i for i, team, *_ in rows(top_rows) if team == "hot"] == [
        i for i, t, _ in records if t == "hot"
    ][:-3:-1]
    top_rows.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_hot_key_is_split_when_joined_to_its_own_aggregate(scattered, capsys):
    skewed = scattered.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, null, id % 100) as team"
    )
    joined = join_on(skewed, skewed.groupBy("team").count(), ["team"])
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(scattered, low_skew_thresholds):
        assert {(team is None, count) for _, team, count in rows(joined)} == {
            (True, 15_000),
            (False, 300),
        }
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(
    scattered, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
    left = scattered.range(70).selectExpr("id as a", "int(id >= 66) as key")
    right = scattered.range(50).selectExpr("id as b", "int(id >= 49) as key")
    pairs = tiled_join(left, right, "key", "a", "b")
    assert sorted(rows(pairs)) == sorted(rows(left.join(right, "key")))
    assert largest_partition_share(pairs) < 0.4


def test_row_numbers_are_stable_after_shuffle_output_loss(scattered, records):
    numbered = with_row_number(
        make_df(scattered, records, COLUMNS).repartition(4), ["team"], ["id"], "n"
    )
    expected = rows(numbered)
    spark_env = scattered._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(numbered) == expected
