"""Test approximate counts, quantiles and samples against exact results."""

from collections import defaultdict
from statistics import median

import pytest

from beatbook.jobs.derived_tables import build_visit_table, remove_resubmissions
from beatbook.operators.quality import resubmitted_entries
from beatbook.operators.visits import visit_audit_sample
from beatbook.plans import field_force
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.tables import read_entries
from tests.support import rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    return run_sql(data_dir, with_entry_ctes(query))[1]


def test_period_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        """SELECT grain, start, count(*), count(DISTINCT sales_rep_id), count(DISTINCT customer_id),
            count(DISTINCT sku_name)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain, unnest([date, week, month, NULL]) AS start
            FROM entries WHERE date IS NOT NULL AND total_value_sold IS NOT NULL) GROUP BY 1, 2""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in rows(field_force.approx_overview_by_period(spark, data_dir))
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact_rows
    }


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    durations = dict(
        run_reference_query(
            data_dir,
            """SELECT sales_rep_id, list(minutes ORDER BY minutes) FROM visits
            WHERE sales_rep_id IS NOT NULL AND minutes >= 0 GROUP BY ROLLUP (sales_rep_id)""",
        )
    )
    result = rows(field_force.approx_visit_quantiles(spark, data_dir))
    assert len(result) == len(durations)
    for rep, count, *quantiles, max_minutes in result:
        assert (count, max_minutes) == (
            len(durations[rep]),
            durations[rep][-1],
        ) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, minutes in enumerate(durations[rep], 1)
                if minutes == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_audit_sample_is_uniform_and_deterministic(spark, data_dir):
    strata = run_reference_query(
        data_dir,
        """SELECT sales_rep_id, month, list(visit_id) FROM visits
        WHERE sales_rep_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2""",
    )
    entries = read_entries(spark, data_dir)
    sample = visit_audit_sample(entries).collect()
    assert set(sample) == set(visit_audit_sample(entries.repartition(7)).collect())

    sample_by_stratum = defaultdict(list)
    below_median_count = 0
    for row in sample:
        sample_by_stratum[row.sales_rep_id, row.month].append(row)
    for rep, month, visit_ids in strata:
        group = sample_by_stratum.pop((rep, month))
        assert (
            len({row.visit_id for row in group} & set(visit_ids))
            == len(group)
            == min(5, len(visit_ids))
        )
        assert {(row.group_visits, row.weight) for row in group} == {
            (len(visit_ids), len(visit_ids) / len(group))
        }
        below_median_count += sum(row.visit_id < median(visit_ids) for row in group)
    assert not sample_by_stratum and 0.4 < below_median_count / len(sample) < 0.6


def test_visit_table_is_partitioned_by_date(spark, awkward_dir, tmp_path):
    entries = read_entries(spark, awkward_dir)
    build_visit_table(entries, str(tmp_path))
    build_visit_table(entries, str(tmp_path))
    for partition, condition in (
        ("2024-02-29", "= '2024-02-29'"),
        ("__HIVE_DEFAULT_PARTITION__", "IS NULL"),
    ):
        row_count = spark.read.parquet(
            str(tmp_path / f"visits/date={partition}")
        ).count()
        assert [(row_count,)] == run_reference_query(
            awkward_dir, f"SELECT count(*) FROM visits WHERE date {condition}"
        )


def test_deduplication_removes_all_resubmissions(spark, awkward_dir, tmp_path):
    entries = read_entries(spark, awkward_dir)
    duplicates = remove_resubmissions(entries, str(tmp_path))
    originals = spark.read.parquet(str(tmp_path / "original_entries"))
    assert (
        originals.columns == entries.columns
        and originals.count() + duplicates.count() == entries.count()
    )
    assert resubmitted_entries(originals).isEmpty()
