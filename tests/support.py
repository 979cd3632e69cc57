"""Shared test data builders, assertions and Spark instrumentation."""

import csv
import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from beatbook.schema import ENTRY, RAW_ENTRY_SCHEMA, TABLE_SCHEMAS, to_ddl
from beatbook.sources import storage

# Disable AQE partition coalescing and automatic broadcast joins.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}

CSV_HEADER = ",".join(ENTRY).upper()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
}


def make_entry(
    rep=1,
    customer=10,
    sku="Soap",
    units=1,
    value=5,
    checkin="3/4/2024 9:00",
    checkout=None,
    **overrides,
):
    """Build an entry dict without assigning an entry ID."""
    return {
        "sales_rep_id": rep,
        "sales_rep": f"Rep {rep}",
        "customer_id": customer,
        "sku_name": sku,
        "unit_sold": None if units is None else Decimal(str(units)),
        "total_value_sold": None if value is None else Decimal(str(value)),
        "checkin_time": checkin,
        "checkout_time": checkout,
    } | overrides


def assign_entry_ids(entries):
    return [{"entry_id": entry_id} | row for entry_id, row in enumerate(entries, 1)]


def format_entry_time(timestamp):
    return f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp.minute:02d}"


def make_arrow_table(records, columns):
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark, records, columns):
    """Build a DataFrame from dicts, or from tuples in column order."""
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(columns, record))
        for record in records
    ]
    return spark.createDataFrame(make_arrow_table(row_dicts, columns), to_ddl(columns))


def make_entries_df(spark, entries):
    return make_df(spark, assign_entry_ids(entries), RAW_ENTRY_SCHEMA)


def write_tables(folder, **tables):
    """Write each table to `folder` as Parquet. Omitted tables are written empty."""
    for table_name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table_name, []), columns),
            Path(folder) / f"{table_name}.parquet",
        )
    return str(folder)


def write_lines(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, statement):
    """Run a statement in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within a floating-point tolerance."""

    def sort_key(row):
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) if both_floats else a == b
        )

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def written_plans(spark):
    """Yield a list that captures the physical plan of every DataFrame written inside the block."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write

    def write_spy(self):
        plans.append(self._jdf.queryExecution().sparkPlan().toString())
        return original_write.fget(self)

    with patch.object(df_class, "write", property(write_spy)):
        yield plans


@contextmanager
def scratch_rows():
    """Yield a list that captures the row count of every scratch table written inside the block."""
    row_counts = []
    original_write_and_read = storage._write_and_read

    def write_and_read_spy(df, path):
        scratch_df = original_write_and_read(df, path)
        row_counts.append(scratch_df.count())
        return scratch_df

    with patch.object(storage, "_write_and_read", write_and_read_spy):
        yield row_counts


@contextmanager
def written_shuffles(spark, column):
    """Yield a list that captures `count_shuffled_rows` for every DataFrame written inside the block."""
    df_class, row_counts = type(spark.range(0)), []
    original_write = df_class.write

    def write_spy(self):
        row_counts.append(count_shuffled_rows(self, column))
        return original_write.fget(self)

    with patch.object(df_class, "write", property(write_spy)):
        yield row_counts


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of every Spark stage run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages += map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )


def collect_shuffle_metrics(df):
    """Execute a DataFrame and yield the column names, records written and partition count of each shuffle."""
    df.collect()
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    while plan_nodes:
        node = plan_nodes.pop()
        node_name, children = node.nodeName(), node.children()
        plan_nodes += [children.apply(i) for i in range(children.size())]
        if node_name == "AdaptiveSparkPlan":
            plan_nodes.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            plan_nodes.append(node.plan())
        elif node_name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield list(
                node.schema().fieldNames()
            ), records_written, node.numPartitions()


def count_shuffled_rows(df, column):
    """Count the rows written by the DataFrame's shuffles that include `column`."""
    return sum(
        records_written
        for columns, records_written, _ in collect_shuffle_metrics(df)
        if column in columns
    )
