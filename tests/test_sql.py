"""Compare each Spark query with its DuckDB reference SQL on the sample tables."""

import duckdb
import pytest

from coldtrail.cli import COMMANDS
from coldtrail.queries import (
    archives_sql,
    backups_sql,
    evidence_sql,
    restores_sql,
    retention_sql,
    source_sql,
)
from coldtrail.sources.tables import SCHEMAS
from tests.compare import assert_rows

STATEMENTS = {
    name.lower(): statement
    for module in (
        archives_sql,
        backups_sql,
        evidence_sql,
        restores_sql,
        retention_sql,
        source_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in COMMANDS
}


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, database, sample_dir, name):
    result_df = COMMANDS[name](spark, sample_dir)
    expected = database.sql(STATEMENTS[name])
    duckdb_to_spark_types = {"varchar": "string", "integer": "int"}
    expected_types = [
        duckdb_to_spark_types.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(result_df, expected.fetchall())
