from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.archives import generate_edge_case_tables, write_archive
from tests.scale import large_input_paths
from tillworks.session import build_session
from tillworks.tables import to_ddl
from tillworks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so startup latency matters more than throughput.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and tuple or dict rows. Missing dict keys become null."""

    def create_df(
        schema: str | dict[str, str], rows: Iterable[tuple | dict]
    ) -> DataFrame:
        spark_schema = StructType.fromDDL(
            schema if isinstance(schema, str) else to_ddl(schema)
        )
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(spark_schema.names, row, strict=True))
            )
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def archive(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return an archive writer taking a list of dicts per table keyword. Omitted tables are empty, omitted columns null."""
    return lambda **tables: write_archive(tmp_path_factory.mktemp("archive"), tables)


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward(archive: Callable[..., str], awkward_rows: dict[str, list[dict]]) -> str:
    return archive(**awkward_rows)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with large_input_paths(spark):
        yield
