import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark: SparkSession):
    """Documents with the given texts (or (id, text) pairs), in several partitions."""

    def made(rows, partitions: int = 3) -> DataFrame:
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, None, "s", len(t or "")) for i, t in pairs], DOCUMENTS).repartition(partitions)

    return made
