import pytest


@pytest.fixture(scope="session")
def rows_of(spark):
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)
    return make
