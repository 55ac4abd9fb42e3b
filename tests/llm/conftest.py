import pytest


@pytest.fixture
def corpus(spark, tmp_path):
    """Writes rows as a table of a corpus folder and returns the folder."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
