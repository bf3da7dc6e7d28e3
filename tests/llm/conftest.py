import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_tables):
    """Return a (doc_id, text) tuple for each sample document."""
    documents = pq.read_table(f"{sample_tables}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture(autouse=True)
def workers_without_the_package(spark, monkeypatch):
    """Keep the working directory off the workers' import path, as on a cluster."""
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
