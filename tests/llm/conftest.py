import pytest

from fleetbeat.llm.inputs import read_table
from tests.support import collect_sorted


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_docs) -> dict[int, str]:
    return dict(collect_sorted(sample_docs, "doc_id", "text"))


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return read_table(spark, sample_dir, "labels")
