import pytest

from loadshift.llm.corpus import read


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    """Return the sample document texts keyed by ``doc_id``."""
    return dict(read(spark, sample_dir, "documents").select("doc_id", "text").collect())
