import pytest

from tests.llm import corpora
from vectorloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from vectorloom.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """Return the `(doc_id, text)` rows of the sample `documents` table."""
    return corpora.read_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(WORD_VOCABULARY)


@pytest.fixture
def scattered(configure):
    """Simulate a large dataset: use tiny Arrow batches, split skewed keys, and disable broadcasts and coalescing."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 4,
            "spark.vectorloom.broadcastBytes": 0,
            "spark.vectorloom.rowsPerKey": 5,
        }
    )
