import pytest

from skytally.llm.queries import read_table
from skytally.llm.vocabulary import load_vocabulary
from skytally.session import session_settings
from tests.llm.building import make_corpus_df


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_corpus_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(spark, medium_dir):
    return {
        row.doc_id: row for row in read_table(spark, medium_dir, "documents").collect()
    }


@pytest.fixture(scope="session")
def sample_labels(spark, medium_dir):
    return {
        row.doc_id: row for row in read_table(spark, medium_dir, "labels").collect()
    }
