import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA, edge_case_documents
from wearlens.runtime import create_local_dataframe


@pytest.fixture(scope="session")
def documents_of(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) rows, with optional lang and source."""
    return lambda rows: create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="session")
def cluttered(documents_of):
    """Like ``documents_of``, with extra columns whose names may collide with an operator's own columns."""
    return lambda rows: documents_of(rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


@pytest.fixture(scope="session")
def corpus_dir(documents_of, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    documents_of(edge_case_documents()).coalesce(3).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
