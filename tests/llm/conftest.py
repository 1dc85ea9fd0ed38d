import pytest

from clickflow.llm.pieces import model_path
from tests.llm.brute import frame


@pytest.fixture(scope="session")
def docs(spark):
    return frame(spark)


@pytest.fixture(scope="session")
def none(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def model_file():
    return model_path()
