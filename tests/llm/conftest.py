"""Folders of the table sets used by the text operators' tests."""

import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
