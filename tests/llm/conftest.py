import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from samples import folder_of, odd_documents


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return folder_of(spark, odd_documents(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return folder_of(spark, [], tmp_path_factory.mktemp("empty"))
