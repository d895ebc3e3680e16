"""Fixture providing the sample corpus as (doc_id, text) tuples."""

import pytest

from funnelhouse.llm.corpus import read_table
from tests.comparison import collect_tuples


@pytest.fixture
def sample_rows(spark, small_dir):
    return collect_tuples(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
