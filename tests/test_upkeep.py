"""Check table contents after the repair, change and transfer jobs run."""

import math
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql
from tests.datasets import PAST_TIMESTAMP
from vectorloom.plans import search, transfer
from vectorloom.plans.run import run
from vectorloom.queries.transfer import export_vector_text
from vectorloom.sources.schemas import SchemaMismatchError

LATER = PAST_TIMESTAMP + timedelta(days=1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_export_round_trip_is_lossless(spark, request, configure, tables):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    data_dir = request.getfixturevalue(tables)
    exported_df = export_vector_text(spark, data_dir)
    assert_matches_sql(
        exported_df.drop("vector_text"), "SELECT * FROM comment_embeddings", data_dir
    )
    assert exported_df.filter(r"vector_text NOT RLIKE '^\\[\\S*\\]$'").isEmpty()
