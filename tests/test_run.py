import os
import re
import sys

import pytest
from vectorloom.plans.run import run
from vectorloom.queries.runs import refresh_with_pretrained_model

STUB_MODEL_SOURCE = """
class SentenceTransformer:
    def __init__(self, name):
        assert name == "stand-in"

    def get_sentence_embedding_dimension(self):
        return 384

    def encode(self, texts, **options):
        return [[0, 1] + [0] * 382 for text in texts]
"""


def test_workers_load_pretrained_model_by_name(
    spark, awkward_dir, tmp_path, monkeypatch
):
    (tmp_path / "sentence_transformers.py").write_text(STUB_MODEL_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "sentence_transformers.py"))
    monkeypatch.delitem(sys.modules, "sentence_transformers", raising=False)
    rows = refresh_with_pretrained_model(spark, awkward_dir, "stand-in").collect()
    assert len(rows) == 4 and all(
        0 < 2 * row.found == row.checksum and row.pending == 0 for row in rows
    )
