"""Shared pieces of the text operators: words, table reading, vocabulary files."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators.tasks import ship_by_value
from gradewise.sources.tables import read_table

# A word is a run of characters other than the ASCII white space (blank, \t to \r).
WORD = re.compile(r"[^\x20\x09-\x0D]+")

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents' ids and whole texts."""
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def vocabulary(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; tasks get this text, never the path.

    Without ``path``, the byte-level vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


ship_by_value(__name__)
