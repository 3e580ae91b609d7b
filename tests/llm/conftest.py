from __future__ import annotations

import pytest


def write_documents(spark, docs, folder, benchmark=None) -> str:
    """A data folder with the given documents and benchmark."""
    docs.write.parquet(f"{folder}/documents.parquet")
    if benchmark is not None:
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)
