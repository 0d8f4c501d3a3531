from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import udf

from legwork.llm import links


@pytest.fixture(scope="session")
def stored_documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def no_python_in_tasks(monkeypatch):
    def fail_on_udf(*args, **kwargs):
        raise AssertionError("a Python function was sent to the executors")

    monkeypatch.setattr(udf, "_wrap_function", fail_on_udf)


@pytest.fixture
def as_if_large(as_if_large, settings):
    """Extend the base fixture with a small Arrow batch size so that groups span multiple batches."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 23})


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of exact pairwise comparisons made by each similarity join in the test."""
    counts, original = [], links._itineraries

    def count_comparisons(*args):
        assignments = original(*args)
        sizes = Counter(
            (row.block, partner)
            for row in assignments.collect()
            for partner in row.partners
        )
        counts.append(
            sum(
                size * sizes[partner, block]
                for (block, partner), size in sizes.items()
                if block <= partner
            )
        )
        return assignments

    monkeypatch.setattr(links, "_itineraries", count_comparisons)
    return counts
