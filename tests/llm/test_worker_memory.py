"""Test that completed tasks release freed Python worker memory back to the OS."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from lakewright.llm import queries
from lakewright.llm.jaccard import jaccard_components
from tests.llm.support import documents, generate_prose

PROC_STATUS_PATH = Path("/proc/self/status")


def resident_bytes() -> int:
    return int(PROC_STATUS_PATH.read_text().partition("RssAnon:")[2].split()[0]) << 10


def release_freed_bytes() -> int:
    rss_before = resident_bytes()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return rss_before - resident_bytes()


@pytest.mark.parametrize("operator", [queries.piece_layout, jaccard_components])
def test_text_tasks_release_working_memory(spark, operator):
    docs = documents(spark, [(1, generate_prose(0, 20))])
    with patch.object(
        type(docs), "mapInArrow", autospec=True, side_effect=type(docs).mapInArrow
    ) as mock_map_in_arrow:
        operator(docs)
    map_funcs = [
        map_func
        for (df, map_func, _), _ in mock_map_in_arrow.call_args_list
        if "text" in df.columns
    ]
    assert map_funcs

    # Run the map functions on synthetic text in this process to simulate a Python worker.
    texts = [generate_prose(seed, 1000) for seed in range(100)] * 12
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": texts, "row_id": range(len(texts))}
    )
    for map_func in map_funcs:
        release_freed_bytes()
        assert sum(map(len, map_func(iter([batch])))) > 0
        assert release_freed_bytes() < 4 << 20
