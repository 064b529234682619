"""Brute-force reference implementations used to verify the library's results."""

import re
from collections import defaultdict

import numpy as np

from lakewright.plans.warehouse.sql import FILE_COLUMNS, KEYS, RECORDS, ROUTED
from tests.support import fetch_sql_rows


def lines(text: str) -> list[str]:
    return [line for line in re.split("\r?\n", text) if line]


def split_csv_records(text: str) -> list[str]:
    records, record, in_quotes = [], "", False
    for char in text:
        if char == "\n" and not in_quotes:
            records.append(record.removesuffix("\r"))
            record = ""
        else:
            in_quotes ^= char == '"'
            record += char
    return [record for record in [*records, record] if record]


def split_csv_fields(record: str) -> list[str | None]:
    fields = []
    field = None
    in_quotes = False
    position = 0
    while position < len(record):
        char = record[position]
        if in_quotes and record.startswith('""', position):
            field += '"'
            position += 1
        elif char == '"':
            field, in_quotes = field or "", not in_quotes
        elif char == "," and not in_quotes:
            fields.append(field)
            field = None
        else:
            field = (field or "") + char
        position += 1
    return [*fields, field]


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for source, target in edges:
        if source != target:
            merged = components.get(source, frozenset([source])) | components.get(
                target, frozenset([target])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def page_rank(nodes: list, edges, damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system instead of iterating."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def shortest_chains(edges) -> set[tuple]:
    paths = {
        (source, target): (1, target) for source, target in edges if source != target
    }
    for _ in edges:
        for (source, via), (hops, first_hop) in list(paths.items()):
            for target in (
                target for start, target in edges if start == via and target != source
            ):
                candidate = (hops + 1, first_hop)
                paths[source, target] = min(
                    paths.get((source, target), candidate), candidate
                )
    return {(*endpoints, *path) for endpoints, path in paths.items()}


def load_files_sequentially(data_dir: str) -> dict[str, tuple[str, str, int]]:
    """Simulate loading new shop files one at a time and return each file's table, status and loaded row count."""
    existing_keys = set(
        fetch_sql_rows(data_dir, f"WITH {RECORDS}, {KEYS} FROM stored_keys")
    )
    records = defaultdict(list)
    foreign_keys = defaultdict(set)
    record_sql = f"WITH {RECORDS} SELECT file_name, defect IS NOT NULL, table_name, key_value FROM new_records"
    for file_name, is_malformed, *key in fetch_sql_rows(data_dir, record_sql):
        records[file_name].append((is_malformed, tuple(key)))
    foreign_key_sql = f"""
        WITH {RECORDS}, {KEYS} SELECT file_name, parent, target::VARCHAR FROM pointers WHERE target NOTNULL"""
    for file_name, *key in fetch_sql_rows(data_dir, foreign_key_sql):
        foreign_keys[file_name].add(tuple(key))

    file_sql = f"""
        WITH {ROUTED} SELECT file_name, table_name FROM routed WHERE decision IN ('load', 'unknown_table')
        ORDER BY place, arrived_at, file_name"""
    results = {}
    for file_name, table in fetch_sql_rows(data_dir, file_sql):
        keys = [key for _, key in records[file_name]]
        if table not in FILE_COLUMNS:
            status = "unknown_table"
        elif any(is_malformed for is_malformed, _ in records[file_name]):
            status = "malformed"
        elif (
            (table, None) in keys
            or len(set(keys)) < len(keys)
            or not existing_keys.isdisjoint(keys)
        ):
            status = "key_violation"
        elif not foreign_keys[file_name] <= existing_keys:
            status = "missing_reference"
        else:
            status = "loaded"
            existing_keys.update(keys)
        results[file_name] = (table, status, len(keys) if status == "loaded" else 0)
    return results
