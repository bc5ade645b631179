"""Corrected re-uploads against a comparison of every sheet with every other."""

import os
from collections import defaultdict

import pytest

from fieldtally.plans.corrections import sheet_corrections
from fieldtally.plans.workspace import Workspace
from fieldtally.sources.tables import read_upload_tables
from sheet_builder import make_tables


def _expected(ws):
    """All pairs, compared cell by cell in plain Python."""
    t = ws.tables
    uploaded = {r.file_id: r.uploaded_at for r in t.uploads.collect()}
    headers, rows = defaultdict(set), defaultdict(dict)
    for r in t.sheet_headers.collect():
        headers[r.sheet_id].add((r.pos, r.header))
    for r in t.sheet_rows.collect():
        cells = list(r.cells)
        while cells and cells[-1] is None:
            cells.pop()
        rows[r.sheet_id][r.row_no] = cells
    order = sorted((uploaded[r.file_id], r.file_id, r.sheet_id) for r in ws.chosen.collect() if r.sheet_id in rows)
    groups, found = defaultdict(list), set()
    for _, _, b in order:
        new, earlier = rows[b], groups[frozenset(headers[b])]
        for a in reversed(earlier):
            old = rows[a]
            if 10 * min(len(old), len(new)) < 9 * max(len(old), len(new)):
                continue
            if 10 * sum(old.get(n) == c for n, c in new.items()) >= 9 * len(old.keys() | new.keys()):
                for n in old.keys() | new.keys():
                    x, y = old.get(n, []), new.get(n, [])
                    for pos in range(max(len(x), len(y))):
                        u, v = (z[pos] if pos < len(z) else None for z in (x, y))
                        if u != v:
                            found.add((b, a, n, pos, u, v))
                break
        earlier.append(b)
    return found


@pytest.mark.parametrize("broadcast_max_rows", [200_000, 0])
def test_made_up_corrections(spark, broadcast_max_rows):
    base = [[str(i % 7), "BN", f"C{i}"] for i in range(30)]

    def edit(changes, rows=base):
        return [changes.get(i, r) for i, r in enumerate(rows)]
    sheets = [base, edit({3: ["9", "BN", "C3"]}), base, base,                       # a change, taken back, sent again
              edit({1: ["1", "BN"], 2: ["2", "BN", "C2", None]}), base[:27], base[:26],   # a cell and rows left off
              edit({i: ["x"] for i in range(3)}), edit({i: ["y"] for i in range(4)}),    # just enough equal rows, one too few
              [[None]] * 30, [[]] * 30, edit({0: [None, "BN", "C0"]}), edit({0: ["BN", None, "C0"]})]
    files = [{"mode": "Cover Data", "name": f"{i}.csv", "headers": ["Block", "Plot", "Basal"], "rows": rows} for i, rows in enumerate(sheets)]
    files.append(files[1] | {"headers": ["Block", "Plot", "Basal "]})
    ws = Workspace(make_tables(spark, files), broadcast_max_rows=broadcast_max_rows, rows_per_task=20 if broadcast_max_rows == 0 else 10**6)
    got = [tuple(r) for r in sheet_corrections(ws).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(ws)
    assert (1002, 1001, 4, 0, "3", "9") in got and (1003, 1002, 4, 0, "9", "3") in got and not any(g[0] == 1004 for g in got)


def test_corrections_of_all_uploads(spark, data_dir):
    ws = Workspace(read_upload_tables(spark, os.path.join(data_dir, "sf0.01")))
    got = [tuple(r) for r in sheet_corrections(ws).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(ws) != set()
