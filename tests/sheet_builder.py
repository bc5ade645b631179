"""Build small upload tables and workbooks in memory for tests."""

import datetime as dt
import io
import zipfile

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def make_tables(spark, files):
    """Upload tables from a list of file specs.

    Each spec: dict(mode, name, headers, rows, label=None, extra_sheets=()).
    ``rows`` are lists of cell texts (None for an empty cell); row_no counts from 1.
    """
    from fieldtally.sources.tables import UploadTables

    batches, uploads, sheets, headers, rows = [], [], [], [], []
    for i, f in enumerate(files, start=1):
        batch_id = f.get("batch_id", i)
        if not any(b[0] == batch_id for b in batches):
            batches.append((batch_id, f["mode"], f.get("label"), T0))
        uploads.append((i, batch_id, f["name"], f.get("n_bytes", 100), T0 + dt.timedelta(minutes=i)))
        if f.get("headers") is None:
            continue
        sheet_id = 1000 + i
        sheets.append((sheet_id, i, 0, None, None))
        for pos, h in enumerate(f["headers"]):
            headers.append((sheet_id, pos, h))
        for n, r in enumerate(f["rows"], start=1):
            rows.append((sheet_id, n, T0 + dt.timedelta(seconds=n), list(r)))
    return UploadTables(
        spark.createDataFrame(batches, "batch_id long, mode string, empty_hit_label string, submitted_at timestamp_ntz"),
        spark.createDataFrame(uploads, "file_id long, batch_id long, file_name string, n_bytes long, uploaded_at timestamp_ntz"),
        spark.createDataFrame(sheets, "sheet_id long, file_id long, sheet_index int, sheet_name string, selected boolean"),
        spark.createDataFrame(headers, "sheet_id long, pos int, header string"),
        spark.createDataFrame(rows, "sheet_id long, row_no long, entered_at timestamp_ntz, cells array<string>"),
    )


def edited(data: bytes, changes: dict[str, bytes]) -> bytes:
    """The workbook with some parts replaced or added."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(buf, "w") as new:
        for name in {*old.namelist(), *changes}:
            new.writestr(name, changes[name] if name in changes else old.read(name))
    return buf.getvalue()
