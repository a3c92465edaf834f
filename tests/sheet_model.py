"""Plain-Python statement of the spreadsheet load rules, used to check the jobs."""

from __future__ import annotations

import re

RENAME = dict(ID="record_id", Name="record_name", Category="category", Type="type",
              Group="group_name", Segment="segment", Region="region", Channel="channel",
              Value="metric_value", Currency="metric_currency", Status="status_tag",
              Priority="priority", Owner="owner_name", Comments="comments", Date="event_date",
              Actuality="actuality", Tags="tags")
TARGETS = list(RENAME.values())
EXPECTED = TARGETS + ["source_file", "snapshot_dt"]


def blank(c):
    return c is None or str(c).strip() == ""


def header_positions(header):
    run, keep = 0, []
    for i, c in enumerate(header):
        if blank(c):
            run += 1
            if run >= 3:
                break
        else:
            run = 0
            keep.append(i)
    return keep


def load(grids):
    """grids: list of dicts with the sheet_grids columns."""
    files = {}
    for g in grids:
        files.setdefault(g["file_id"], {"name": g["file_name"], "seq": g["file_seq"], "sheet": None})
    for g in sorted(grids, key=lambda g: g["sheet_index"]):
        f = files[g["file_id"]]
        if g["sheet_title"] == "Data" and f["sheet"] is None:
            f["sheet"] = g
    verdicts, rows = {}, []
    for fid, f in files.items():
        sheet = f["sheet"]
        if sheet is None:
            verdicts[fid] = ("bad", "Worksheet not found", [], [], [])
            continue
        cells = [list(r) for r in sheet["cells"]]
        if not cells:
            verdicts[fid] = ("bad", "Empty sheet", [], [], [])
            continue
        pos = header_positions(cells[0])
        names = [RENAME.get(cells[0][p].strip(), cells[0][p].strip()) for p in pos]
        f["pos"], f["names"] = pos, names
        if not pos or len(cells) <= 1:
            verdicts[fid] = ("bad", "Empty sheet", [], [], [])
            continue
        allnames = names + ["source_file", "snapshot_dt"]
        if "record_name" not in allnames:
            verdicts[fid] = ("bad", "Missing required column: record_name", [], [], [])
            continue
        dups = sorted({n for n in allnames if allnames.count(n) > 1})
        unexp = sorted(set(allnames) - set(EXPECTED))
        if dups or unexp:
            verdicts[fid] = ("bad", "Unexpected structure", dups, unexp, [])
            continue
        missing = sorted(set(EXPECTED) - set(allnames))
        if missing:
            verdicts[fid] = ("warning", "Missing optional columns, will be filled with NaN",
                             [], [], missing)
        else:
            verdicts[fid] = ("good", None, [], [], [])
        for r, row in enumerate(cells[1:], start=1):
            rec = {n: (row[p] if p < len(row) and not blank(row[p]) else None)
                   for p, n in zip(pos, names)}
            if rec.get("record_name") is None:
                continue
            rows.append(dict({t: rec.get(t) for t in TARGETS}, source_file=f["name"],
                             file_seq=f["seq"], row_seq=r))
    return files, verdicts, rows


def keep_last(rows):
    last = {}
    for r in sorted(rows, key=lambda r: (r["file_seq"], r["row_seq"])):
        last[r["record_id"]] = r
    return list(last.values())


def repair(r):
    key = r["record_id"]
    broken = key is None or key.strip() == "" or "_" not in key.strip()
    if not broken:
        return key, False
    parts = [(r.get(c) or "").strip() for c in ("record_name", "category", "actuality")]
    return re.sub(r"_{2,}", "_", "_".join(parts)).strip("_"), True
