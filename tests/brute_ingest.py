"""A plain-Python ingest of the landing tables, row by row, used to check the Spark
ingest on small folders. It follows the same rules written out directly."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import numpy as np

from spokeflow.schemas import CORE_COLUMNS, MISSING_TOKENS, header_lookup

MISSING = set(MISSING_TOKENS)
LOOKUP = header_lookup()
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _read(tables_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')").fetchall()


def listing(tables_dir):
    out = []
    for file_id, path, _, _ in _read(tables_dir, "export_files"):
        if "/" in path:
            continue
        rank = next((i for i, e in enumerate([".csv", ".xlsx", ".xls"]) if path.endswith(e)), None)
        if rank is None:
            continue
        period = re.sub(r"\.[^.]*$", "", path).split("_")[-1]
        out.append((period, rank, path, file_id))
    out.sort()
    return {fid: (i + 1, path) for i, (_, _, path, fid) in enumerate(out)}


def _decode(lines):
    try:
        return [b.decode("utf-8") for b in lines], "UTF-8"
    except UnicodeDecodeError:
        return [b.decode("latin-1") for b in lines], "ISO-8859-1"


def text_rows(tables_dir):
    files = listing(tables_dir)
    by_file = {}
    for fid, no, content in _read(tables_dir, "export_lines"):
        if fid in files and files[fid][1].endswith(".csv"):
            by_file.setdefault(fid, {})[no] = bytes(content)
    rows, rejected = [], {}
    for fid, lines in by_file.items():
        nos = sorted(lines)
        texts, _ = _decode([lines[n] for n in nos])
        text = dict(zip(nos, texts))
        if 0 not in text:
            continue
        head = text[0].lstrip("﻿")
        head = head[:-1] if head.endswith("\r") else head
        cols = [LOOKUP.get(h.strip().lower()) for h in head.split(",")]
        for n in nos:
            if n == 0:
                continue
            t = text[n][:-1] if text[n].endswith("\r") else text[n]
            if t == "":
                continue
            fields = next(csv.reader([t]))
            if len(fields) > len(cols):
                rejected[fid] = rejected.get(fid, 0) + 1
                continue
            fields = [None if f in MISSING else f for f in fields]
            rec = {}
            for c in CORE_COLUMNS:
                vals = [fields[i] for i, k in enumerate(cols) if k == c and i < len(fields)]
                vals = [v for v in vals if v is not None]
                rec[c] = vals[0] if vals else None
            if "electric_bike" not in cols:
                rec["electric_bike"] = "False"
            rows.append((fid, n, files[fid][1].split("/")[-1], rec))
    cells = {}
    for fid, sheet, _, row, col, kind, value in _read(tables_dir, "workbook_cells"):
        if fid in files and files[fid][1].endswith(".xlsx") and sheet == 0:
            cells.setdefault(fid, {}).setdefault(row, {})[col] = (kind, value)
    for fid, sheet in cells.items():
        if 0 not in sheet:
            continue
        head = {col: LOOKUP.get(v.strip().lower()) for col, (_, v) in sheet[0].items()}
        for r, rowcells in sheet.items():
            if r == 0:
                continue
            rec = {c: None for c in CORE_COLUMNS}
            for col in sorted(rowcells):
                kind, v = rowcells[col]
                c = head.get(col)
                if kind == "s":
                    v = None if v in MISSING else v
                elif kind == "n" and c in ("departure", "return"):
                    secs = int((Decimal(v) * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP))
                    v = (dt.datetime(1899, 12, 30) + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")
                elif kind == "b":
                    v = {"1": "True", "0": "False"}.get(v, v)
                if c is not None and v is not None and rec[c] is None:
                    rec[c] = v
            if "electric_bike" not in head.values():
                rec["electric_bike"] = "False"
            rows.append((fid, r, files[fid][1].split("/")[-1], rec))
    return rows, rejected, files


def _bike_key(b):
    if b is not None and NUM.match(b):
        return ("n", float(b))
    return ("t", b)


def survivors(rows, files):
    best = {}
    for fid, n, src, rec in rows:
        key = (rec["departure"], _bike_key(rec["bike"]), rec["departure_station"])
        order = (files[fid][0], n)
        if key not in best or order < best[key][0]:
            best[key] = (order, (fid, n, src, rec))
    return [v[1] for v in best.values()]


def _ts(s):
    if s is None:
        return None
    for pat, idx in ((r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?$", (1, 2, 3, 4, 5, 6)),
                     (r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
                     (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$", (3, 1, 2, 4, 5, None))):
        m = re.match(pat, s)
        if m:
            parts = [int(m.group(i)) if i and m.group(i) else 0 for i in idx]
            try:
                return dt.datetime(*parts)
            except ValueError:
                return None
    return None


def _bike(s):
    if s is None or not NUM.match(s):
        return None
    d = Decimal(s)
    return int(d) if d == d.to_integral_value() else None


def _flag(s):
    if s is None:
        return False
    low = s.lower()
    if low in ("true", "yes"):
        return True
    if low in ("false", "no"):
        return False
    if NUM.match(s):
        return float(s) != 0
    return False


def _float(s):
    return float(np.float32(float(s))) if s is not None and NUM.match(s) else None


def coerce(rec):
    s = {c: (rec[c].strip() if rec[c] is not None else None) for c in CORE_COLUMNS}
    out = {
        "departure": _ts(s["departure"]), "return": _ts(s["return"]), "bike": _bike(s["bike"]),
        "electric_bike": _flag(s["electric_bike"]), "departure_station": s["departure_station"],
        "return_station": s["return_station"], "membership_type": s["membership_type"],
    }
    for c in CORE_COLUMNS[7:]:
        out[c] = _float(s[c])
    return out


def ingest(tables_dir):
    """(loaded rows as tuples of the 14 stored columns, row counts per stage, null counts)."""
    rows, rejected, files = text_rows(tables_dir)
    kept = survivors(rows, files)
    typed = [(coerce(rec), src) for _, _, src, rec in kept]
    nulls = {c: sum(1 for t, _ in typed if t[c] is None) for c in CORE_COLUMNS}
    loaded = [tuple(t[c] for c in CORE_COLUMNS) + (src,) for t, src in typed
              if t["departure"] is not None and t["departure_station"] is not None and t["return_station"] is not None]
    stages = {"read": len(rows), "rejected": sum(rejected.values()), "deduplicated": len(kept), "loaded": len(loaded)}
    return loaded, stages, nulls


def file_table(tables_dir):
    return {fid: path for fid, path, _, _ in _read(tables_dir, "export_files")}


def encodings(tables_dir):
    files = listing(tables_dir)
    by_file = {}
    for fid, no, content in _read(tables_dir, "export_lines"):
        if fid in files and files[fid][1].endswith(".csv"):
            by_file.setdefault(fid, []).append(bytes(content))
    return {fid: _decode(lines)[1] for fid, lines in by_file.items()}


def header_map(tables_dir):
    encs = encodings(tables_dir)
    out = set()
    for fid, no, content in _read(tables_dir, "export_lines"):
        if no != 0 or fid not in encs:
            continue
        text = bytes(content).decode("utf-8" if encs[fid] == "UTF-8" else "latin-1")
        text = text.lstrip("﻿")
        text = text[:-1] if text.endswith("\r") else text
        for pos, cell in enumerate(text.split(",")):
            h = cell.strip().lower()
            out.add((fid, pos, h, LOOKUP.get(h)))
    return out


def file_report(tables_dir):
    rows, rejected, files = text_rows(tables_dir)
    read = {}
    for fid, _, _, _ in rows:
        read[fid] = read.get(fid, 0) + 1
    heads = set()
    for fid, no, _ in _read(tables_dir, "export_lines"):
        if no == 0 and fid in files and files[fid][1].endswith(".csv"):
            heads.add(fid)
    for fid, sheet, _, row, _, _, _ in _read(tables_dir, "workbook_cells"):
        if sheet == 0 and row == 0 and fid in files and files[fid][1].endswith(".xlsx"):
            heads.add(fid)
    data_lines = {}
    for fid, no, content in _read(tables_dir, "export_lines"):
        if no > 0 and fid in files and files[fid][1].endswith(".csv"):
            b = bytes(content)
            if b not in (b"", b"\r"):
                data_lines[fid] = data_lines.get(fid, 0) + 1
    out = {}
    for fid, path in file_table(tables_dir).items():
        if fid not in files:
            out[fid] = (path, "not_listed", 0, 0)
        elif path.endswith(".xls") or fid not in heads:
            out[fid] = (path, "failed", 0, 0)
        else:
            n_data = data_lines.get(fid, 0) if path.endswith(".csv") else read.get(fid, 0)
            if n_data == 0:
                out[fid] = (path, "empty", 0, 0)
            else:
                out[fid] = (path, "loaded", read.get(fid, 0), rejected.get(fid, 0))
    return out
