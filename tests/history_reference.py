"""A plain-Python replay of the type 2 history rules, key by key, used to check the Spark job."""

from __future__ import annotations

import pandas as pd

COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "city", "state",
           "zip_code", "country", "region_code", "created_at", "updated_at"]


def _none(v):
    return None if v is None or v is pd.NaT or (isinstance(v, float) and v != v) else v


def replay(extracts: pd.DataFrame, hard_deletes: bool = True, max_runs: int | None = None):
    """Return (history rows as dicts, per-run counts)."""
    times = sorted(extracts["extract_ts"].unique())
    if max_runs is not None:
        times = times[:max_runs]
    versions: dict = {}   # key -> list of dict versions (last may be open)
    report = []
    for ts in times:
        run_ts = pd.Timestamp(ts)
        ext = extracts[extracts["extract_ts"] == ts]
        rows_read = len(ext)
        distinct = {tuple(_none(v) for v in r) for r in ext[COLUMNS].itertuples(index=False, name=None)}
        by_key: dict = {}
        for r in distinct:
            by_key.setdefault(r[0], []).append(r)
        counts = dict(opened_new=0, versioned=0, deleted=0, reopened=0, skipped=0)
        for key, rows in by_key.items():
            hist = versions.get(key)
            if len(rows) > 1:
                counts["skipped"] += 1
                continue
            row = dict(zip(COLUMNS, rows[0]))
            upd = row["updated_at"]
            if hist is None:
                if upd is None:
                    counts["skipped"] += 1
                    continue
                versions[key] = [dict(row, valid_from=upd, valid_to=None)]
                counts["opened_new"] += 1
                continue
            last = hist[-1]
            if last["valid_to"] is None:
                if upd is not None and (last["updated_at"] is None or upd > last["updated_at"]):
                    t = max(upd, last["valid_from"])
                    last["valid_to"] = t
                    hist.append(dict(row, valid_from=t, valid_to=None))
                    counts["versioned"] += 1
            else:
                t = upd if (upd is not None and upd > last["valid_to"]) else run_ts
                hist.append(dict(row, valid_from=t, valid_to=None))
                counts["reopened"] += 1
        if hard_deletes:
            for key, hist in versions.items():
                if key not in by_key and hist[-1]["valid_to"] is None:
                    hist[-1]["valid_to"] = run_ts
                    counts["deleted"] += 1
        open_after = sum(1 for h in versions.values() if h[-1]["valid_to"] is None)
        report.append(dict(extract_ts=run_ts, rows_read=rows_read, **counts, open_after=open_after))
    rows = [v for h in versions.values() for v in h]
    return rows, report
