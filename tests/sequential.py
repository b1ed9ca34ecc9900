"""Brute-force model of the daily jobs: apply deliveries one at a time in plain Python.

Used only by tests, as an independent check of the one-pass replays. Rows are dicts; a table
is a list of rows (a multiset). Nothing here is tuned for speed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb


def load(sf_dir: str, feed: str) -> list[dict]:
    con = duckdb.connect()
    df = con.execute(f"select * from '{sf_dir}/{feed}.parquet'").fetchdf()
    out = []
    for rec in df.to_dict("records"):
        out.append({k: _clean(v) for k, v in rec.items()})
    return out


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dict):
        return tuple(sorted((k, _clean(x)) for k, x in v.items()))
    try:
        import pandas as pd
        if v is pd.NaT:
            return None
    except Exception:
        pass
    return v


def _key(row, keys):
    k = tuple(row[c] for c in keys)
    return None if any(x is None for x in k) else k


def merge_all(table: list[dict], src: list[dict], keys) -> list[dict] | None:
    """One keyed merge; None when ambiguous (the batch fails, table unchanged)."""
    index = defaultdict(list)
    for i, r in enumerate(table):
        k = _key(r, keys)
        if k is not None:
            index[k].append(i)
    counts = Counter(k for k in (_key(r, keys) for r in src) if k is not None)
    if any(c >= 2 and k in index for k, c in counts.items()):
        return None
    out = list(table)
    for r in src:
        k = _key(r, keys)
        if k is not None and k in index:
            for i in index[k]:
                out[i] = dict(r)
        else:
            out.append(dict(r))
    return out


def merge_columns(table, src, keys, update, now):
    index = defaultdict(list)
    for i, r in enumerate(table):
        k = _key(r, keys)
        if k is not None:
            index[k].append(i)
    counts = Counter(k for k in (_key(r, keys) for r in src) if k is not None)
    if any(c >= 2 and k in index for k, c in counts.items()):
        return None
    out = [dict(r) for r in table]
    for r in src:
        k = _key(r, keys)
        if k is not None and k in index:
            for i in index[k]:
                for u in update:
                    out[i][u] = r[u]
                out[i]["updated_date"] = now
        else:
            n = dict(r)
            n["created_date"] = now
            n["updated_date"] = None
            out.append(n)
    return out


RENAMES = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
    "constructorId": "constructor_id", "positionText": "position_text", "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed", "qualifyId": "qualify_id",
}
KEYS = {"results": ("result_id", "race_id"), "lap_times": ("race_id", "driver_id", "lap"),
        "pit_stops": ("race_id", "driver_id", "stop"), "qualifying": ("qualify_id", "race_id")}


def _order_key(v):
    return (0,) if v is None else (1, v)


def prepare_fact(feed, rows):
    out = []
    for r in rows:
        n = {RENAMES.get(k, k): v for k, v in r.items() if k != "statusId"}
        out.append(n)
    return out


def dedup(rows):
    best = {}
    for r in rows:
        k = (r["race_id"], r["driver_id"])
        cand = tuple(_order_key(r[c]) for c in ["result_id"] + sorted(r))
        if k not in best or cand < best[k][0]:
            best[k] = (cand, r)
    return [v[1] for v in best.values()]


def fact_states(sf_dir, feed):
    """Yield (file_date, table after that delivery, rows written by it) in date order."""
    rows = prepare_fact(feed, load(sf_dir, feed))
    by_date = defaultdict(list)
    for r in rows:
        by_date[r["file_date"]].append(r)
    table: list[dict] = []
    for e in sorted(by_date):
        src = by_date[e]
        if feed == "results":
            src = dedup(src)
        nxt = merge_all(table, src, KEYS[feed])
        if nxt is not None:
            table = nxt
        yield e, table


def snapshot_at(rows, e):
    dates = sorted({r["file_date"] for r in rows if r["file_date"] <= e})
    if not dates:
        return []
    return [r for r in rows if r["file_date"] == dates[-1]]


def calendar_at(races, e):
    best = {}
    for r in races:
        if r["file_date"] > e:
            continue
        cand = (r["file_date"],) + tuple(_order_key(r[c]) for c in ["year", "round", "circuitId", "name", "date", "time", "url"])
        if r["raceId"] not in best or cand > best[r["raceId"]][0]:
            best[r["raceId"]] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def race_time(r):
    import datetime as dt
    t = r["time"]
    try:
        h, m, s = t.split(":")
        if not (len(h) == 2 and len(m) == 2 and len(s) == 2):
            return None
        h, m, s = int(h), int(m), int(s)
        if h > 23 or m > 59 or s > 59:
            return None
        return dt.datetime.combine(r["date"], dt.time(h, m, s))
    except Exception:
        return None


def presentation(sf_dir, now):
    """Final race_results, driver and team standings and scored finishes, batch by batch."""
    circuits, drivers, constructors, races = (load(sf_dir, f) for f in ("circuits", "drivers", "constructors", "races"))
    rr: list[dict] = []
    ds: list[dict] = []
    cs: list[dict] = []
    calc: list[dict] = []
    for e, results in fact_states(sf_dir, "results"):
        cal = calendar_at(races, e)
        circ = {r["circuitId"]: r for r in snapshot_at(circuits, e)}
        drv = {r["driverId"]: r for r in snapshot_at(drivers, e)}
        con = {r["constructorId"]: r for r in snapshot_at(constructors, e)}
        batch = [r for r in results if r["file_date"] == e]
        src, csrc = [], []
        for r in batch:
            race = cal.get(r["race_id"])
            d = drv.get(r["driver_id"])
            k = con.get(r["constructor_id"])
            if race is None or d is None or k is None:
                continue
            name = dict(d["name"]) if d["name"] is not None else {}
            fn, sn = name.get("forename"), name.get("surname")
            dname = None if fn is None or sn is None else f"{fn} {sn}"
            if r["position"] is not None and r["position"] <= 10:
                csrc.append({"race_year": race["year"], "team_name": k["name"], "driver_id": r["driver_id"],
                             "driver_name": dname, "race_id": r["race_id"], "position": r["position"],
                             "points": None if r["points"] is None else int(r["points"]),
                             "calculated_points": 11 - r["position"]})
            c = circ.get(race["circuitId"])
            if c is None:
                continue
            src.append({"race_id": r["race_id"], "race_year": race["year"], "race_name": race["name"],
                        "race_date": race_time(race), "circuit_location": c["location"], "driver_name": dname,
                        "driver_number": d["number"], "driver_nationality": d["nationality"], "team": k["name"],
                        "grid": r["grid"], "fastest_lap": r["fastest_lap"], "race_time": r["time"],
                        "points": r["points"], "position": r["position"], "file_date": r["file_date"],
                        "created_date": now})
        nxt = merge_all(rr, src, ("driver_name", "race_id"))
        if nxt is not None:
            rr = nxt
        nxt = merge_columns(calc, csrc, ("driver_id", "race_id"), ("position", "points", "calculated_points"), now)
        if nxt is not None:
            calc = nxt
        seasons = {r["race_year"] for r in rr if r["file_date"] == e}
        for groups, keys, name in ((("driver_name", "driver_nationality"), ("driver_name", "race_year"), "ds"),
                                   (("team",), ("team", "race_year"), "cs")):
            agg = {}
            for r in rr:
                if r["race_year"] not in seasons or r["race_year"] is None:
                    continue
                g = (r["race_year"],) + tuple(r[x] for x in groups)
                a = agg.setdefault(g, [None, 0])
                if r["points"] is not None:
                    a[0] = (a[0] or 0.0) + float(r["points"])
                if r["position"] == 1:
                    a[1] += 1
            rows = []
            for g, (p, w) in agg.items():
                row = {"race_year": g[0]}
                row.update(dict(zip(groups, g[1:])))
                row.update(total_points=p, wins=w)
                rows.append(row)
            for row in rows:
                better = sum(1 for o in rows if o["race_year"] == row["race_year"] and (
                    (o["total_points"] if o["total_points"] is not None else -math.inf) >
                    (row["total_points"] if row["total_points"] is not None else -math.inf) or
                    (o["total_points"] == row["total_points"] and o["wins"] > row["wins"])))
                row["rank"] = better + 1
            if name == "ds":
                nxt = merge_all(ds, rows, keys)
                if nxt is not None:
                    ds = nxt
            else:
                nxt = merge_all(cs, rows, keys)
                if nxt is not None:
                    cs = nxt
    return {"race_results": rr, "driver_standings": ds, "constructor_standings": cs,
            "calculated_race_results": calc}
