"""A sequential, one-tick-at-a-time model of the monitor, for tests.

It follows the job's rules literally, in arrival order, with plain Python
state; the Spark plans must produce exactly its rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

UNITS = {"seconds": 60, "millis": 60_000}


def is_valid(entity, price, time) -> bool:
    if entity is None or price is None or time is None:
        return False
    if isinstance(price, float) and math.isnan(price):
        return False
    return 0 < time < 10**10


def deviation(prev: float, cur: float):
    if prev != 0:
        return abs(prev - cur) / prev
    if cur != 0:
        return math.inf
    return None


def run(ticks, specs, *, clock="global", time_unit="seconds", key=lambda t: t[1], scope=lambda t: 0,
        validate=True, with_scope=False):
    """Process ``ticks`` (seq, entity, price, time, ...) in seq order.

    ``specs`` are (windowtime, tolerance, grace_minutes). Returns a dict with
    ``flags`` {seq: isduplicate}, ``averages`` [(seq, e, w, ws, avg)],
    ``deviations`` [(seq, e, w, prev, avg, dev)], ``alarms`` [(seq, e, w, dev)]
    and ``dropped`` [(seq, e, w, t, ws, clock)]; with ``with_scope`` every
    average and alarm row starts with its scope.
    """
    seen = set()
    rows = []
    for t in sorted(ticks, key=lambda r: (scope(r), r[0])):
        if validate and not is_valid(t[1], t[2], t[3]):
            continue
        ident = (scope(t), t[0])
        if ident in seen:
            continue
        seen.add(ident)
        rows.append(t)
    unit = UNITS[time_unit]
    last_t, kmax, gclock = {}, {}, {}
    windows, last_avg = {}, {}
    out = {"flags": {}, "averages": [], "deviations": [], "alarms": [], "dropped": [], "accepted": []}
    for t in rows:
        seq, e, p, tm = t[0], t[1], t[2], t[3]
        s, k = scope(t), key(t)
        dup = last_t.get((s, k)) == tm
        last_t[(s, k)] = tm
        kmax[(s, k)] = max(kmax.get((s, k), tm), tm)
        gclock[s] = max(gclock.get(s, tm), tm)
        out["flags"][(s, seq)] = dup
        if dup:
            continue
        out["accepted"].append(t)
        clk = gclock[s] if clock == "global" else kmax[(s, k)]
        for w, tol, grace in specs:
            size = w * unit
            ws = tm - tm % size
            if not ws + size > clk - grace * unit:
                out["dropped"].append((seq, e, w, tm, ws, clk))
                continue
            cnt, tot = windows.get((s, e, w, ws), (0, Decimal(0)))
            cnt, tot = cnt + 1, tot + Decimal(repr(p))
            windows[(s, e, w, ws)] = (cnt, tot)
            avg = float(tot) / cnt
            out["averages"].append(((s,) if with_scope else ()) + (seq, e, w, ws, avg))
            prev = last_avg.get((s, e, w))
            last_avg[(s, e, w)] = avg
            if prev is None:
                continue
            dev = deviation(prev, avg)
            out["deviations"].append((seq, e, w, prev, avg, dev))
            if dev is not None and not math.isnan(dev) and dev >= tol:
                out["alarms"].append(((s,) if with_scope else ()) + (seq, e, w, dev))
    return out
