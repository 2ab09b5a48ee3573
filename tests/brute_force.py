"""Plain-Python versions of the session dataset rules, used to check the Spark jobs.

They work row by row on small inputs and follow the documented rules directly, without
any of the Spark-side techniques (ranking by range partitions, checkpointed rounds, joins).
"""

from __future__ import annotations

import ast
import hashlib
import json
import math
import re

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def decode(text):
    """(valid, subjects, objects) of a relations text."""
    if text is None:
        return False, None, None
    value = None
    try:
        value = ast.literal_eval(text)
    except Exception:
        try:
            value = json.loads(text)
        except Exception:
            return False, None, None
    if not isinstance(value, dict):
        return False, None, None

    def lst(key):
        items = value.get(key)
        if not isinstance(items, list) or not all(isinstance(e, dict) for e in items):
            return None
        return [{str(k): _text(v) for k, v in e.items()} for e in items]

    return True, lst("subjects"), lst("objects")


def parse_double(t, trim=True):
    if t is None:
        return None
    s = t.strip(" \t\r\n\x0b\x0c") if trim else t
    if not _DEC.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def parse_long(t):
    if t is None or not _INT.match(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def number_to_long(t):
    v = parse_long(t)
    if v is not None:
        return v
    if t is not None and _DEC.match(t):
        from decimal import Decimal

        return int(Decimal(t))
    return None


def sessions_and_plays(records, threshold=0.25):
    """records: iterable of dicts with id, timestamp, properties, relations."""
    by_id = {}
    for r in records:
        by_id.setdefault(r["id"], set()).add((r["timestamp"], r["properties"], r["relations"]))
    sessions, plays = [], []
    for sid, contents in by_id.items():
        if len(contents) != 1:
            continue
        ts, _, rel = next(iter(contents))
        valid, subs, objs = decode(rel)
        if not valid or not subs or not objs or ts is None:
            continue
        users = [s for s in subs if s.get("type") == "user"]
        if not users:
            continue
        uid = parse_long(users[0].get("id"))
        if uid is None:
            continue
        kept = [o for o in objs if o.get("type") == "track" and o.get("id") not in (None, "", "0")]
        rows, broken = [], False
        for pos, o in enumerate(kept):
            tid = number_to_long(o.get("id"))
            pt_raw = o.get("playtime")
            pt = 0.0 if pt_raw in (None, "") else parse_double(pt_raw)
            if tid is None or pt is None:
                broken = True
                break
            pr = 1.0 if "playratio" not in o else parse_double(o.get("playratio"))
            skipped = pr is not None and pr <= threshold
            rows.append((str(sid), uid, pos, tid, pt, pr, skipped))
        if broken or len(kept) < 2:
            continue
        engaged = sum(1 for r in rows if not r[6])
        sessions.append({"session_id": str(sid), "user_id": uid, "timestamp": ts, "num_tracks": len(kept), "engaged_length": engaged})
        plays.extend(rows)
    return sessions, plays


def prune(rows, item_k=5, sess_k=3, user_k=3, max_rounds=5):
    """rows: tuples (session_id, user_id, position, track_id, ...). Returns (rows, rounds)."""
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        before = len(rows)
        counts = {}
        for r in rows:
            counts[r[3]] = counts.get(r[3], 0) + 1
        rows = [r for r in rows if counts[r[3]] >= item_k]
        sc = {}
        for r in rows:
            sc[r[0]] = sc.get(r[0], 0) + 1
        rows = [r for r in rows if sc[r[0]] >= sess_k]
        us = {}
        for r in rows:
            us.setdefault(r[1], set()).add(r[0])
        rows = [r for r in rows if len(us[r[1]]) >= user_k]
        rounds += 1
        if len(rows) == before:
            break
    return rows, rounds


def dataset(records, threshold=0.25, lo=3, hi=100, item_k=5, sess_k=3, user_k=3, holdout=0.15, seed=42, test_fraction=0.2,
            live=((), ())):
    """The encoded sequences of ``records``; ``live`` has further sessions and plays."""
    sessions, plays = sessions_and_plays(records, threshold)
    sessions, plays = [*sessions, *live[0]], [*plays, *live[1]]
    keep = {s["session_id"] for s in sessions if lo <= s["engaged_length"] <= hi}
    engaged = [p for p in plays if p[0] in keep and not p[6]]
    pruned, _ = prune(engaged, item_k, sess_k, user_k)
    items = {t: i + 1 for i, t in enumerate(sorted({p[3] for p in pruned}))}
    users = {u: i + 1 for i, u in enumerate(sorted({p[1] for p in pruned}))}
    alive = {p[0] for p in pruned}
    surv = [s for s in sessions if s["session_id"] in alive and s["session_id"] in keep]
    uids = sorted({s["user_id"] for s in surv}, key=lambda u: hashlib.md5(f"{seed}:{u}".encode()).hexdigest())
    held = set(uids[: int(len(uids) * holdout)])
    pool = sorted((s for s in surv if s["user_id"] not in held), key=lambda s: (s["timestamp"], s["session_id"]))
    n_train = int(len(pool) * (1 - test_fraction))
    split = {s["session_id"]: ("train" if i < n_train else "test") for i, s in enumerate(pool)}
    split.update({s["session_id"]: "test" for s in surv if s["user_id"] in held})
    by_session = {}
    for p in pruned:
        by_session.setdefault(p[0], []).append(p)
    out = {}
    for sid, ps in by_session.items():
        ps.sort(key=lambda p: p[2])
        ratios = [1.0 if p[5] is None else min(max(p[5], 0.0), 1.0) for p in ps]
        out[sid] = (users[ps[0][1]], [items[p[3]] for p in ps], ratios, split[sid])
    return out, {"items": items, "users": users, "held": held, "pruned": pruned, "sessions": sessions, "plays": plays}
