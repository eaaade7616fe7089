"""Plain-Python replays of the feeds, used as brute-force references in tests.

They read the small landed tables into memory and apply the documented rules
one message at a time, with no Spark involved.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def value_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def image(obj):
    if not isinstance(obj, dict):
        return None
    return {k: value_text(v) for k, v in obj.items()}


def file_no(name):
    m = re.search(r"(\d+)$", name or "")
    return int(m.group(1)) if m else None


def parse_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def changes(base_dir: str, distinct: bool = True) -> list[dict]:
    out, seen = [], set()
    for r in load(base_dir, "cdc_records"):
        ident = (r["topic"], r["kpartition"], r["koffset"])
        if distinct and ident in seen:
            continue
        seen.add(ident)
        env = parse_object(r["value"])
        if env is None or env.get("op") not in ("r", "c", "u", "d"):
            continue
        src = env.get("source") or {}
        op = env["op"]
        f, p, rw = file_no(src.get("file")), src.get("pos"), src.get("row")
        out.append({**r, "op": op, "db": src.get("db"), "tbl": src.get("table"), "file_no": f, "pos": p,
                    "row": rw, "seq": (0 if op == "r" else 1, f, p, rw), "source_ms": src.get("ts_ms"),
                    "capture_ms": env.get("ts_ms"), "before": image(env.get("before")),
                    "after": image(env.get("after"))})
    return out


def rule_changes(base_dir: str) -> list[dict]:
    out, seen = [], set()
    for r in sorted(load(base_dir, "rule_events"), key=lambda x: x["line_no"]):
        env = parse_object(r["value"])
        if env is None or env.get("op") not in ("r", "c", "u", "d"):
            continue
        src = env.get("source") or {}
        op = env["op"]
        ident = (op, file_no(src.get("file")), src.get("pos"), src.get("row"),
                 json.dumps(env.get("before"), sort_keys=True), json.dumps(env.get("after"), sort_keys=True))
        if ident in seen:
            continue
        seen.add(ident)
        out.append({"op": op, "before": env.get("before"), "after": env.get("after"), "line_no": r["line_no"],
                    "seq": (0 if op == "r" else 1, file_no(src.get("file")), src.get("pos"), src.get("row"))})
    return sorted(out, key=lambda c: (c["seq"], c["line_no"]))


RULE_COLS = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]


def rule_of(img):
    r = {c: img.get(c) for c in RULE_COLS}
    r["sink_family"] = r["sink_family"] or "info"
    return r


def startup_rules(base_dir: str) -> dict:
    return {r["source_table"]: rule_of(r) for r in load(base_dir, "dim_rules")}


def rule_steps(change):
    """(source_table, new rule or None) actions of one rule change, removals first."""
    op, b, a = change["op"], change["before"], change["after"]
    steps = []
    if op == "d" or (op == "u" and b and a and b.get("source_table") != a.get("source_table")):
        steps.append((b["source_table"], None))
    if op in ("r", "c", "u"):
        steps.append((a["source_table"], rule_of(a)))
    return steps


def rules_at(base_dir: str, seq) -> dict:
    """Rules in force after every rule change positioned strictly before ``seq``; snapshot rows see the start-up rules."""
    state = dict(startup_rules(base_dir))
    if seq[0] == 0:
        return state
    for ch in rule_changes(base_dir):
        if ch["seq"] >= seq:
            break
        for table, rule in rule_steps(ch):
            if rule is None:
                state.pop(table, None)
            else:
                state[table] = rule
    return state


def versions(base_dir: str) -> list[dict]:
    state = {t: dict(r, from_=(1, 4)) for t, r in startup_rules(base_dir).items()}
    done = []
    for ch in rule_changes(base_dir):
        pos = (ch["seq"][1], ch["seq"][2])
        for table, rule in rule_steps(ch):
            cur = state.get(table)
            if rule is not None and cur is not None and all(cur[c] == rule[c] for c in RULE_COLS):
                continue
            if cur is not None:
                done.append(dict(cur, to=pos))
                del state[table]
            if rule is not None:
                state[table] = dict(rule, from_=pos)
    done.extend(dict(v, to=None) for v in state.values())
    return done
