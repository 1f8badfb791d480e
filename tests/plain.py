"""Plain-Python versions of the jobs' rules, used as brute-force checks.

Each function follows the written rule directly on Python values, one row at
a time, so the Spark jobs can be compared with it on small tables.
"""

from __future__ import annotations

import json
import re
from datetime import timezone

SYSTEM_PROMPT = "You are a concise, helpful assistant. Keep answers brief unless the user asks for depth."

def route(provider):
    if provider is None:
        return "mock"
    name = provider.lower().strip()
    return name if name in ("openai", "anthropic") else "mock"


def by_conversation(messages):
    """{conversation_id: [row, ...]} with rows ordered by id."""
    out = {}
    for m in sorted(messages, key=lambda r: r["id"]):
        out.setdefault(m["conversation_id"], []).append(m)
    return out


def windows(messages, n=8):
    """{message id: the n rows of its conversation up to and including it}."""
    out = {}
    for rows in by_conversation(messages).values():
        for i, m in enumerate(rows):
            out[m["id"]] = rows[max(0, i - n + 1): i + 1]
    return out


def context(window):
    return [("system", SYSTEM_PROMPT)] + [(r["role"], r["content"]) for r in window]


def estimate(ctx, reply):
    p = len(json.dumps([{"role": r, "content": c} for r, c in ctx]))
    c = len(reply)
    return p // 4, c // 4, (p + c) // 4


def is_int_value(v):
    if isinstance(v, bool):
        return True
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v.is_integer()
    if isinstance(v, str):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None
    return False


def validate(body):
    """(valid, parsed request_id) by the payload rules."""
    try:
        if body.startswith("﻿"):
            raise ValueError
        obj = json.loads(body)
    except Exception:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    rid = obj.get("request_id") if isinstance(obj.get("request_id"), str) else None
    for k in ("request_id", "conversation_id", "session_id", "provider", "model", "status", "started_at", "finished_at"):
        if not isinstance(obj.get(k), str):
            return False, rid
    if "latency_ms" not in obj or obj["latency_ms"] is None or not is_int_value(obj["latency_ms"]):
        return False, rid
    for k in ("prompt_tokens", "completion_tokens", "total_tokens"):
        if obj.get(k) is not None and not is_int_value(obj[k]):
            return False, rid
    for k in ("input_preview", "output_preview", "error_message", "error_type"):
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return False, rid
    if not isinstance(obj.get("raw_payload"), dict):
        return False, rid
    return True, rid


def iso(ts):
    ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts.replace(tzinfo=timezone.utc).isoformat()


def fold(events):
    """Apply conversation events; returns (outcomes by seq, turns by conversation,
    state by conversation)."""
    seen = {}
    for e in events:
        seen.setdefault(e["seq"], e)
    ordered = [seen[s] for s in sorted(seen)]
    state, turns, outcomes = {}, {}, {}
    for e in ordered:
        cid, kind, ts = e["conversation_id"], e["kind"], e["ts"]
        st = state.get(cid)
        if kind == "create":
            if st is None:
                state[cid] = {
                    "id": cid,
                    "title": e["title"] if e["title"] not in (None, "") else "New conversation",
                    "provider": e["provider"] if e["provider"] is not None else "mock",
                    "model": e["model"] if e["model"] is not None else "mock-chat",
                    "status": "active", "created_at": ts, "updated_at": ts,
                    "last_message_at": None,
                }
                turns[cid] = []
        elif kind in ("cancel", "resume"):
            if st is not None:
                st["status"] = "cancelled" if kind == "cancel" else "active"
                st["updated_at"] = ts
        elif kind == "message":
            if e["content"] is None:
                outcomes[e["seq"]] = "invalid"
            elif st is None:
                outcomes[e["seq"]] = "not_found"
            elif st["status"] == "cancelled":
                outcomes[e["seq"]] = "cancelled"
            else:
                outcomes[e["seq"]] = "accepted"
            if st is not None and e["content"] is not None and st["status"] != "cancelled":
                st["updated_at"] = ts
                st["last_message_at"] = ts
                turns[cid].append(("user", e["content"], e["seq"]))
        elif kind == "reply":
            if st is not None:
                content = e["content"] if e["content"] is not None else ""
                turns[cid].append(("assistant", content, e["seq"]))
                st["updated_at"] = ts
    return outcomes, turns, state


def lenient_int(v):
    """The payload schema's integer: int, whole float, bool, or digit string."""
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


PAYLOAD_FIELDS = [
    "request_id", "conversation_id", "session_id", "provider", "model", "status", "latency_ms",
    "prompt_tokens", "completion_tokens", "total_tokens", "input_preview", "output_preview",
    "error_message", "error_type", "started_at", "finished_at", "raw_payload",
]


def parsed_payload(body):
    """Validated field values of a valid line (raw_payload as canonical JSON)."""
    obj = json.loads(body)
    out = {}
    for k in PAYLOAD_FIELDS:
        v = obj.get(k)
        if k in ("latency_ms", "prompt_tokens", "completion_tokens", "total_tokens"):
            v = lenient_int(v) if v is not None else None
        elif k == "raw_payload":
            v = json.dumps(_normalise_numbers(v), sort_keys=True)
        out[k] = v
    return out


def _normalise_numbers(v):
    if isinstance(v, dict):
        return {k: _normalise_numbers(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_normalise_numbers(x) for x in v]
    if isinstance(v, float) and v.is_integer() and not isinstance(v, bool):
        return int(v)
    return v


def json_object_or_none(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except Exception:
        return None
    return v if isinstance(v, dict) else None
