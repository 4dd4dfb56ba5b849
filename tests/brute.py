"""Plain-Python versions of the record-level rules, for checking the Spark jobs.

They walk records one by one in arrival order, exactly as the rules are
stated, with no attempt at speed. Tests run them on small inputs only.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

NUMERAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
UNSEEN = object()
PRICE_TARGETS = ("price_rand", "discounted_price_rand", "original_price_rand", "loyalty_discount_pct")


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """(status, list of (field, value)) with Python's JSON rules."""
    if text is None or text.strip() == "":
        return "blank", None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    return "ok", list(value.items())


def type_label(value) -> str:
    return type(value).__name__


def value_json(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def normalize_price(value):
    """Decimal amount at 2 places, rounded half away from zero, or None."""
    spelled = {bool: lambda v: str(int(v)), int: str, float: repr, str: lambda v: re.sub("[R,]", "", v).strip()}
    text = spelled.get(type(value), lambda v: "")(value)
    if not NUMERAL.match(text) or abs(Decimal(text)) >= Decimal(10) ** 18:
        return None
    return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def dedupe(rows):
    """rows: dicts with batch_id, seq, ...; one per (batch_id, seq), arrival order."""
    seen = {}
    for r in rows:
        seen.setdefault((r["batch_id"], r["seq"]), r)
    return [seen[k] for k in sorted(seen)]


def drift(records, registry=None):
    """Events (batch_id, seq, vendor, field, kind, old, new, pos) in arrival order.

    For every vendor and field, the types in the order in which records carried
    it; wherever two neighbours differ is an event.
    """
    carried = defaultdict(list)
    for r in records:
        for pos, (field, value) in unique_fields(r["raw_payload"]) or []:
            carried[r["vendor"], field].append((r["batch_id"], r["seq"], pos, type_label(value)))
    events = []
    for (vendor, field), seen in carried.items():
        before = [(registry or {}).get(vendor, {}).get(field, UNSEEN), *(label for *_, label in seen)]
        for old, (batch, seq, pos, new) in zip(before, seen):
            if old is UNSEEN:
                events.append((batch, seq, vendor, field, "new_field", None, new, pos))
            elif old != new:
                events.append((batch, seq, vendor, field, "type_change", old, new, pos))
    return sorted(events, key=lambda e: (e[0], e[1], e[7]))


def harmonize(record, field_map):
    """Canonical values of one usable record: name, amounts and extras dict."""
    targets = field_map.get(record["vendor"], {})
    fields = unique_fields(record["raw_payload"])
    picked = {target: choose(fields, targets, target) for target in ("product_name", *PRICE_TARGETS)}
    captured = {field: value for _, (field, value) in fields if field not in targets}
    out = {target: normalize_price(picked[target][1]) if picked[target] else None for target in PRICE_TARGETS}
    folded = {}
    if picked["loyalty_discount_pct"]:
        amount = out["loyalty_discount_pct"]
        folded["loyalty_discount_pct"] = amount if amount is None else float(amount)
    name = picked["product_name"][1] if picked["product_name"] else None
    return out | {"product_name": name if isinstance(name, str) else None, "captured": captured, "extras": folded | captured}


def unique_fields(text):
    """(pos, field, value) of a usable payload; a repeated key keeps its first position, later value."""
    status, fields = parse(text)
    if status != "ok":
        return None
    return list(enumerate(fields))


def choose(fields, fmap, target):
    """The record's field mapped to ``target`` at the last payload position, or None."""
    chosen = None
    for pos, (k, v) in fields:
        if fmap.get(k) == target:
            chosen = (k, v)
    return chosen


def reject_reason(vendor, name, amounts):
    if len(vendor) > 50:
        return "vendor_too_long"
    if name is not None and len(name) > 200:
        return "name_too_long"
    if any(a is not None and abs(a) >= Decimal(10) ** 8 for a in amounts):
        return "price_overflow"
    return None
