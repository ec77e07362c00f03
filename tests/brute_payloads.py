"""Row-by-row Python decoders of landed responses, written from the rules
alone, to check the Spark decoders against."""

from __future__ import annotations

import datetime as dt
import json
import re

PLAIN = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
INT = re.compile(r"^[+-]?[0-9]+$")
PERIOD = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2})\Z")


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and PLAIN.match(v):
        return float(v)
    return None


def obj(body):
    if body is None or not body.lstrip().startswith("{"):
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def hour_ending(day, he):
    if day is None or he is None:
        return None
    day, he = str(day).strip(), str(he).strip()
    if not DAY.match(day):
        return None
    try:
        y, m, d = (int(x) for x in day.split("-"))
        base = dt.datetime(y, m, d)
    except ValueError:
        return None
    head = he.split(":")[0].strip()
    if not INT.match(head):
        return None
    h = int(head)
    if 1 <= h <= 23:
        return base + dt.timedelta(hours=h - 1)
    if h == 24:
        return base + dt.timedelta(days=1)
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def zonal(payloads, sites):
    zone = {s["site"]: (s["region"] or "").strip().upper() for s in sites}
    out = []
    for p in payloads:
        if p["provider"] != "ercot" or p["http_status"] != 200:
            continue
        j = obj(p["body"])
        if j is None or not isinstance(j.get("data"), list):
            continue
        z = zone.get(p["site"])
        for e in j["data"]:
            if not isinstance(e, dict):
                continue
            ts = hour_ending(text(e.get("OprDt")), text(e.get("HourEnding")))
            if ts is None:
                continue
            if z is not None and e.get(z) is not None:
                v, src = e.get(z), z
            else:
                v, src = e.get("TOTAL"), "TOTAL_fallback"
            val = number(v)
            if val is None:
                continue
            out.append((p["seq"], p["site"], ts, z, src, val))
    return out


def system(payloads, sites):
    zone = {s["site"]: (s["region"] or "").strip().upper() for s in sites}
    out = []
    for p in payloads:
        if p["provider"] != "eia" or p["http_status"] != 200:
            continue
        j = obj(p["body"])
        data = (j or {}).get("response", {}) if isinstance((j or {}).get("response"), dict) else {}
        rows = data.get("data")
        if j is None or not isinstance(rows, list):
            continue
        for e in rows:
            if not isinstance(e, dict):
                continue
            m = PERIOD.match(e.get("period") or "") if isinstance(e.get("period"), str) else None
            val = number(e.get("value"))
            if m is None or val is None:
                continue
            y, mo, d, h = (int(x) for x in m.groups())
            if h > 23:
                continue
            try:
                ts = dt.datetime(y, mo, d, h)
            except ValueError:
                continue
            out.append((p["seq"], p["site"], ts, zone.get(p["site"]), "EIA", val))
    return out


def half_up(x, places):
    from decimal import ROUND_HALF_UP, Decimal
    d = x if isinstance(x, Decimal) else Decimal(repr(x))
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def iso(t):
    try:
        return dt.datetime.fromisoformat(t) if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,6})?)?", t) else None
    except (TypeError, ValueError):
        return None


def weather(payloads, sites):
    loc = {s["site"]: s["location"] for s in sites}
    out = []
    for p in payloads:
        if p["provider"] != "open_meteo" or p["http_status"] != 200:
            continue
        j = obj(p["body"])
        hourly = (j or {}).get("hourly")
        if j is None or not isinstance(hourly, dict):
            continue
        times, temps = hourly.get("time") or [], hourly.get("temperature_2m") or []
        pairs = [(t, number(v)) for t, v in zip(times, temps)]
        pairs = [(t, v) for t, v in pairs if v is not None]
        if any(iso(t) is None for t, _ in pairs):
            continue
        for t, v in pairs:
            out.append((p["seq"], p["site"], iso(t), loc.get(p["site"]), half_up(v, 2),
                        half_up((v - 32) * 5 / 9, 2), "open_meteo"))
    return out


def tiles(payloads, sites):
    loc = {s["site"]: s["location"] for s in sites}
    out = []
    for p in payloads:
        if p["provider"] != "fortyguard" or p["http_status"] != 200:
            continue
        j = obj(p["body"])
        data = (j or {}).get("data")
        if not isinstance(data, dict) or str(data.get("status") or "").lower() not in ("completed", "succeeded"):
            continue
        feats = (((data.get("result") or {}).get("map_data") or {}).get("features")) or []
        vals = []
        for f in feats:
            props = f.get("properties") if isinstance(f, dict) else None
            props = props if isinstance(props, dict) else {}
            first = next((props[k] for k in ("temperature", "temp", "value", "temperature_celsius")
                          if props.get(k) is not None), None)
            v = number(first) if not isinstance(first, str) else (float(first) if _float(first) else None)
            if v is not None and v == v and abs(v) != float("inf"):
                vals.append(v)
        if not vals:
            continue
        from decimal import Decimal
        mean = sum(Decimal(repr(v)) for v in vals) / len(vals)
        out.append((p["seq"], p["site"], p["requested_start"], loc.get(p["site"]),
                    half_up(mean * 9 / 5 + 32, 2), half_up(mean, 2), "fortyguard"))
    return out


def _float(s):
    try:
        float(s)
        return True
    except ValueError:
        return False


def quarantine(payloads):
    out = []
    for p in payloads:
        body, prov = p["body"], p["provider"]
        reason = None
        if p["http_status"] != 200:
            reason = "http_status"
        elif body is None or body.strip(" \t\n\r\f\v") == "":
            reason = "empty_body"
        elif obj(body) is None:
            reason = "bad_json"
        elif prov not in ("ercot", "eia", "open_meteo", "fortyguard"):
            reason = "unknown_provider"
        elif prov == "fortyguard":
            data = obj(body).get("data")
            status = str(data.get("status") or "").lower() if isinstance(data, dict) else ""
            if status not in ("completed", "succeeded"):
                reason = "task_not_done"
            elif not tiles([dict(p, provider="fortyguard")], []):
                reason = "no_tiles"
        elif prov == "open_meteo":
            hourly = obj(body).get("hourly")
            if isinstance(hourly, dict):
                pairs = [(t, number(v)) for t, v in zip(hourly.get("time") or [], hourly.get("temperature_2m") or [])]
                if any(iso(t) is None for t, v in pairs if v is not None):
                    reason = "bad_time"
        if reason:
            out.append((p["seq"], p["site"], prov, p["received_at"], reason))
    return out
