"""Plain-Python versions of decoding and window metrics, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?"
                 r"(Z|[+-]\d{2}:\d{2})?$")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
EPOCH = dt.datetime(1970, 1, 1)


def parse_time(value):
    if not isinstance(value, str):
        return None
    m = ISO.match(value)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def leading_object(value: bytes | None):
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace").lstrip()
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _int32(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def decode_trade(value):
    obj = leading_object(value) or {}
    price, size = _number(obj.get("price")), _int32(obj.get("size"))
    return (_text(obj.get("symbol")), price, size, _text(obj.get("exchange")),
            parse_time(obj.get("timestamp")), parse_time(obj.get("ingested_at")),
            None if price is None or size is None else price * size)


def decode_quote(value):
    obj = leading_object(value) or {}
    return (_text(obj.get("symbol")), _number(obj.get("bid_price")), _number(obj.get("ask_price")),
            _int32(obj.get("bid_size")), _int32(obj.get("ask_size")),
            parse_time(obj.get("timestamp")), parse_time(obj.get("ingested_at")))


def r4(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    settled = Decimal(repr(x)).quantize(Decimal("1e-11"), rounding=ROUND_HALF_UP)
    return float(settled.quantize(Decimal("1e-4"), rounding=ROUND_HALF_UP))


def _max(values):
    if any(math.isnan(v) for v in values):
        return float("nan")
    return max(values)


def _min(values):
    finite = [v for v in values if not math.isnan(v)]
    return min(finite) if finite else float("nan")


def window_metrics(trades, length_s: int = 60, slide_s: int = 30):
    """trades: (symbol, price, size, timestamp, trade_value) tuples; naive UTC datetimes."""
    groups = defaultdict(list)
    for symbol, price, size, ts, value in trades:
        if ts is None:
            continue
        micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
        last = micros - micros % (slide_s * 1_000_000)
        start = last
        while start > micros - length_s * 1_000_000:
            groups[(start, symbol)].append((price, size, value))
            start -= slide_s * 1_000_000
    out = []
    for (start, symbol), rows in groups.items():
        prices = [p for p, _, _ in rows if p is not None]
        sizes = [s for _, s, _ in rows if s is not None]
        values = [v for _, _, v in rows if v is not None]
        volume = sum(sizes) if sizes else None
        value = sum(values) if values else None
        vwap = None if not volume or value is None else value / volume
        w0 = EPOCH + dt.timedelta(microseconds=start)
        out.append((w0, w0 + dt.timedelta(seconds=length_s), symbol, r4(vwap),
                    r4(sum(prices) / len(prices)) if prices else None,
                    r4(_min(prices)) if prices else None, r4(_max(prices)) if prices else None,
                    volume, len(rows)))
    return out
