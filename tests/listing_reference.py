"""A brute-force, single-process reading of landed listing responses, used to check the Spark jobs.

Numbers are kept as their JSON text (``parse_int``/``parse_float``) so text-typed fields can be
compared exactly; typed fields are converted the way the table schemas say.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

TIME_SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$")
MEASURES = ["price", "volume_24h", "volume_change_24h", "percent_change_1h", "percent_change_24h",
            "percent_change_7d", "percent_change_30d", "percent_change_60d",
            "percent_change_90d", "market_cap", "market_cap_dominance",
            "fully_diluted_market_cap"]


def parse_time(text):
    """UTC-naive datetime for valid listing time text, else None."""
    if not isinstance(text, str) or not TIME_SHAPE.match(text):
        return None
    base, _, rest = text.partition(".") if "." in text[19:20] else (text[:19], "", text[19:])
    if "." in text[19:20]:
        frac = re.match(r"\d+", rest).group(0)
        zone = rest[len(frac):]
    else:
        frac, zone = "", rest
    zone = "+00:00" if zone == "Z" else zone
    try:
        value = dt.datetime.fromisoformat(f"{base}.{frac.ljust(6, '0')}{zone}" if frac
                                          else f"{base}{zone}")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _int(v):
    return None if v is None else int(v)


def _float(v):
    return None if v is None else float(v)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def load(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/listing_responses.parquet").to_pylist()


def counted(rows: list[dict]) -> list[dict]:
    newest = {}
    for r in rows:
        k = r["source_file"]
        if k not in newest or (r["landed_at"], r["response_id"]) > (
                newest[k]["landed_at"], newest[k]["response_id"]):
            newest[k] = r
    return [r for r in rows if newest[r["source_file"]] is r]


def parse_body(body):
    try:
        doc = json.loads(body, parse_int=str, parse_float=str)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def accepted(rows: list[dict]) -> list[tuple[dict, dict]]:
    out = []
    for r in counted(rows):
        doc = parse_body(r["body"])
        if doc is not None:
            out.append((r, doc))
    return out


def records(doc: dict) -> list[dict]:
    data = doc.get("data")
    return list(data) if isinstance(data, list) else []


def is_complete(rec: dict) -> bool:
    return all(rec.get(f) is not None for f in ("id", "name", "symbol", "slug"))


def general_row(rec: dict, ins_date) -> tuple:
    platform = rec.get("platform") or {}
    return (_int(rec.get("id")), rec.get("name"), rec.get("symbol"), rec.get("slug"),
            _int(rec.get("num_market_pairs")), parse_time(rec.get("date_added")),
            rec.get("tags"), _text(rec.get("max_supply")),
            _float(rec.get("circulating_supply")), _float(rec.get("total_supply")),
            rec.get("infinite_supply"), _int(rec.get("cmc_rank")),
            _float(rec.get("self_reported_circulating_supply")),
            _float(rec.get("self_reported_market_cap")), _text(rec.get("tvl_ratio")),
            parse_time(rec.get("last_updated")), _int(platform.get("id")), ins_date)


def platform_row(rec: dict, ins_date) -> tuple:
    p = rec.get("platform") or {}
    return (_int(p.get("id")), p.get("name"), p.get("symbol"), p.get("slug"),
            p.get("token_address"), ins_date)


def quote_row(rec: dict, ins_date, currency: str = "USD") -> tuple:
    q = (rec.get("quote") or {}).get(currency) or {}
    return ((_int(rec.get("id")),) + tuple(_float(q.get(m)) for m in MEASURES)
            + (_text(q.get("tvl")), parse_time(q.get("last_updated")), ins_date))


def status_valid(status) -> bool:
    return (isinstance(status, dict) and status.get("credit_count") is not None
            and status.get("total_count") is not None
            and parse_time(status.get("timestamp")) is not None)
