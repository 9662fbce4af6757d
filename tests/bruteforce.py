"""Brute-force Python versions of the engine's rules, used as test oracles.

They read whole tables into pandas and apply the rules row by row with the
standard ``json`` module, independently of the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _strict_loads(text):
    def bad_constant(_):
        raise ValueError("non-standard constant")
    return json.loads(text, parse_constant=bad_constant)


def load_json(raw):
    if raw is None:
        return None, False
    text = raw.decode("utf-8", errors="replace") if isinstance(raw, (bytes, bytearray)) else raw
    try:
        return _strict_loads(text), True
    except (ValueError, RecursionError):
        return None, False


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def as_int32(x):
    return x if is_int(x) and INT32[0] <= x <= INT32[1] else None


def as_str(x):
    return x if isinstance(x, str) else None


def as_bool(x):
    return x if isinstance(x, bool) else None


def as_float(x):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return float(x)


def as_int_list(x):
    if not isinstance(x, list):
        return None
    if not all(e is None or (is_int(e) and INT32[0] <= e <= INT32[1]) for e in x):
        return None
    return list(x)


def lenient_date(x):
    if not isinstance(x, str):
        return None
    t = x.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[0-9]{4}(-[0-9]{1,2}){0,2}", t):
        return None
    parts = [int(p) for p in t.split("-")] + [1, 1]
    try:
        return dt.date(parts[0], parts[1], parts[2])
    except ValueError:
        return None


def f32(x):
    import numpy as np
    return None if x is None else float(np.float32(x))


def movie_row(raw):
    obj, ok = load_json(raw)
    if not (ok and isinstance(obj, dict)):
        obj = {}
    row = {
        "adult": as_bool(obj.get("adult")), "backdrop_path": as_str(obj.get("backdrop_path")),
        "genre_ids": as_int_list(obj.get("genre_ids")), "id": as_int32(obj.get("id")),
        "original_language": as_str(obj.get("original_language")),
        "original_title": as_str(obj.get("original_title")), "overview": as_str(obj.get("overview")),
        "popularity": f32(as_float(obj.get("popularity"))), "poster_path": as_str(obj.get("poster_path")),
        "release_date": lenient_date(obj.get("release_date")), "title": as_str(obj.get("title")),
        "video": as_bool(obj.get("video")), "vote_average": f32(as_float(obj.get("vote_average"))),
        "vote_count": as_int32(obj.get("vote_count")),
    }
    t, o = row["title"], row["overview"]
    row["description"] = None if t is None or o is None else f"{t} - {o}"
    va = row["vote_average"]
    row["normalized_vote_average"] = None if va is None else va / 10.0
    return row


def stream_movies(messages: pd.DataFrame) -> pd.DataFrame:
    msgs = messages.drop_duplicates("ingest_seq")
    rows = []
    for seq, t, v in zip(msgs["ingest_seq"], msgs["msg_time"], msgs["value"]):
        r = movie_row(v)
        r["ingest_seq"], r["msg_time"] = int(seq), t
        rows.append(r)
    return pd.DataFrame(rows)


def catalogue(messages: pd.DataFrame) -> pd.DataFrame:
    rows = stream_movies(messages)
    rows = rows[rows["id"].notna()].copy()
    rows["id"] = rows["id"].astype(int)
    out = []
    for mid, g in rows.groupby("id"):
        g = g.sort_values(["msg_time", "ingest_seq"])
        cur = g.iloc[-1].to_dict()
        cur["first_seen"], cur["first_seq"] = g.iloc[0]["msg_time"], int(g.iloc[0]["ingest_seq"])
        cur["deliveries"] = g["ingest_seq"].nunique()
        out.append(cur)
    return pd.DataFrame(out)


def first_k_per_genre(cat: pd.DataFrame, k: int = 10) -> dict[int, list[int]]:
    order = cat.sort_values(["first_seen", "first_seq", "id"])
    hits: dict[int, list[int]] = {}
    for mid, genres in zip(order["id"], order["genre_ids"]):
        if genres is None:
            continue
        for g in dict.fromkeys(x for x in genres if x is not None):
            lst = hits.setdefault(int(g), [])
            if len(lst) < k:
                lst.append(int(mid))
    return hits


def trim_ws(s):
    return s.strip()


def parse_request(route, body):
    obj, ok = load_json(body)
    obj = obj if ok and isinstance(obj, dict) else {}
    if route == "/recommend":
        name = obj.get("film_name")
        name = name.strip() if isinstance(name, str) else ""
        return name, None, name == ""
    if route == "/autocomplete":
        p = obj.get("prefix")
        p = p if isinstance(p, str) else ""
        return None, p, p == ""
    return None, None, True


def review_rows(messages: pd.DataFrame) -> list[dict]:
    msgs = messages.drop_duplicates("ingest_seq")
    out = []
    for seq, key, v in zip(msgs["ingest_seq"], msgs["key"], msgs["value"]):
        obj, ok = load_json(v)
        if not ok:
            continue
        elements = obj if isinstance(obj, list) else [obj] if isinstance(obj, dict) else []
        ktext = None if key is None else key.decode("utf-8", errors="replace")
        movie_id = None
        if ktext is not None and re.fullmatch(r"-?[0-9]+", ktext) and INT32[0] <= int(ktext) <= INT32[1]:
            movie_id = int(ktext)
        for pos, e in enumerate(elements):
            e = e if isinstance(e, dict) else {}
            d = e.get("author_details")
            details = None
            if isinstance(d, dict):
                details = (as_str(d.get("name")), as_str(d.get("username")), as_str(d.get("avatar_path")),
                           as_float(d.get("rating")))
            out.append({"ingest_seq": int(seq), "pos": pos, "movie_id": movie_id, "author": as_str(e.get("author")),
                        "author_details": details, "content": as_str(e.get("content")),
                        "created_at": as_str(e.get("created_at")), "id": as_str(e.get("id")),
                        "updated_at": as_str(e.get("updated_at")), "url": as_str(e.get("url"))})
    return out


def review_time(s):
    if not isinstance(s, str):
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", s):
        fmt = "%Y-%m-%dT%H:%M:%S.%fZ"
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        fmt = "%Y-%m-%d %H:%M:%S"
    else:
        return None
    try:
        return dt.datetime.strptime(s, fmt).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def nan_to_none(x):
    return None if isinstance(x, float) and math.isnan(x) else x
