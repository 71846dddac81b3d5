"""A plain-Python reading of request payloads, used to check the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import re

ZERO = "0001-01-01T00:00:00Z"
_INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


class Malformed(Exception):
    pass


def _id(obj, name, allow_all=False):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, bool):
        raise Malformed(name)
    if isinstance(v, int):
        if not -(2**63) <= v < 2**63:
            raise Malformed(name)
        return v or None
    if isinstance(v, str):
        if v == "" or (allow_all and v == "all"):
            return None
        if _INT_TEXT.match(v):
            n = int(v.strip())
            if not -(2**63) <= n < 2**63:
                raise Malformed(name)
            return n or None
    raise Malformed(name)


def _day(v):
    if not isinstance(v, str):
        raise Malformed("date")
    try:
        return dt.datetime.strptime(v[:10], "%Y-%m-%d").date()
    except ValueError as e:
        raise Malformed("date") from e


def decode(body: bytes):
    """Decoded fields of one payload, or None when it is not a valid request."""
    try:
        obj = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    try:
        ids = {n: _id(obj, n, allow_all=(n == "subject_id"))
               for n in ("location_id", "program_id", "semester_id", "subject_id")}
        if obj.get("entity") not in ("tutor", "student"):
            return None
        key = obj.get("s3_output_key")
        if not isinstance(key, str) or key.startswith("/") or ".." in key:
            return None
        if obj.get("date") is None:
            return None
        start = None if obj["date"] == ZERO else _day(obj["date"])
        end = None
        if start is not None:
            if obj.get("date_end") is None:
                return None
            end = None if obj["date_end"] == ZERO else _day(obj["date_end"])
    except Malformed:
        return None

    def text(name):
        v = obj.get(name)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    return dict(entity=obj["entity"], sort_key=text("sort_key"), data_type=text("data_type"),
                **ids, subject_all=obj.get("subject") == "all", date_from=start, date_to=end,
                s3_output_key=key)
