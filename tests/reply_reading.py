"""A direct, row-at-a-time reading of the reply rules, used to check the Spark parser.

It is deliberately naive: a small recursive-descent reader of one JSON
object that also accepts single-quoted strings.
"""

from __future__ import annotations

import json

_WS = " \t\r\n"


class Bad(Exception):
    pass


def _skip(s, i):
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def _string(s, i):
    q = s[i]
    i += 1
    out = []
    while True:
        if i >= len(s):
            raise Bad("eof in string")
        c = s[i]
        if c == q:
            return "".join(out), i + 1
        if c == "\\":
            i += 1
            if i >= len(s):
                raise Bad("eof")
            e = s[i]
            if e == "u":
                out.append(chr(int(s[i + 1 : i + 5], 16)))
                i += 5
                continue
            mapping = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "/": "/", "\\": "\\", '"': '"', "'": "'"}
            if e not in mapping:
                raise Bad("bad escape")
            out.append(mapping[e])
            i += 1
            continue
        if ord(c) < 0x20:
            raise Bad("control character")
        out.append(c)
        i += 1


def _value(s, i):
    i = _skip(s, i)
    if i >= len(s):
        raise Bad("eof")
    c = s[i]
    if c in "\"'":
        return _string(s, i)
    if c == "{":
        return _object(s, i)
    if c == "[":
        i += 1
        items = []
        i = _skip(s, i)
        if i < len(s) and s[i] == "]":
            return items, i + 1
        while True:
            v, i = _value(s, i)
            items.append(v)
            i = _skip(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "]":
                return items, i + 1
            raise Bad("bad array")
    for word, val in (("true", True), ("false", False), ("null", None)):
        if s.startswith(word, i):
            return val, i + len(word)
    j = i
    while j < len(s) and s[j] in "+-0123456789.eE":
        j += 1
    if j == i:
        raise Bad("bad value")
    text = s[i:j]
    try:
        num = int(text)
    except ValueError:
        try:
            num = float(text)
        except ValueError as exc:
            raise Bad("bad number") from exc
    return num, j


def _object(s, i):
    i += 1
    out = {}
    i = _skip(s, i)
    if i < len(s) and s[i] == "}":
        return out, i + 1
    while True:
        i = _skip(s, i)
        if i >= len(s) or s[i] not in "\"'":
            raise Bad("key")
        k, i = _string(s, i)
        i = _skip(s, i)
        if i >= len(s) or s[i] != ":":
            raise Bad("colon")
        v, i = _value(s, i + 1)
        out[k] = v
        i = _skip(s, i)
        if i < len(s) and s[i] == ",":
            i += 1
            continue
        if i < len(s) and s[i] == "}":
            return out, i + 1
        raise Bad("bad object")


def _field(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(reply, keys=("firstname", "lastname")):
    """(fields tuple or None, corrupt) for one reply."""
    if reply is None or reply.strip(_WS) == "":
        return None, False
    s = reply
    i = _skip(s, 0)
    if s[i] != "{":
        return tuple(None for _ in keys), True
    try:
        obj, _ = _object(s, i)
    except (Bad, ValueError, IndexError):
        return tuple(None for _ in keys), True
    return tuple(_field(obj.get(k)) for k in keys), False


def lenient_text(reply):
    if reply is None:
        return None
    a, b = reply.find("{"), reply.rfind("}")
    if a >= 0 and b > a:
        return reply[a : b + 1]
    return reply
