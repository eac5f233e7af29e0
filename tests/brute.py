"""Plain-Python statements of the payload rules, used as test oracles.

These are written independently of the Spark expressions: a small recursive
reader for the lenient JSON that producers send, and the verdict order.
"""

from __future__ import annotations

import re

_WS = " \t\n\r"
_NAME_START = re.compile(r"[A-Za-z_$]")
_NAME_PART = re.compile(r"[A-Za-z0-9_$]")
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ESC = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "'": "'"}


class _Bad(Exception):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise _Bad
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if ord(c) < 0x20:
                raise _Bad
            if c == "\\":
                e = self.s[self.i + 1: self.i + 2]
                if e == "u":
                    h = self.s[self.i + 2: self.i + 6]
                    if not re.fullmatch(r"[0-9A-Fa-f]{4}", h):
                        raise _Bad
                    out.append(chr(int(h, 16)))
                    self.i += 6
                    continue
                if e not in _ESC or (e == "'" and q != "'"):
                    raise _Bad
                out.append(_ESC[e])
                self.i += 2
                continue
            out.append(c)
            self.i += 1

    def name(self):
        c = self.peek()
        if c in "\"'":
            return self.string()
        if not _NAME_START.match(c or " "):
            raise _Bad
        start = self.i
        while self.i < len(self.s) and _NAME_PART.match(self.s[self.i]):
            self.i += 1
        return self.s[start:self.i]

    def value(self):
        """Returns (kind, python value, source text)."""
        self.ws()
        c = self.peek()
        if c == "{":
            self.obj()
            return ("object", None, None)
        if c == "[":
            self.i += 1
            self.ws()
            if self.peek() == "]":
                self.i += 1
                return ("array", None, None)
            while True:
                self.value()
                self.ws()
                c = self.peek()
                self.i += 1
                if c == "]":
                    return ("array", None, None)
                if c != ",":
                    raise _Bad
        if c in "\"'":
            return ("string", self.string(), None)
        for word, kind in (("true", "bool"), ("false", "bool"), ("null", "null")):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return (kind, None, word)
        m = _NUMBER.match(self.s, self.i)
        if not m:
            raise _Bad
        self.i = m.end()
        return ("number", None, m.group(0))

    def obj(self):
        members = {}
        self.i += 1
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return members
        while True:
            self.ws()
            n = self.name()
            self.ws()
            if self.peek() != ":":
                raise _Bad
            self.i += 1
            members[n] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return members
            if c != ",":
                raise _Bad


def read_payload(value: bytes | None):
    """(reason, message, uid) of a payload by the stated rules."""
    if value is None:
        return ("null_value", None, None)
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_encoding", None, None)
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return ("empty", None, None)
    r = _Reader(text)
    try:
        r.ws()
        if r.peek() != "{":
            raise _Bad
        members = r.obj()
        r.ws()
        if r.i != len(text):
            raise _Bad
    except (_Bad, IndexError):
        return ("malformed", None, None)
    message = None
    if "message" in members:
        kind, val, src = members["message"]
        if kind == "number" and re.fullmatch(r"-?[0-9]+", src):
            message = int(src)
        elif kind == "string" and re.fullmatch(r"-?[0-9]+", val):
            message = int(val)
        elif kind != "null":
            return ("malformed", None, None)
        if message is not None and not -2**63 <= message < 2**63:
            return ("malformed", None, None)
    if "uid" not in members or members["uid"][0] == "null":
        return ("missing_uid", message, None)
    kind, val, src = members["uid"]
    if kind == "string":
        return (None, message, val)
    if kind == "number":
        return (None, message, src)
    return ("malformed", None, None)


def lead_byte_score(uid: str, factor: int = 10000) -> int:
    b = uid.encode("utf-8")
    return factor * sum(1 for x in b if x == b[0]) if b else 0


def canonical(message, uid: str) -> str:
    out = []
    for ch in uid:
        short = {'"': '\\"', "\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\b": "\\b", "\f": "\\f"}
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20 or ch in "<>&='  ":
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    body = '"uid":"' + "".join(out) + '"}'
    return "{" + body if message is None else '{"message":%d,' % message + body
