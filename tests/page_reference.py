"""Plain-Python reading of stored pages, written independently of the Spark jobs.

Scripts are found with the standard library's HTML parser (which skips
comments by itself) and escapes are decoded with a regular-expression
callback, so a mistake shared with the Spark expressions is unlikely.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

POSITIONS = {"league": (2, 3), "team": (1, 3), "player": (4,)}


class _Scripts(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=False)
        self.bodies: list[str] = []
        self._current: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self._current = []

    def handle_startendtag(self, tag, attrs):
        if tag == "script":
            self.bodies.append("")

    def handle_data(self, data):
        if self._current is not None:
            self._current.append(data)

    def handle_endtag(self, tag):
        if tag == "script" and self._current is not None:
            self.bodies.append("".join(self._current))
            self._current = None


def script_bodies(html: str) -> list[str]:
    parser = _Scripts()
    parser.feed(html)
    parser.close()
    return parser.bodies


def decode(body: str | None) -> tuple[str | None, str | None]:
    """(payload, error) of one script body."""
    if body is None:
        return None, "no_script"
    start = body.find("('")
    end = body.find("')", start + 2) if start >= 0 else -1
    if start < 0 or end < 0:
        return None, "no_delimiter"
    raw = body[start + 2:end]
    if re.search(r"\\x(?![0-9A-Fa-f]{2})", raw):
        return None, "bad_escape"
    text = re.sub(r"\\x([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), raw)
    try:
        json.loads(text)
    except ValueError:
        return None, "bad_json"
    return text, None


def kind_of(url: str) -> str | None:
    m = re.match(r"^[a-z]+://[^/]+/([^/?#]+)", url)
    return m.group(1) if m else None


def latest_pages(rows: list[dict]) -> dict[str, dict]:
    """Latest successful fetch per URL."""
    best: dict[str, dict] = {}
    for r in rows:
        if r["status"] == 200 and r["html"] is not None:
            if r["url"] not in best or r["fetched_at"] > best[r["url"]]["fetched_at"]:
                best[r["url"]] = r
    return best


def decoded_payloads(rows: list[dict]) -> list[tuple]:
    out = []
    for url, page in latest_pages(rows).items():
        kind = kind_of(url)
        bodies = script_bodies(page["html"])
        for i in POSITIONS.get(kind, ()):
            payload, error = decode(bodies[i] if i < len(bodies) else None)
            out.append((url, kind, i, payload, error))
    return out
