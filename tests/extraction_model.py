"""A plain-Python model of report extraction, used as the brute-force check of the Spark job.

It follows the written rules one file at a time with ordinary loops, sharing no code
with the engine.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import zip_longest

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
WS_RE = "[" + re.escape(WS) + "]"
LINE_BREAKS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029"


def strip(s: str) -> str:
    return s.strip(WS)


def repair(text: str | None) -> str:
    out = []
    text = text or ""
    i = 0
    while i < len(text):
        ch = text[i]
        j = i
        while j < len(text) and text[j] == ch:
            j += 1
        n = j - i
        out.append(ch * (n if ch == "\n" else n // 4 + n % 4))
        i = j
    return "".join(out)


def file_date(name: str) -> str | None:
    head = name[:6]
    if len(head) != 6 or not all("0" <= c <= "9" for c in head):
        return None
    yy = int(head[:2])
    year = 1900 + yy if yy >= 69 else 2000 + yy
    try:
        return dt.date(year, int(head[2:4]), int(head[4:6])).isoformat()
    except ValueError:
        return None


def fy_token(text: str) -> str | None:
    m = re.search(r"FY[0-9]+(?:/[0-9]+)?", text)
    return m.group(0) if m else None


def leading_fy(value: str) -> str:
    m = re.match(r"FY[0-9]+(?:/[0-9]+)?", value)
    return m.group(0) if m else value


def is_figure(tok: str) -> bool:
    return tok == "-" or (tok != "" and all(c == "," or "0" <= c <= "9" for c in tok))


def split_lines(text: str) -> list[str]:
    lines, cur, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
            lines.append("".join(cur))
            cur = []
            i += 2
            continue
        if ch in LINE_BREAKS:
            lines.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    lines.append("".join(cur))
    return [s for s in (strip(x) for x in lines) if s]


def tokens(line: str) -> list[str]:
    return [t for t in re.split(WS_RE + "+", line) if t]


def latest(events: dict[int, str], position: int, otherwise: str) -> str:
    """The event at the greatest place up to ``position``."""
    return events[max(at)] if (at := [k for k in events if k <= position]) else otherwise


def platform_of(line: str, labels: list[str]) -> str | None:
    """The first label that is the line or its first words."""
    return next((name for name in labels if f"{line} ".startswith(f"{name} ")), None)


def text_rows(text: str, as_of: str, source: str, labels: list[str], default: str) -> list[tuple]:
    sales, platforms = {}, {}
    for place, line in enumerate(split_lines(text)):
        *title, a, b, c, d = [""] * 4 + tokens(line)
        title = [word for word in title if word]
        if title and all(map(is_figure, (a, b, c, d))):
            sales[place] = (" ".join(title), a, b, c, d)
        elif name := platform_of(line, labels):
            platforms[place] = name
    year = fy_token(text) or "-"
    return [(*cells, latest(platforms, place, default), year, as_of, source) for place, cells in sales.items()]


EMPTY = {"", "-"}


def grid_lines(table: list) -> list[list[str]]:
    """Each row laid on its side: its cells' pieces side by side, one line for each depth."""
    laid = (zip_longest(*((cell or "").split("\n") for cell in row), fillvalue="") for row in table if row)
    lines = [[strip(piece) for piece in line] for row in laid for line in row]
    return [line for line in lines if any(line)]


def joined(pieces: tuple[str, ...]) -> str:
    """A cell and what later lines add to it."""
    cell, *added = pieces
    for piece in added:
        if piece not in EMPTY:
            cell = strip(cell + piece if cell in EMPTY else f"{cell} {piece}")
    return cell


def merge(rows: list[list[str]]) -> list[list[str]]:
    """Lines grouped by the line that starts them, then joined column by column."""

    def starts(row: list[str]) -> bool:
        filled = [k for k, cell in enumerate(row) if cell not in EMPTY]
        return len(filled) > 2 if row[0] in EMPTY else filled != [0]

    begins = [k for k, row in enumerate(rows) if k == 0 or starts(row)]
    groups = [rows[a:b] for a, b in zip(begins, [*begins[1:], len(rows)])]
    return [list(group[0]) if len(group) == 1 else [joined(column) for column in zip(*group)] for group in groups]


def grid_rows(table: list, as_of: str, source: str, sections: set[str], default: str) -> tuple[list[tuple], bool]:
    rows = [[cell or "-" for cell in row] for row in merge(grid_lines(table))]
    heads = [(*row, "-")[:2] for row in rows]
    platforms = {k: name for k, (name, _) in enumerate(heads) if name in sections}
    years = {k: leading_fy(year) for k, (name, year) in enumerate(heads) if name in sections and year != "-"}
    bare = {k: leading_fy(year) for k, (name, year) in enumerate(heads) if name == "-" and year.startswith("FY")}
    if bare and min(bare) < min(platforms, default=len(rows)):
        platforms[min(bare)] = default
    years |= bare
    sales = [(k, row) for k, row in enumerate(rows) if k and row[0] not in {"-", *sections}]
    if any(len(row) != 5 for _, row in sales):
        return [], True
    return [(*row, latest(platforms, k, "-"), latest(years, k, "-"), as_of, source) for k, row in sales], False


def extract(files: list[dict], pages: list[dict], headings: list[str], labels: list[str], sections: set[str],
            default: str, inbox: str = "/data/reports/inbox") -> tuple[list[tuple], dict[str, tuple]]:
    """All rows and the audit (source -> (as_of, layout, rows, status))."""
    by_file: dict[int, list[dict]] = {}
    for p in pages:
        by_file.setdefault(p["file_id"], []).append(p)
    rows_out, audit = [], {}
    prefix = inbox + "/"
    for f in files:
        path = f["path"]
        if not path.startswith(prefix) or "/" in path[len(prefix):] or not path.endswith(".pdf"):
            continue
        name = path[len(prefix):]
        as_of = file_date(name)
        if as_of is None:
            audit[name] = (None, None, 0, "BAD_NAME")
            continue
        chosen = None
        for p in sorted(by_file.get(f["file_id"], []), key=lambda p: p["page_no"]):
            text = repair(p["text"]).lower()
            if any(h.lower() in text for h in headings) and p["tables"]:
                chosen = p
                break
        if chosen is None:
            audit[name] = (as_of, None, 0, "--")
            continue
        table = chosen["tables"][0]
        layout = "text" if table and len(table[0]) < 5 else "grid"
        bad = False
        if layout == "text":
            got = text_rows(repair(chosen["text"]), as_of, name, labels, default)
        else:
            got, bad = grid_rows(table, as_of, name, sections, default)
        rows_out.extend(got)
        status = "BAD_WIDTH" if bad else ("OK" if got else "--")
        audit[name] = (as_of, layout, len(got), status)
    return rows_out, audit
