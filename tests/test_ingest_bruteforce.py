"""The Spark parse equals a plain Python parse of the same report files."""

import html
import os
import re

import duckdb
import pytest

from painel import jobs

PRE = re.compile(r"<pre(?:\s[^>]*)?>(.*?)</pre\s*>", re.I | re.S)
TABLE = re.compile(r"<table(?:\s[^>]*)?>(.*?)</table\s*>", re.I | re.S)
TR = re.compile(r"<tr(?:\s[^>]*)?>(.*?)</tr\s*>", re.I | re.S)
TH = re.compile(r"<th(?:\s[^>]*)?>(.*?)</th\s*>", re.I | re.S)
TD = re.compile(r"<td(?:\s[^>]*)?>(.*?)</td\s*>", re.I | re.S)
MARKER = re.compile(r'^\s*"?\s*(fonte|nota|obs|sele)', re.I)
LATIN1 = {n: chr(c) for n, c in html.entities.name2codepoint.items() if 0xC0 <= c <= 0xFF and c not in (0xD7, 0xF7)}


def decode(s):
    s = s.replace("&nbsp;", " ").replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"')
    s = re.sub(r"&#([0-9]{1,7});", lambda m: chr(int(m.group(1))) if 0 < int(m.group(1)) <= 0x10FFFF else m.group(0), s)
    for name, ch in LATIN1.items():
        s = s.replace(f"&{name};", ch)
    return s.replace("&amp;", "&")


def payload(text):
    low = text.lower()
    if "<html" not in low and "<pre" not in low:
        return text
    m = PRE.search(text)
    if m:
        return decode(re.sub(r"<[^>]*>", "", m.group(1)))
    t = TABLE.search(text)
    if not t:
        return None
    lines = []
    for row in TR.findall(t.group(1)):
        cells = [decode(re.sub(r"<[^>]*>", "", c)).strip().replace(";", ",") for c in TH.findall(row) + TD.findall(row)]
        if cells:
            lines.append(";".join(cells))
    return "\n".join(lines)


def split(line):
    cells, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    out = []
    for c in cells:
        c = c.strip()
        if len(c) >= 2 and c[0] == '"' and c[-1] == '"':
            c = c[1:-1]
        out.append(c.strip())
    return out


def number(raw):
    s = raw.strip()
    if len(s) >= 2 and s[0] == '"' and s[-1] == '"':
        s = s[1:-1]
    s = s.strip()
    if s in ("", "-") or set(s) == {"."}:
        return "missing"
    t = s.replace(".", "").replace(",", ".")
    return "ok" if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else "invalid"


def parse(file, fetched_at, text, min_chars=100):
    p = payload(text)
    if p is None or len(p) < min_chars:
        return []
    lines = re.split(r"\r\n|\r|\n", p)
    h = next((i for i, l in enumerate(lines) if ";" in l and not MARKER.match(l)), None)
    if h is None:
        return []
    header = split(lines[h])
    out = []
    for i in range(h + 1, len(lines)):
        line = lines[i]
        if MARKER.match(line) and len(split(line)) < len(header):
            break
        if ";" not in line:
            continue
        cells = split(line)
        if cells[0] == "":
            continue
        label = re.sub(r"^\.+", "", cells[0]).strip()
        m = re.fullmatch(r"([0-9]+)\s+(.*)", label)
        if label.lower().startswith("total") or label in ("", "-"):
            continue
        if m and m.group(2).strip() and len(m.group(1)) <= 5:
            continue
        for j in range(1, min(len(cells), len(header))):
            sub = header[j]
            if sub == "" or sub.lower() == "total":
                continue
            out.append((file, fetched_at, i + 1, j, cells[j], number(cells[j])))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cells_match_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = duckdb.connect().execute(f"SELECT DISTINCT file, fetched_at, content FROM '{path}/relatorios.parquet'").fetchall()
    expected = set()
    for file, fetched_at, content in rows:
        expected.update(parse(file, fetched_at, bytes(content).decode("utf-8", errors="replace")))
    got = {
        (r["file"], r["fetched_at"], r["line"], r["col"], r["raw_value"], r["parse_status"])
        for r in jobs.normalize_numbers(spark, path).collect()
    }
    assert len(expected) > 1000
    assert got == expected
