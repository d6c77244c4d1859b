"""Landing-zone parsing against a plain Python parser of the same rules."""

import datetime as dt
import os

import duckdb
import pytest
from claimsmith.sources.feeds import FEEDS


def parse(line: str):
    """Fields of a CSV line, or None when a quoted field is not closed properly."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if j < n and line[j] != ",":
                return None
            fields.append("".join(buf))
            i = j
        else:
            j = line.find(",", i)
            j = n if j == -1 else j
            fields.append(line[i:j] or None)
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def routed(path: str) -> list[str]:
    name = path.rsplit("/", 1)[-1]
    return [f for f, spec in FEEDS.items() if name.endswith(".csv") and any(a in name for a in spec.aliases)]


@pytest.fixture(scope="module")
def landing(data_dir):
    root = os.path.join(data_dir, "odd")
    rows = duckdb.sql(f"SELECT file_path, line_no, line, file_time FROM '{root}/landing_lines.parquet'").fetchall()
    return root, rows


def expected(rows):
    headers = {p: line.split(",") for p, n, line, _ in rows if n == 1}
    bad, bronze = {}, {f: [] for f in FEEDS}
    for path, n, line, t in rows:
        feeds = routed(path)
        if n == 1 or not feeds or path not in headers:
            continue
        fields = parse(line)
        if fields is None:
            bad[(path, n)] = "open_quote"
        elif len(fields) != len(headers[path]):
            bad[(path, n)] = "field_count"
        else:
            for f in feeds:
                bronze[f].append((path, n, dict(zip(headers[path], fields))))
    return bad, bronze


def test_parser_examples():
    assert parse('a,"b,c",') == ["a", "b,c", None]
    assert parse('"x ""y"""') == ['x "y"']
    assert parse('1,"open') is None
    assert parse(",,") == [None, None, None]
