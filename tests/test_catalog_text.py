"""HTML-derived catalog columns against a plain-Python computation per document."""

import os
import re

import pytest

from ludoteca import jobs
from ludoteca.functions.html import parts_of, text_of
from tests.compare import duckdb_rows

LABELS = ("OS", "Processor", "Memory", "Graphics", "Storage")
CURRENT = """SELECT steam_appid, pc.minimum, pc.recommended, pc IS NULL FROM (
  SELECT d.data.steam_appid AS steam_appid, d.data.pc_requirements AS pc, row_number() OVER (
    PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
  FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1"""


def squash(v):
    return None if v is None else " ".join(v.split())


def item_fields(html):
    _, items = parts_of(html)
    out = {}
    for label in LABELS:
        names = ("Storage", "Hard Drive") if label == "Storage" else (label,)
        value = None
        for item in items or []:
            head, sep, rest = item.partition(":")
            if sep and re.sub(r"[\s*]+$", "", head.strip()) in names:
                value = rest.strip()
                break
        out[label] = squash(value)
    return out


def comma_fields(minimum, recommended, missing):
    if missing:
        return {label: None for label in LABELS}
    text = (text_of(minimum) or "") + (", " + text_of(recommended)
                                       if text_of(recommended) is not None else "")
    out = {}
    for label in LABELS:
        m = re.search(label + r"\s*:\s*([^,]*)", text)
        out[label] = squash(m.group(1).strip()) if m else ""
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_item_mode(spark, root):
    want = {}
    for sid, minimum, recommended, missing in duckdb_rows(CURRENT, root)[1]:
        for level, html in (("minimum", minimum), ("recommended", recommended)):
            if not missing and html is not None:
                want[(sid, level)] = item_fields(html)
    got = {(r.steam_appid, r.level): {k: squash(r[k]) for k in LABELS}
           for r in jobs.hardware_requirements(spark, root, "item").collect()}
    assert got == want


def test_comma_mode_and_silver_columns(spark, root):
    want = {sid: comma_fields(mn, rc, missing)
            for sid, mn, rc, missing in duckdb_rows(CURRENT, root)[1]}
    got = {r.steam_appid: {k: squash(r[k]) for k in LABELS}
           for r in jobs.hardware_requirements(spark, root, "comma").collect()}
    assert got == want
    silver = {r.steam_appid: {k: squash(r[k]) for k in LABELS}
              for r in jobs.silver_details(spark, root).collect() if r.steam_appid is not None}
    assert silver == {k: v for k, v in want.items()}


def test_page_text(spark, root):
    want = {pid: squash(text_of(html)) for pid, html in
            duckdb_rows("SELECT page_id, html FROM pages", root)[1]}
    got = {r.page_id: squash(r.text) for r in jobs.html_to_text_pages(spark, root).collect()}
    assert got == want


def gigabytes(text):
    found = re.match(r"\s*(\d+(?:\.\d+)?)\s*(GB|MB)", text or "", re.IGNORECASE)
    return found and float(found[1]) / (1 if found[2].upper() == "GB" else 1024)


@pytest.mark.parametrize("memory, storage", [(8, 50), (4, 10)])
def test_games_for_pc(spark, root, memory, storage):
    want = {}
    for sid, minimum, recommended, missing in duckdb_rows(CURRENT, root)[1]:
        low, high = (item_fields(None if missing else html) for html in (minimum, recommended))
        needs = [gigabytes(fields[label]) for fields in (low, high) for label in ("Memory", "Storage")]
        has = [memory, storage]
        if any(need is not None and need > have for need, have in zip(needs[:2], has)):
            fit = "no"
        elif all(need is not None and need <= have for need, have in zip(needs[2:], has)):
            fit = "well"
        else:
            fit = "unknown" if None in needs[:2] else "runs"
        want[sid] = (*needs, fit)
    got = {r.steam_appid: tuple(r)[2:] for r in jobs.games_for_pc(spark, root, memory, storage).collect()}
    assert got == want and len({fit for *_, fit in got.values()}) > 1
