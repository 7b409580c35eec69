"""Column functions against plain-Python versions of the same rules, on many generated values."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from simtally.operators.select import resolve_index
from simtally.functions import clean_id, normalize_label, parse_date, pct_change
from simtally.functions.ids import WHITESPACE_CHARS
from simtally.operators.select import DATE_CANDIDATES, ID_CANDIDATES, resolve_column


def python_clean_id(v):
    if v is None:
        return None
    kept = "".join(ch for ch in v if ch not in "'\"" and not ch.isspace())
    return kept.lstrip("0").lower()


def test_whitespace_set_is_pythons():
    every = {chr(i) for i in range(0x3001) if chr(i).isspace()}
    assert every == set(WHITESPACE_CHARS)


def test_clean_id_matches_python(spark):
    rnd = random.Random(7)
    # Made-up ids: digits and check letters mixed with quotes, zeros, every
    # whitespace character and a zero-width space, which is not whitespace.
    alphabet = list("0000123456789abcXYZ'\"") + list(WHITESPACE_CHARS) + ["\u200b"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    values += [None, "", "000", " 0 0 ", "'0089'", "89F", "　089 "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", clean_id("v").alias("c")).collect())
    for i, v in enumerate(values):
        assert got[i] == python_clean_id(v), repr(v)


def test_clean_id_is_idempotent(spark):
    df = spark.createDataFrame([(" '007  5a' ",), ("0 0 1",), (None,)], "v string")
    once = df.select(clean_id("v").alias("c"))
    twice = once.select(clean_id("c").alias("c"))
    assert once.collect() == twice.collect()


def python_parse_date(text):
    if text is None:
        return None
    for layout in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        width = 10 if layout == "%Y-%m-%d" else 19
        if len(text) != width:
            continue
        if not all(ch.isdigit() or ch in "-: " for ch in text) or not text[:4].isdigit():
            continue
        try:
            return dt.datetime.strptime(text, layout).date()
        except ValueError:
            return None
    return None


DATE_CASES = [
    "2025-11-19", "2025-11-19 23:59:59", "2024-02-29", "2025-02-29", "2025-13-01", "2025-00-10",
    "2025-1-01", "2025-01-1", "2025/01/01", "01-01-2025", " 2025-01-01", "2025-01-01 ",
    "2025-01-01T10:00:00", "2025-01-01 24:00:00", "2025-01-01 10:60:00", "2025-01-01 10:00",
    "2025-04-31", "2025-04-30 00:00:00", "", "abc", None,
]


def test_parse_date_accepts_only_real_days(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(DATE_CASES)], "i int, v string")
    got = dict(df.select("i", parse_date("v").alias("d")).collect())
    for i, v in enumerate(DATE_CASES):
        assert got[i] == python_parse_date(v), repr(v)


def test_pct_change_rounds_like_numpy(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(-5000, 5000), rnd.randint(0, 9000)) for _ in range(3000)]
    pairs += [(1, 8), (-1, 8), (3, 8), (5, 8), (0, 0), (7, 0), (-7, 0), (0, 5), (1, 3), (2, 3)]
    df = spark.createDataFrame([(i, g, b) for i, (g, b) in enumerate(pairs)], "i int, g bigint, b bigint")
    got = dict(df.select("i", pct_change("g", "b").alias("p")).collect())
    for i, (g, b) in enumerate(pairs):
        want = 0.0 if b == 0 else float(np.round(g / b * 100.0, 2))
        want = 0.0 if want == 0.0 else want
        assert got[i] == want, (g, b)
        assert str(got[i]) != "-0.0"


def test_normalize_label(spark):
    df = spark.createDataFrame([("tls-vcas",), ("TLS VCAS",), ("t_l_s vcas",), ("TLSVCAS2",), (None,)], "g string")
    assert [r[0] for r in df.select(normalize_label("g")).collect()] == [
        "TLSVCAS", "TLSVCAS", "TLSVCAS", "TLSVCAS2", None]


def _disguise(name: str, rnd: random.Random) -> str:
    out = []
    for ch in name.replace("_", ""):
        out.append(ch.lower() if rnd.random() < 0.5 else ch.upper())
        if rnd.random() < 0.3:
            out.append(rnd.choice([" ", "-", "_", "\t"]))
    return "".join(out)


def test_header_match_ignores_case_spaces_hyphens_underscores():
    rnd = random.Random(3)
    for _ in range(300):
        id_header = _disguise(rnd.choice(ID_CANDIDATES), rnd)
        date_header = _disguise(rnd.choice(DATE_CANDIDATES), rnd)
        cols = ["Remarks", id_header, "Dealer", date_header]
        assert resolve_column(cols, ID_CANDIDATES) == id_header
        assert resolve_column(cols, DATE_CANDIDATES) == date_header


def test_header_match_order():
    # The first candidate that matches wins, even when a later candidate's
    # header comes first; several headers for it: the last one wins.
    assert resolve_column(["SIM_NO", "iccid"], ID_CANDIDATES) == "iccid"
    assert resolve_column(["ICCID", "x", "I-C-C-I-D"], ID_CANDIDATES) == "I-C-C-I-D"
    assert resolve_column(["Date", "ga date"], DATE_CANDIDATES) == "ga date"
    assert resolve_column(["sim no", "Date"], DATE_CANDIDATES) == "Date"


def test_missing_header_names_candidates():
    with pytest.raises(ValueError, match="GA_DATE.*DATE"):
        resolve_column(["ICCID", "Activated"], DATE_CANDIDATES)
    with pytest.raises(ValueError, match="ICCID.*SIM_NO"):
        resolve_column([], ID_CANDIDATES)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r", " ", "\u0085"])
def test_a_line_break_after_a_date_is_rejected(spark, ending):
    df = spark.createDataFrame([("2025-11-19" + ending,), ("2025-11-19 10:00:00" + ending,)], "v string")
    assert [r.d for r in df.select(parse_date("v").alias("d")).collect()] == [None, None]


def test_header_binding_error_names_table_candidates_and_headers():
    with pytest.raises(ValueError, match="usa_feed.*ICCID, SIM_NO.*Outlet"):
        resolve_index(["Outlet"], ["ICCID", "SIM_NO"], "usa_feed")
    assert resolve_index(["Sim-No", "ic cid", "ICC_ID"], ["ICCID", "SIM_NO"]) == 2
