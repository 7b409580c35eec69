"""Every job with reference SQL returns the same rows as that SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from simtally import jobs
from simtally.oracles import ORACLE_SQL
from tests.oracle_check import diff, duck_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, source)
    got = df.collect()
    cols, expected = duck_rows(source, ORACLE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert normalise(got) == normalise(expected), diff(got, expected)
