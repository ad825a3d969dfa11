import os

import numpy as np
import pytest

from medallion_spark import contracts as C
from medallion_spark.plans import jobs
from medallion_spark.plans.drift import UNCOMPARED
from medallion_spark.sources.tables import read_feed_files


def distance(now, before, numeric):
    if not now or not before:
        return None
    if numeric:
        now, before = np.sort(np.array(now, float)), np.sort(np.array(before, float))
        at = np.concatenate([now, before])
        gaps = np.searchsorted(now, at, "right") / len(now) - np.searchsorted(before, at, "right") / len(before)
        return abs(gaps).max()
    return sum(abs(now.count(v) / len(now) - before.count(v) / len(before)) for v in {*now, *before}) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_drift_matches_a_direct_comparison_of_files(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = {}
    for row in jobs.feed_conform_types(spark, data_dir).collect():
        lines.setdefault(row.file_id, {})[row.line_no] = row
    files = sorted((f.landed_at, f.file_id) for f in read_feed_files(spark, data_dir).collect()
                   if f.header == C.FEED_HEADER and f.file_id in lines)
    want = {}
    for (_, before), (_, now) in zip(files, files[1:]):
        for field in C.LISTING_SCHEMA:
            if field.name not in UNCOMPARED:
                sides = [[r[field.name] for r in lines[f].values()] for f in (now, before)]
                known = [[v for v in side if v is not None] for side in sides]
                shares = [1 - len(k) / len(s) for k, s in zip(known, sides)]
                numeric = field.dataType.typeName() in ("integer", "decimal")
                want[now, field.name] = (before, *shares, distance(*known, numeric))
    got = {(r.file_id, r.column_name): tuple(r)[1:2] + tuple(r)[3:] for r in jobs.feed_drift_report(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key
