import numpy as np
import pytest

from oracle import assert_same, data_dir, duck
from rarecast.plans import history


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(history.location_history(spark, folder), duck(folder), history.LOCATION_HISTORY_SQL)
    assert_same(history.reporting_delay(spark, folder), duck(folder), history.REPORTING_DELAY_SQL)


def _least_squares(points):
    """Pools neighbours of (score, label) until the means rise: score -> probability."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}
