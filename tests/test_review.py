"""Review jobs against their DuckDB statements."""

import pytest

from storetag.plans import reference_sql, review
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["store_type_drift", "store_label_drift", "label_history", "labeling_queue",
                                  "contradicted_labels", "label_coverage", "backtest_published"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, which):
    d = f"{data_root}/{which}"
    assert_same(getattr(review, name)(spark, d), reference_sql(name), d)
