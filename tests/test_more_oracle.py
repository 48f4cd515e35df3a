"""More jobs against DuckDB statements: streams, text, distances, neighbours and publishing."""

import pytest

from storetag.plans import model, reference_sql, text
from tests.oracle import assert_same


TEXT_CASES = {"segment_names": text.segment_names, "strip_stop_words": text.strip_stop_words,
              "encode_pairs": text.encode_pairs}


@pytest.mark.parametrize("name", sorted(TEXT_CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_text_matches_sql(spark, data_root, name, which):
    d = f"{data_root}/{which}"
    assert_same(TEXT_CASES[name](spark, d), reference_sql(name), d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_candidate_coverage_matches_sql(spark, data_root, which):
    from storetag.plans import ensemble

    d = f"{data_root}/{which}"
    assert_same(ensemble.candidate_coverage(spark, d), reference_sql("candidate_coverage"), d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_score_correlations_matches_sql(spark, data_root, which):
    from storetag.plans import ensemble

    d = f"{data_root}/{which}"
    assert_same(ensemble.score_correlations(spark, d), reference_sql("score_correlations"), d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_score_calibration_matches_sql(spark, data_root, which):
    from storetag.plans import ensemble
    from tests.oracle import duck

    d = f"{data_root}/{which}"
    # means of six-decimal scores can sit on a rounding tie, so compare by key within a tolerance
    got = {(r["model"], r["label"], r["bin"]): r for r in ensemble.score_calibration(spark, d).collect()}
    cur = duck(d).execute(reference_sql("score_calibration"))
    names = [c[0] for c in cur.description]
    want = {(r[0], r[1], r[2]): dict(zip(names, r)) for r in cur.fetchall()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert r["cells"] == want[k]["cells"]
        assert abs(r["mean_score"] - want[k]["mean_score"]) < 1e-9
        assert abs(r["positive_rate"] - want[k]["positive_rate"]) < 1e-9
