"""Operators checked against brute-force versions in plain Python on generated small inputs."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freightline.operators import metrics, model
from freightline.sources import csv as csv_source

SPARK_EXAMPLES = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@given(st.text(alphabet=st.sampled_from(list("Ab -_()\tz9 ")), max_size=20))
def test_header_cleaning_rule(header):
    clean = csv_source.clean_header(header)
    trimmed = header.strip()
    assert not any(ch in clean for ch in " -()")
    assert clean == clean.lower()
    # Every space, hyphen and underscore inside the trimmed header becomes one '_'; runs are kept.
    assert clean.count("_") == sum(trimmed.count(ch) for ch in " -_")
    assert len(clean) == len(trimmed) - trimmed.count("(") - trimmed.count(")")


def _brute_report(pairs):
    n = len(pairs)
    classes = sorted({c for pair in pairs for c in pair})
    rows = {}
    for c in classes:
        tp = sum(1 for y, p in pairs if y == c and p == c)
        predicted = sum(1 for _, p in pairs if p == c)
        support = sum(1 for y, _ in pairs if y == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows[str(c)] = (precision, recall, f1, support)
    accuracy = sum(1 for y, p in pairs if y == p) / n
    rows["accuracy"] = (accuracy, accuracy, accuracy, n)
    per = [rows[str(c)] for c in classes]
    rows["macro avg"] = tuple(sum(r[i] for r in per) / len(per) for i in range(3)) + (n,)
    rows["weighted avg"] = tuple(sum(r[i] * r[3] for r in per) / n for i in range(3)) + (n,)
    return rows


@SPARK_EXAMPLES
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 1)), min_size=1, max_size=30))
def test_classification_report_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, prediction int")
    got = {r["class"]: (r.precision, r.recall, r.f1, r.support) for r in model.classification_report(df).collect()}
    want = _brute_report(pairs)
    assert set(got) == set(want)
    for name, values in want.items():
        assert got[name][3] == values[3]
        assert got[name][:3] == pytest.approx(values[:3])


def _brute_corr(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pairs) < 2:
        return None
    mx = sum(x for x, _ in pairs) / len(pairs)
    my = sum(y for _, y in pairs) / len(pairs)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    if sxx == 0 or syy == 0:
        return None
    return sxy / math.sqrt(sxx * syy)


@SPARK_EXAMPLES
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.integers(0, 1))),
        min_size=0,
        max_size=25,
    )
)
def test_correlations_match_pairwise_complete_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = {(r.col_a, r.col_b): r.corr for r in metrics.correlation_matrix(df, ["a", "b", "c"]).collect()}
    columns = {"a": [r[0] for r in rows], "b": [r[1] for r in rows], "c": [r[2] for r in rows]}
    assert len(got) == 9
    for (a, b), value in got.items():
        want = _brute_corr(columns[a], columns[b])
        if want is None:
            assert value is None
        else:
            assert value == pytest.approx(want, abs=1e-9)


def _brute_rollup(rows):
    kept = [r for r in rows if r[0] is not None and r[1] is not None]
    groups = {}
    for market, region, sales, flag in kept:
        for key in (("region", market, region), ("market", market, None)):
            groups.setdefault(key, []).append((sales, flag))
    out = {}
    for key, values in groups.items():
        known = [s for s, _ in values if s is not None]
        both = [(s, f) for s, f in values if s is not None and f is not None]
        weight = sum(s for s, _ in both)
        risk = sum(s * f for s, f in both) / weight if both and weight != 0 else None
        out[key] = (sum(known) if known else None, risk)
    return out


@SPARK_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["M1", "M2", None]),
            st.sampled_from(["R1", "R2", None]),
            st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 10.0])),
            st.one_of(st.none(), st.integers(0, 1)),
        ),
        max_size=25,
    )
)
def test_market_region_rollup_matches_brute_force(spark, rows):
    view = spark.createDataFrame(
        [(i, i, 1, 1, flag, sales, "A", "COMPLETE", market, region) for i, (market, region, sales, flag) in enumerate(rows)],
        "order_item_id long, order_id long, days_real int, days_scheduled int, late_delivery_risk int, "
        "sales_amount double, shipping_mode string, order_status string, market string, order_region string",
    )
    got = {(r.level, r.market, r.order_region): (r.sales, r.risk) for r in metrics.market_region_rollup(view).collect()}
    want = _brute_rollup(rows)
    assert set(got) == set(want)
    for key, (sales, risk) in want.items():
        assert got[key][0] == (None if sales is None else pytest.approx(sales))
        assert got[key][1] == (None if risk is None else pytest.approx(risk))
