"""Bag scoring checked against a direct NumPy forward pass, slide by slide."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import load
from tessera.plans import scoring


def _model(base, run, fold):
    w = load(base, "model_weights")
    w = w[(w.run_id == run) & (w.fold == fold)].drop_duplicates(["name"])
    return {r["name"]: np.asarray(r["values"], dtype=float).reshape(list(r["shape"])) for _, r in w.iterrows()}


def _lin(t, name, x):
    return x @ t[f"{name}.w"].T + t[f"{name}.b"]


def _forward(t, x):
    h = np.maximum(_lin(t, "proj", x), 0)
    g = np.tanh(_lin(t, "attn_a", h)) * (1 / (1 + np.exp(-_lin(t, "attn_b", h))))
    return h, _lin(t, "attn_c", g)


def _bags(base):
    f = load(base, "patch_features").drop_duplicates("patch_id")
    for slide, grp in f.groupby("slide_id"):
        yield slide, grp.sort_values("patch_id"), np.stack(grp.sort_values("patch_id").features.map(np.asarray))


def _softmax(z, axis=0):
    e = np.exp(z - z.max(axis=axis, keepdims=True))
    return e / e.sum(axis=axis, keepdims=True)


def test_slide_explanation_top5(spark, tables):
    t = _model(tables, "r_bin", 0)
    expected = {}
    for slide, grp, x in _bags(tables):
        h, a = _forward(t, x)
        a = a[:, 0]
        wts = _softmax(a)
        m = wts @ h
        p = _softmax(_lin(t, "head", m))
        y_hat = int(p[1] > p[0])
        order = sorted(range(len(a)), key=lambda i: (-a[i], grp.patch_id.values[i]))
        n = len(a)
        for r, i in enumerate(order[:5], start=1):
            below = (a < a[i]).sum()
            tied = (a == a[i]).sum()
            pct = 100 * (below + (tied + 1) / 2) / n
            expected[(slide, r)] = (y_hat, p[1], int(grp.patch_id.values[i]), a[i], pct)
    got = scoring.slide_explanation_top5(spark, tables).collect()
    assert len(got) == len(expected)
    for row in got:
        e = expected[(row.slide_id, row["rank"])]
        assert row.y_hat == e[0]
        assert row.p_1 == pytest.approx(e[1], abs=1e-9)
        assert row.patch_id == e[2]
        assert row.score == pytest.approx(e[3], abs=1e-9)
        assert row.pct == pytest.approx(e[4], abs=1e-9)


def test_multi_branch_and_pool(spark, small):
    t = _model(small, "r_sub", 0)
    pooled = {(r.slide_id, r.branch): r for r in scoring.attention_pool(spark, small).collect()}
    preds = {r.slide_id: r for r in scoring.predict_multi_branch(spark, small).filter("fold = 0").collect()}
    for slide, _, x in _bags(small):
        h, a = _forward(t, x)
        ms = []
        for b in range(3):
            m = _softmax(a[:, b]) @ h
            ms.append(m)
            np.testing.assert_allclose(pooled[(slide, b)].m, m, atol=1e-9)
            assert pooled[(slide, b)].n_patches == len(x)
        logits = np.array([(_lin(t, f"head.{c}", ms[c]))[0] for c in range(3)])
        p = _softmax(logits)
        np.testing.assert_allclose([preds[slide].p_0, preds[slide].p_1, preds[slide].p_2], p, atol=1e-9)
        assert preds[slide].y_hat == int(np.argmax(p))


def test_attention_weights_sum_to_one(spark, small):
    w = scoring.attention_weights(spark, small)
    sums = w.groupBy("slide_id", "branch").sum("weight").collect()
    assert sums
    for r in sums:
        assert r["sum(weight)"] == pytest.approx(1.0, abs=1e-9)


def test_max_instance(spark, small):
    t = _model(small, "r_bin", 0)
    got = {r.slide_id: r for r in scoring.predict_max_instance(spark, small).collect()}
    for slide, grp, x in _bags(small):
        h = np.maximum(_lin(t, "proj", x), 0)
        z = _lin(t, "head", h)
        p = _softmax(z, axis=1)
        order = sorted(range(len(x)), key=lambda i: (-p[i, 1], grp.patch_id.values[i]))
        i = order[0]
        assert got[slide].patch_id == grp.patch_id.values[i]
        assert got[slide].p_1 == pytest.approx(p[i, 1], abs=1e-9)


def test_approx_percentiles_within_bound(spark, small):
    got = scoring.approx_attention_percentiles(spark, small).toPandas()
    exact = 100.0 * got.groupby("slide_id").score.rank() / got.groupby("slide_id").score.transform("size")
    assert len(got)
    assert (got.pct - exact).abs().max() <= 1.0


def _labels_binary(base):
    c = load(base, "cohort").reset_index(drop=True)
    c["clean"] = c.label.str.strip().str.lower()
    m = {"subtype_a": 0, "subtype_b": 1, "subtype_c": 1}
    c = c[c.clean.isin(list(m))]
    last = c.groupby("slide_id").tail(1)
    return {r.slide_id: m[r.clean] for r in last.itertuples()}


def test_layers_and_single_branch_all_folds(spark, small):
    proj = {r.patch_id: r.h for r in scoring.project_instances(spark, small).collect()}
    gated = {(r.patch_id, r.branch): r.score for r in scoring.gated_attention_scores(spark, small).collect()}
    preds = {(r.fold, r.slide_id): r for r in scoring.predict_single_branch(spark, small).collect()}
    amap = {r.patch_id: r for r in scoring.attention_map(spark, small).collect()}
    t_bin = _model(small, "r_bin", 0)
    t_sub = _model(small, "r_sub", 0)
    folds = sorted({k[0] for k in preds})
    assert len(folds) > 1
    for slide, grp, x in _bags(small):
        h, _ = _forward(t_bin, x)
        for pid, hv in zip(grp.patch_id.values, h):
            np.testing.assert_allclose(proj[pid], hv, atol=1e-9)
        _, a_sub = _forward(t_sub, x)
        for i, pid in enumerate(grp.patch_id.values):
            for b in range(3):
                assert gated[(pid, b)] == pytest.approx(a_sub[i, b], abs=1e-9)
        h_sub = np.maximum(_lin(t_sub, "proj", x), 0)
        logits = np.array([_lin(t_sub, f"head.{c}", _softmax(a_sub[:, c]) @ h_sub)[0] for c in range(3)])
        y_hat = int(np.argmax(_softmax(logits)))
        for i, pid in enumerate(grp.patch_id.values):
            assert amap[pid].y_hat == y_hat
            assert amap[pid].score == pytest.approx(a_sub[i, y_hat], abs=1e-9)
        for fold in folds:
            t = _model(small, "r_bin", fold)
            hf, af = _forward(t, x)
            p = _softmax(_lin(t, "head", _softmax(af[:, 0]) @ hf))
            assert preds[(fold, slide)].p_1 == pytest.approx(p[1], abs=1e-9)
            assert preds[(fold, slide)].y_hat == int(p[1] > p[0])


def test_instance_loss_against_numpy(spark, small):
    t = _model(small, "r_bin", 0)
    labels = _labels_binary(small)
    got = {r.slide_id: r for r in scoring.instance_loss(spark, small).collect()}
    checked = 0
    for slide, grp, x in _bags(small):
        if slide not in labels:
            assert slide not in got
            continue
        h, a = _forward(t, x)
        a = a[:, 0]
        pids = grp.patch_id.values
        k = min(8, len(a))
        top = sorted(range(len(a)), key=lambda i: (-a[i], pids[i]))[:k]
        bottom = sorted(range(len(a)), key=lambda i: (a[i], pids[i]))[:k]
        y = labels[slide]
        z = np.vstack([_lin(t, f"inst.{y}", h[top]), _lin(t, f"inst.{y}", h[bottom])])
        targets = np.array([1] * k + [0] * k)
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        loss = -np.log(p[np.arange(2 * k), targets]).mean()
        assert got[slide].k == k
        assert got[slide].inst_loss == pytest.approx(loss, abs=1e-9)
        checked += 1
    assert checked


def test_max_instance_multiclass(spark, small):
    t = _model(small, "r_sub", 0)
    got = {r.slide_id: r for r in scoring.predict_max_instance_multiclass(spark, small).collect()}
    for slide, grp, x in _bags(small):
        h = np.maximum(_lin(t, "proj", x), 0)
        z = np.stack([_lin(t, f"head.{c}", h)[:, 0] for c in range(3)], axis=1)
        p = _softmax(z, axis=1)
        best = min(((-p[i, c], grp.patch_id.values[i], c) for i in range(len(x)) for c in range(3)))
        assert got[slide].patch_id == best[1] and got[slide].y_hat == best[2]
        assert got[slide].prob == pytest.approx(-best[0], abs=1e-12)


def test_cases_are_scored_as_one_bag(spark, tables):
    cohort, preds = load(tables, "cohort"), load(tables, "slide_predictions")
    classes = {"subtype_a": 0, "subtype_b": 1, "subtype_c": 2}
    cohort["y"] = cohort.label.str.strip().str.lower().map(classes)
    valid = cohort[cohort.y.notna()].drop_duplicates("slide_id", keep="last").set_index("slide_id")
    owner = {**cohort.drop_duplicates("slide_id", keep="last").set_index("slide_id").case_id, **valid.case_id}
    splits = {(r.fold, r.slide_id): r.split for r in preds[preds.run_id == "r_sub"].itertuples()}
    bags = {slide: x for slide, _, x in _bags(tables)}
    expected = {}
    for fold in {f for f, _ in splits}:
        t = _model(tables, "r_sub", fold)
        for case, slides in valid.groupby("case_id"):
            held = {splits.get((fold, s)) for s in slides.index}
            own = [bags[s] for s in owner if owner[s] == case and s in bags]
            if None in held or not own or not t:
                continue
            h, a = _forward(t, np.concatenate(own))
            z = [_lin(t, f"head.{c}", _softmax(a[:, c]) @ h)[0] for c in range(3)]
            votes = slides.y.value_counts()
            y = int(min(votes[votes == votes.max()].index))
            expected[fold, case] = ("test" if held == {"test"} else "val", len(own), len(h), y, int(np.argmax(z)), *_softmax(np.array(z)))
    got = {(r.fold, r.case_id): tuple(r)[2:] for r in scoring.evaluate_cases(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row), key


def _in_ring(x, y, ring):
    """Inside by the even-odd rule, or on the ring."""
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd
