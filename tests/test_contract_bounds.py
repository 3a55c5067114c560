"""Approximate and fitted outputs checked against their stated bounds on the sf0.01 tables."""

from outcomelab.operators.encoding import Encoding
from outcomelab.operators.sampling import balance_factors, rebalance
from outcomelab.operators.training import fit_logistic
from outcomelab.plans import profiles, training
from outcomelab.plans.store import current_valid_rows
from outcomelab.spec import SURVEY as S


def test_binned_density_within_one_percent(spark, sf_dir):
    exact = {(r.feature, r.cohort, r.grid_index): (r.x, r.density)
             for r in profiles.density_by_label_job(spark, sf_dir).collect()}
    binned = profiles.density_binned_job(spark, sf_dir).collect()
    assert len(binned) == len(exact)
    for r in binned:
        x, dens = exact[(r.feature, r.cohort, r.grid_index)]
        assert abs(r.x - x) <= 1e-9 * max(1.0, abs(x))
        assert abs(r.density - dens) <= max(0.01 * dens, 1e-6)


def test_quantiles_within_rank_error(spark, sf_dir):
    rows = current_valid_rows(spark, sf_dir)
    values = {}
    for r in rows.select(S.label, *S.numeric).collect():
        for f in S.numeric:
            for cohort in (r[S.label], "Total"):
                values.setdefault((f, cohort), []).append(r[f])
    out = profiles.approx_numeric_quantiles_job(spark, sf_dir).collect()
    assert len(out) == len(S.numeric) * 3 * 7
    by_key = {}
    for r in out:
        vs = values[(r.feature, r.cohort)]
        n = len(vs)
        assert sum(v <= r.value for v in vs) >= (r.q - 0.01) * n
        assert sum(v < r.value for v in vs) <= (r.q + 0.01) * n
        by_key.setdefault((r.feature, r.cohort), []).append((r.q, r.value))
    for qs in by_key.values():
        vals = [v for _, v in sorted(qs)]
        assert vals == sorted(vals)


def test_weighted_fit_equals_fit_on_rebalanced_rows(spark, sf_dir):
    weighted = {(r.kind, r.feature, r.category): r.weight
                for r in training.weighted_logistic_fit_job(spark, sf_dir).collect()}
    rows = current_valid_rows(spark, sf_dir)
    f = balance_factors(rows, S)
    reb = rebalance(rows, S, f)
    fitted = fit_logistic(reb, Encoding.fit(reb, S.categorical, S.numeric), S)
    copied = {(k, fe, c): w for k, fe, c, w, _, _ in fitted.rows}
    assert set(weighted) == set(copied)
    for key, w in copied.items():
        assert abs(weighted[key] - w) <= max(1e-3 * abs(w), 1e-4), key


def test_held_out_auc(spark, sf_dir):
    summary = training.training_summary_job(spark, sf_dir).first()
    assert summary.n_train + summary.n_test == summary.n_rows
    assert summary.auc >= 0.74
    assert abs(summary.n_train / summary.n_rows - 0.7) <= 3 * (0.21 / summary.n_rows) ** 0.5
