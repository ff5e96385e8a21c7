import numpy as np

from roadspeed.llm import whitening
from roadspeed.llm.whitening import fit_whitening, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, packed string, deviation long"


def vectors(spark, values):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(values)], SCHEMA)


def test_equals_a_dense_decomposition(spark):
    chance = np.random.default_rng(5)
    values = [row.tolist() for row in (chance.standard_normal((300, 7)) * [3, 2, 2, 1, 0.5, 0.2, 0]).astype("float32")]
    odd = [None, [], [1.0, None, *[0.0] * 5], [float("nan"), *[0.0] * 6], [float("inf"), *[0.0] * 6], [3e38] * 7, [1.0] * 3]
    table = vectors(spark, values + odd + [values[0]] * 200)
    model = fit_whitening(table, components=5)
    grid = np.floor(64 * np.array(values + [values[0]] * 200))
    fit = np.unique(grid, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, found = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) and model.sums == fit.sum(axis=0).astype(int).tolist()
    assert np.allclose(model.explained, variances[::-1][:5] / variances.sum(), rtol=1e-12)
    assert model.identity_error < 1e-12
    rows = {row.vec_id: row for row in whiten(table, model).collect()}
    assert sorted(rows) == [*range(300), *range(307, 507)]
    got = np.array([rows[i].whitened for i in sorted(rows)])
    want = (grid - fit.mean(axis=0)) @ found[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-10)
    exact = [sum((len(fit) * int(x) - s) ** 2 for x, s in zip(row, model.sums)) for row in grid]
    assert [rows[i].deviation for i in sorted(rows)] == exact


def test_few_directions_and_no_vectors(spark):
    line = fit_whitening(vectors(spark, [[float(i), 2.0 * i, 0.0] for i in range(9)]))
    assert len(line.variances) == 1 and abs(line.explained[0] - 1) < 1e-12
    same = vectors(spark, [[1.0, 2.0]] * 5)
    model = fit_whitening(same)
    assert [(row.deviation, row.whitened) for row in whiten(same, model).collect()] == [(0, [])] * 5
    for values in ([], [None, []], [[float("nan")]]):
        table = vectors(spark, values)
        assert fit_whitening(table) is None and whiten(table, None).count() == 0


def test_sums_do_not_overflow(spark):
    values = [[2.0 ** 55 + k * 2.0 ** 35, -1.0 - k] for k in range(9)]
    table = vectors(spark, values)
    model = fit_whitening(table)
    assert model.sums == [64 * int(sum(column)) for column in zip(*values)]
    assert [row.deviation for row in whiten(table, model).collect()] == [None] * 4 + [0] + [None] * 4


def test_eigenpairs_of_larger_and_repeated_spectra():
    chance = np.random.default_rng(2)
    for spectrum in (np.linspace(1, 4, 150), np.repeat([5.0, 3.0, 1.0, 0.0], 20), np.array([2.0])):
        turn = np.linalg.qr(chance.standard_normal((len(spectrum), len(spectrum))))[0]
        matrix = turn * spectrum @ turn.T
        values, found = leading_eigenpairs(lambda block: matrix @ block, len(spectrum), min(8, len(spectrum)))
        assert np.allclose(values, np.sort(spectrum)[::-1][:8], atol=1e-12)
        assert np.allclose(matrix @ found, found * values, atol=1e-12)
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-12)


def test_corrections_solve_the_projected_equation():
    chance = np.random.default_rng(4)
    half = chance.standard_normal((20, 20))
    matrix, found = half @ half.T, np.linalg.qr(chance.standard_normal((20, 3)))[0]
    values, right = np.array([50.0, 2.0, 7.0]), chance.standard_normal((20, 3))
    right -= found @ (found.T @ right)
    answer = whitening._corrections(lambda block: matrix @ block, values, right, found, 40)
    left = matrix @ answer - answer * values
    assert np.allclose(left - found @ (found.T @ left), -right, atol=1e-8)
