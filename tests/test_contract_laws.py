import numpy as np

from flowlens.explain import gradients
from flowlens.sources.kdd import parse_lines


def test_lines_are_split_once(spark):
    records, _ = parse_lines(spark.createDataFrame([(1, "f", 0, "a,b")], "line_id long, file string, line_no long, line string"))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_noisy_gradients_do_not_depend_on_blocks(monkeypatch):
    class Square:
        def gradient(self, x, cls):
            return 2 * x

    x, cls, ids = np.ones((5, 3)), np.zeros(5, int), np.arange(5)
    whole = gradients.var_grad(Square(), x, cls, ids)
    monkeypatch.setattr(gradients, "NOISY_VALUES", 4000)
    assert np.allclose(whole, gradients.var_grad(Square(), x, cls, ids))
    assert np.abs(whole - 4 * 0.2 ** 2).max() < 0.03
