"""Placebo errors against placebos solved one by one."""

import itertools
import math

import numpy as np

from basketlens.operators import sdid_placebo

KEY = ("light_", "total_revenue")


def outcomes(seed, n):
    rng = np.random.default_rng(seed)
    return rng.normal(50, 10, (n, 1)) + rng.normal(0, 3, (n, 4)) + np.array([0, 2, 4, 6])


def test_drawn_sets_have_the_wanted_size():
    sizes = np.array([5, 0, 9, 1])
    drawn = np.random.default_rng(1).multivariate_hypergeometric(sizes, 6, 300)
    placebos = sdid_placebo.Placebos(0, np.zeros(4), 1, drawn=drawn, ids=np.arange(300))
    treated = np.concatenate([placebos.treated(b, n) for b, n in enumerate(sizes)])
    assert (treated.sum(axis=0) == 6).all()
    assert (np.abs(treated.mean(axis=1) - 6 / 15) < 0.12).all()
