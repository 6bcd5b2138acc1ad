import numpy as np

from riskframe.models import boosting, gradients
from riskframe.models.blocks import Block
from riskframe.models.boosting import BoostingSettings
from riskframe.models.trees import split


def test_per_class_gradients_are_computed_only_for_rows_in_pending_nodes(monkeypatch):
    codes = (np.arange(10_000) % 10).astype(np.uint8)[None]
    n_cuts = np.array([9])
    sizes = []
    fit = boosting._Fit(BoostingSettings(), n_cuts, {0}, [0.0] * 4, subtracts=False)
    fit.tree, fit.waiting = split(
        fit.tree, np.arange(4), [0] * 4, [0, 1, 2, 3]
    ), np.array([4, 6, 8, 10])

    def gradient_spy(*args, original=gradients._amounts, **kwargs):
        sizes.append((result := original(*args, **kwargs)).size)
        return result

    monkeypatch.setattr(gradients, "_amounts", gradient_spy)
    blocks = gradients.prepare_blocks(
        False, [Block(codes=codes, labels=np.zeros(10_000, np.int8), fold=0)]
    )
    [(_, histograms)] = gradients.histograms({0: fit.next_step(2**20)}, n_cuts, blocks)
    totals = [
        (histogram[:, 0] * gradients.gradient_unit(1)).tolist()
        for histogram in histograms.values()
    ]
    assert totals == [[-750, 375], [500, 750], [750, 1_125], [1_000, 1_500]]
    assert sum(sizes) == 1_000 + 2_000 + 3_000 + 4_000
