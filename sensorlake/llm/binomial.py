"""The exact lower tail of the binomial distribution."""

from __future__ import annotations

import numpy as np


def lower_critical_value(trials: int, rate: float, alpha: float) -> int:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= alpha``, or -1 if even 0 fails that test.

    Assumes ``alpha`` is below 0.5, so only counts up to the mean are summed.
    """
    if rate >= 1:
        return trials - 1
    counts = np.arange(int(trials * rate))
    log_ratios = (
        np.log(trials - counts) - np.log(counts + 1) + np.log(rate) - np.log1p(-rate)
    )
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0], np.cumsum(log_ratios)])
    return (
        int(np.searchsorted(np.logaddexp.accumulate(log_pmf), np.log(alpha), "right"))
        - 1
    )
