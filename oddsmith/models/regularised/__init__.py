"""Second-order gradient-boosted trees with regularised leaf weights (Chen and Guestrin, 2016).

``growth`` selects splits from histograms, ``histograms`` computes those on the executors,
``training`` alternates the two, ``model`` holds the fitted model and ``search`` tunes its
hyperparameters.
"""
