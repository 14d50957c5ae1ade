"""Model training and scoring.

``baselines`` fits the ridge regression with MLlib. MLlib scans the data once per iteration of each fit: hundreds of
scans for one logistic model on these nearly collinear inputs, and tens of thousands for a 150-fit grid search.
To avoid this, ``logistic`` and ``boosting`` train any number of models together in a few shared passes over ``blocks``.
"""
