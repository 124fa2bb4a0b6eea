"""Boosted trees and random forests for large hyperparameter searches and very large tables.

MLlib fits one model at a time, holds every tree on the driver, and supports neither leaf
regularization nor missing values. Here, all candidates and folds in a search share the same passes
over the data, and forests are stored as tables. Training rows have an integer ID, numeric features
and the label `y_true`.
"""
