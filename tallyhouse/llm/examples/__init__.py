"""Small labelled datasets used to fit the default models.

All data is synthetic, generated by rules from a fixed seed to cover the typical patterns of each class. It lets
the operators run without any setup. Models trained on labels from your own corpus will perform better on it.
"""
