"""Machine learning models that complement the rule-based early warnings.

Each training job saves its model to a target folder, along with a ``quality`` table of metrics computed
on held-out examples. Each module's ``rescore`` function applies a saved model to new data.
"""
