"""MLlib models of match outcomes: training, selection, diagnostics and predictions."""
