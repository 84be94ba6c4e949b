"""DataFrame-to-DataFrame steps of the claims job: preparation, group features,
encodings, feature matrix, model and evaluation."""
