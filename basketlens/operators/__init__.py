"""DataFrame operators: cleaning, panel, sampling, regression, synthetic control."""
