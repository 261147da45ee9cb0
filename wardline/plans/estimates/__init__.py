"""Statistical summaries: sketches, sampling, least-squares regression and imputation."""
