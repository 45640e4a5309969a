"""DataFrame-in, DataFrame-out building blocks of the label-audit jobs."""
