"""Ready-to-run jobs over a folder of label-audit tables."""
