"""Continuous and incremental maintenance of the latest facts and industry totals."""
