"""Estimation, sampling and model-fitting jobs. They have no reference SQL, so tests check their invariants."""
