"""Intermediate tables of jobs with several steps."""

from tessera.steps import release, stored

__all__ = ["release", "stored"]
