"""Estimates and fitted models that inform the manually maintained rules, goals and diagnoses."""
