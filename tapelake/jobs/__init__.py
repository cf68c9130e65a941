"""Batch jobs that apply the operators, publish the results and report what was written."""
