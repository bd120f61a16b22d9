"""Incrementally maintained tables that compute and write only what each batch changes.

Every store implements ``apply(batch, ...)`` with increasing batch ids. The call is idempotent:
reapplying a batch, even after an interruption, only completes the remaining work.
"""
